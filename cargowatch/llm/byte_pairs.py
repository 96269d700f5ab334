"""Encode texts with the ranks of a byte-level BPE vocabulary, and decode them.

Texts are split into pieces, each encoded on its own.  Pieces that a task meets for the first time are encoded
together: every step merges the best pair of each of them, so a new word costs array operations, not a Python loop.

The few long pieces go one by one.  Their encoding follows from their prefixes: every prefix has one valid last
token, the one that fits behind the encoding of what precedes it.  Walking back from the end gives all tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

KEPT = 300_000  # pieces that a task remembers before it starts afresh
LONG = 256  # bytes of a piece from which it is encoded alone, and forgotten
SLICE = 1 << 18  # characters of text to look for new pieces in, and bytes of new pieces to merge, at once
NONE = np.iinfo(np.int64).max

#: How the vocabulary's authors split text into pieces, each encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes pieces by the last token of each of their prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.longest: dict[bytes, int] = {}  # of the tokens that end with these two bytes
        for token in ranks:
            self.longest[token[-2:]] = max(len(token), self.longest.get(token[-2:], 1))
        self.fits: dict[tuple[int, int], bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Merge the adjacent parts of lowest rank until none is left to merge."""
        ranks, none = self.ranks, len(self.ranks) + 1
        parts = [piece[k : k + 1] for k in range(len(piece))]
        pairs = [ranks.get(piece[k : k + 2], none) for k in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            k = pairs.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], none)
            if k < len(pairs):
                pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
        return parts

    def follows(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged together."""
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) > KEPT:
                self.fits.clear()
            a, b = self.tokens[before], self.tokens[token]
            known = self.fits[before, token] = self.merged(a + b) == [a, b]
        return known

    def last_token(self, piece: bytes, end: int, last: list[int]) -> int:
        """The last token of the encoding of ``piece[:end]``; ``last`` has those of its own prefixes."""
        for begin in range(max(0, end - self.longest.get(piece[max(0, end - 2) : end], 1)), end):
            token = self.ranks.get(piece[begin:end])
            if token is not None and (not begin or self.follows(last[begin - 1], token)):
                return token
        raise ValueError(f"the vocabulary cannot spell {piece[:end]!r}")

    def encode(self, piece: bytes) -> bytes:
        """The piece's ids, packed.  Memory is in proportion to its length."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return self.packed[whole]
        last: list[int] = []
        for end in range(1, len(piece) + 1):
            last.append(self.last_token(piece, end, last))
        out, end = [], len(piece)
        while end:
            token = last[end - 1]
            out.append(self.packed[token])
            end -= len(self.tokens[token])
        return b"".join(out[::-1])


class PairMerger:
    """Encodes many short pieces together, by merging the adjacent tokens of lowest rank in each of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.no_token = max(ranks.values(), default=0) + 1
        self.bytes = np.array([ranks.get(bytes([b]), self.no_token) for b in range(256)])
        pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), NONE])
        self.merged = np.array([*map(pairs.get, sorted(pairs)), NONE])
        self.two_bytes = self.rank_of(self.bytes[:, None], self.bytes)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that adjacent ones merge into, or NONE."""
        pair = left << 32 | right
        k = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[k] == pair, self.merged[k], NONE)

    def encode(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The packed ids of pieces of at most ``width`` bytes.

        A column holds one piece, between two rows without tokens.  ``best`` has, where a token can merge with the next
        one left of its piece, the rank and the row, so that a column's least value is its next merge.
        """
        n, bits = len(pieces), (width + 1).bit_length()
        text = np.array(pieces, f"S{width}").view(np.uint8).reshape(n, width).T
        rows, lengths = np.arange(1, width + 1)[:, None], np.fromiter(map(len, pieces), np.int64, n)
        tokens, best = np.full((width + 2, n), self.no_token), np.full((width + 2, n), NONE)
        tokens[1:-1] = np.where(rows <= lengths, self.bytes[text], self.no_token)
        if np.any((tokens[1:-1] == self.no_token) & (rows <= lengths)):
            raise ValueError("the vocabulary lacks bytes of the text")

        def place(rank: np.ndarray, row: np.ndarray) -> np.ndarray:
            return np.where(rank == NONE, NONE, rank << bits | row)

        best[1:-2] = np.where(rows[:-1] < lengths, place(self.two_bytes[text[:-1], text[1:]], rows[:-1]), NONE)
        token, merge = tokens.reshape(-1), best.reshape(-1)
        after, before = np.arange(n, n + token.size), np.arange(-n, token.size - n)
        while len(columns := np.flatnonzero((least := best.min(axis=0)) != NONE)):
            rank, row = least[columns] >> bits, least[columns] & (1 << bits) - 1
            here = row * n + columns
            gone, previous = after[here], before[here]
            following = after[gone]
            token[here], token[gone], merge[gone] = rank, self.no_token, NONE
            after[here], before[following] = following, here
            merge[here] = place(self.rank_of(rank, token[following]), row)
            merge[previous] = place(self.rank_of(token[previous], rank), previous // n)
        found = tokens.T != self.no_token
        packed, ends = tokens.T[found].astype("<u4").tobytes(), (4 * np.cumsum(found.sum(axis=1))).tolist()
        return [packed[begin:end] for begin, end in zip([0, *ends], ends)]


class TextEncoder:
    """Encodes whole texts, and remembers the pieces they are made of."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, regex.compile(SPLIT).findall
        self.merger, self.alone = PairMerger(ranks), PrefixEncoder(ranks)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> list[str]:
        """Encode new pieces; returns the long ones."""
        long, by_width = [], {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks or len(data) > LONG:
                self.known[piece] = self.alone.encode(data)
                if len(data) > LONG:
                    long.append(piece)
            else:
                by_width.setdefault(max(8, 1 << (len(data) - 1).bit_length()), []).append((piece, data))
        for width, found in by_width.items():
            for k in range(0, len(found), SLICE // width):
                names, data = zip(*found[k : k + SLICE // width])
                self.known.update(zip(names, self.merger.encode(data, width)))
        return long

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        if len(self.known) > KEPT:
            self.known.clear()
        split = list(map(self.split, texts))
        long = self.learn(list(set().union(*split).difference(self.known)))
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in long:
            del self.known[piece]
        return out


def _slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, null ones as empty, some at a time."""
    texts, room = [], SLICE
    for text in column:
        texts.append(text.as_py() or "")
        room -= len(texts[-1])
        if room <= 0:
            yield texts
            texts, room = [], SLICE
    yield texts


_latest: list = []


def _encoder(ranks: dict[bytes, int]) -> TextEncoder:
    """A worker's next tasks go on with what it knows."""
    if not _latest or _latest[0] is not ranks:
        _latest[:] = ranks, TextEncoder(ranks)
    return _latest[1]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text, as doc_id and ``tokens``: little-endian unsigned 32-bit integers in one binary.

    Special tokens are ordinary text.  Null and empty texts have no tokens.  Rows are independent: repeated ones
    are encoded alike, an empty table gives no rows, and columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            out = [ids for texts in _slices(batch["text"]) for ids in encoder.encode(texts)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": pa.array(out, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add the bytes that ``tokens`` stand for, as ``decoded``; null tokens decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(spell, np.frombuffer(t.as_py() or b"", "<u4").tolist())) for t in batch["tokens"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": batch["tokens"], "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, decoded binary")
