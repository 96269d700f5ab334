"""Remove passages that occur more than once in the corpus, wherever they stand.

Texts are recompressed: words that repeat in a row get one name for the run, then rounds of pairing rename
neighbours.  Which neighbours pair, and what a pair is called, follows from the symbols themselves, so equal
passages are cut and named alike in every document, apart from their edges.  A long passage that occurs twice
therefore shares all the symbols inside it.  The corpus counts these few symbols first; only windows whose inner
symbols all occur elsewhere are then verified by counting the windows themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargowatch.llm.global_counts import CELL, REQUEST, Counts, Keys, in_cells, owners_for, request_rows, with_global_counts
from cargowatch.llm.text import hashed_words, mixed, powers

ROUNDS = 5
_GAP = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0xC2B2AE3D27D4EB4F
_BACK = pow(_BASE, -1, 2**64)


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after naming runs and ``rounds`` rounds of pairs, and the words that decide each.

    A symbol is the same wherever the words from ``begin`` to ``stop`` are the same; both only grow.
    """
    if not len(words):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    after = np.append(first[1:], len(words))
    length = (after - first).astype(np.uint64)
    names = np.where(length > 1, mixed(words[first] + length * _GAP), words[first])
    begin, stop = first - 1, after + 1
    for k in range(rounds):
        opens = (mixed(names ^ np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        joined = opens[:-1] & ~opens[1:]
        second = np.append(False, joined)
        joined = np.append(joined, False)
        # A symbol that could have been the second of a pair depends on the one before, the other kind on the next.
        begin = np.where(opens | second, begin, np.append(begin[0], begin[:-1]))
        stop = np.where(opens, np.append(stop[1:], stop[-1]), stop)
        names = np.where(joined, mixed(names * np.uint64(3) + mixed(np.append(names[1:], _GAP))), names)[~second]
        begin, stop = begin[~second], stop[~second]
    return names, begin, stop


class _Cell:
    """The words of a cell's texts on one line, with a gap before, between and after texts."""

    def __init__(self, table: pa.Table, window: int):
        words = hashed_words(table["text"])
        self.window, self.words = window, words
        self.at = np.arange(len(words.hashes)) + words.rows + 1
        self.line = np.full(len(words.hashes) + words.n_rows + 1, _GAP, np.uint64)
        self.line[self.at] = words.hashes
        ends = words.rows[window - 1 :]
        self.starts = np.flatnonzero(words.rows[: len(ends)] == ends)

    def symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those that a window can hold in full."""
        names, begin, stop = recompress(self.line)
        gaps = np.cumsum(self.line == _GAP)
        held = (begin >= 0) & (stop <= len(self.line)) & (stop - begin <= self.window)
        names, begin, stop = names[held], begin[held], stop[held]
        inside = (gaps[stop - 1] == gaps[begin]) & (self.line[begin] != _GAP)
        return names[inside], begin[inside], stop[inside]

    def windows(self) -> np.ndarray:
        """Hashes of all windows, in the order of ``starts``."""
        words = self.words.hashes
        sums = np.append(np.uint64(0), np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64))
        return mixed((sums[self.starts + self.window] - sums[self.starts]) * powers(_BACK, len(words))[self.starts])

    def suspects(self, seen: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Which windows hold no symbol that occurs only once."""
        single = seen < 2
        ends = len(self.line) + self.window + 1
        started = np.cumsum(np.bincount(begin[single], minlength=ends))
        stopped = np.cumsum(np.bincount(stop[single], minlength=ends))
        left = self.at[self.starts]
        return stopped[left + self.window] <= started[left - 1]


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words of one text that also start anywhere else.

    Windows are judged on the texts as given.  Null and empty texts have no words, and texts shorter than a window
    keep all of theirs.  Repeated rows are repeats of each other.  An empty table gives no rows.  Columns of
    ``docs`` other than doc_id and text are ignored.

    Returns doc_id, n_words, n_removed and kept_text: the kept words joined by one space.
    """
    cells = in_cells(docs.select("doc_id", "text"))
    owners = owners_for(docs)

    def symbol_keys(table: pa.Table) -> list[Keys]:
        return [(_Cell(table, window).symbols()[0], None)]

    def ask_for_suspects(table: pa.Table, counts: list[Counts]) -> pa.Table:
        cell = _Cell(table, window)
        names, begin, stop = cell.symbols()
        chosen = cell.suspects(counts[0].of(names), begin, stop)
        return request_rows(table[CELL][0].as_py(), [(cell.windows()[chosen], None)], owners, (False,))

    def window_keys(table: pa.Table) -> list[Keys]:
        return [(_Cell(table, window).windows(), None)]

    def keep(table: pa.Table, counts: list[Counts]) -> pa.Table:
        cell = _Cell(table, window)
        repeated = cell.starts[counts[0].of(cell.windows()) > 1]
        n, rows = len(cell.words.hashes), cell.words.rows
        covered = np.cumsum(np.bincount(repeated, minlength=n + 1) - np.bincount(repeated + window, minlength=n + 1))[:n] > 0
        removed = np.bincount(rows, covered, table.num_rows).astype(np.int64)
        ends, texts = np.cumsum(np.append(0, cell.words.counts)), []
        for k, text in enumerate(table["text"]):
            words = (text.as_py() or "").encode().split()
            if removed[k]:
                words = [w for w, gone in zip(words, covered[ends[k] : ends[k + 1]].tolist()) if not gone]
            texts.append(b" ".join(words))
        return pa.table({
            "doc_id": table["doc_id"], "n_words": cell.words.counts, "n_removed": removed,
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    asked = with_global_counts(cells, symbol_keys, ask_for_suspects, REQUEST, (True,))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return with_global_counts(cells, window_keys, keep, schema, asked=asked)
