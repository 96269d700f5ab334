"""Words of whole texts, as Spark expressions and as NumPy arrays over Arrow batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  A null text has no words.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTERS = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_SLICE_BYTES = 1 << 18
_LONG = 64  # bytes of a word from which patterned ones can have equal sums
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def words_of(text: Column) -> Column:
    """The array of a text's words; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can choose a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; those for usual lengths are kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * _SLICE_BYTES), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * _SLICE_BYTES:
            _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """All words of a batch of texts, in order: 64-bit hashes, and the row each belongs to."""

    hashes: np.ndarray
    rows: np.ndarray
    n_rows: int

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)


def text_buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins and ends; null counts as empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], column.type)
    array = array.cast(pa.large_string()).fill_null("")
    _, offsets, data = array.buffers()
    ends = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body, ends


def hashed_words(column: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` folds the letters A-Z first.

    Works on slices of whole texts, so memory beyond the result stays near the longest text.  Sums of powers modulo
    2 ** 64 are equal for some long words that repeat a pattern and its mirror image; long words are digested instead.
    """
    body, ends = text_buffer(column)
    letters = _LETTERS[LOWER] if lower else _LETTERS
    n_rows, first = len(ends) - 1, 0
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while first < n_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _SLICE_BYTES, "right")) - 1)
        part = body[ends[first] : ends[last]]
        if len(part):
            inside = np.zeros(len(part) + 2, np.int8)
            inside[1:-1] = ~_SPACES[part]
            edges = np.diff(inside)
            cuts = ends[first:last] - ends[first]
            cuts = cuts[(cuts > 0) & (cuts < len(part))]
            joined = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])
            begins = np.flatnonzero(edges == 1)
            stops = np.flatnonzero(edges == -1)
            if len(joined):
                begins, stops = np.sort(np.append(begins, joined)), np.sort(np.append(stops, joined))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(letters[part] * powers(_STEP, len(part)), out=sums[1:])
            found = mixed((sums[stops] - sums[begins]) * powers(_BACK, len(part))[begins])
            for k in np.flatnonzero(stops - begins > _LONG):
                word = part[begins[k] : stops[k]]
                digest = hashlib.blake2b((LOWER[word] if lower else word).tobytes(), digest_size=8).digest()
                found[k] = int.from_bytes(digest, "little")
            hashes.append(found)
            rows.append(np.searchsorted(ends, begins + ends[first], "right") - 1)
        first = last
    return Words(np.concatenate(hashes), np.concatenate(rows), n_rows)
