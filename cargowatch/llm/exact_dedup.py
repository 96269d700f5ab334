"""Find texts that are equal apart from white space, against an index of everything seen before.

The index holds the distinct digests of earlier documents in a minimal perfect hash: one slot per digest, with the
digest itself and the document that stays.  A digest's slot follows from a few bits per digest, without any keys, and
the 32 bytes in the slot tell whether the digest is really there.  The index is a table with one row per bucket of
digests, so it can be written, read again and searched by any number of executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.rows import chosen_rows, row_id
from cargowatch.llm.text import SPACE_PATTERN, mixed
from cargowatch.session import materialize

_INDEX = "bucket int, levels array<binary>, digests binary, keep_ids array<long>, sizes array<long>"
_GROUPS = "digest binary, keep_id long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " "), 256))


class PerfectHash:
    """Gives n distinct digests the slots 0 to n - 1.

    Each level is a row of bits.  Digests alone at their position in a level take it; the others go on to the next.
    A digest's slot is the number of bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @staticmethod
    def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(digests[:, 0] ^ mixed(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            size = 8 * (len(digests) // 4 + 1)
            at = cls._positions(digests, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            digests = digests[~alone[at]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The only slot where each digest can be, or -1."""
        out, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
        for level, bits in enumerate(self.levels):
            at = self._positions(digests[left], level, len(bits))
            ranks = np.cumsum(bits)
            out[left[bits[at]]] = before + ranks[at[bits[at]]] - 1
            left, before = left[~bits[at]], before + int(ranks[-1])
        return out


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _bucketed(groups: DataFrame) -> DataFrame:
    buckets = 2 * int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def index_digests(groups: DataFrame) -> DataFrame:
    """Index distinct digests (digest, keep_id, group_size): one row per bucket."""

    def build(table: pa.Table) -> pa.Table:
        digests = _words(table["digest"])
        found = PerfectHash.build(digests)
        order = np.argsort(found.slots(digests))
        return pa.table({
            "bucket": table["bucket"][:1], "levels": pa.array([[np.packbits(b).tobytes() for b in found.levels]], pa.list_(pa.binary())),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "keep_ids": pa.array([table["keep_id"].take(order).to_pylist()], pa.list_(pa.int64())), "sizes": pa.array([table["group_size"].take(order).to_pylist()], pa.list_(pa.int64())),
        })

    return _bucketed(groups).groupBy("bucket").applyInArrow(build, _INDEX)


def merge_groups(groups: DataFrame, index: DataFrame) -> DataFrame:
    """All groups of equal texts (digest, keep_id, group_size), those in the index joined by new members.

    ``groups`` holds the distinct digests of new documents.  A digest that the index has adds to its group; the
    others are groups of their own.
    """

    def merge(new: pa.Table, rows: pa.Table) -> pa.Table:
        keep, size = new["keep_id"].to_pylist(), new["group_size"].to_pylist()
        digests = new["digest"].to_pylist()
        for row in rows.to_pylist():
            old = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
            slots = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in row["levels"]]).slots(_words(new["digest"])) if digests else np.zeros(0, int)
            same = (slots >= 0) & (old[slots] == _words(new["digest"])).all(axis=1) if digests else slots > 0
            keeps, sizes = row["keep_ids"], row["sizes"]
            for k in np.flatnonzero(same).tolist():
                slot = slots[k]
                keeps[slot] = min((x for x in (keeps[slot], keep[k]) if x is not None), default=None)
                sizes[slot] += size[k]
            left = np.flatnonzero(~same).tolist()
            digests = [digests[k] for k in left] + [x.tobytes() for x in old]
            keep, size = [keep[k] for k in left] + keeps, [size[k] for k in left] + sizes
        return pa.table({"digest": pa.array(digests, pa.binary()), "keep_id": pa.array(keep, pa.int64()), "group_size": pa.array(size, pa.int64())})

    return _bucketed(groups).groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(merge, _GROUPS)


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts: doc_id, keep_id, group_size, kept and digest.

    The document with the smallest id stays (``kept``).  Documents in the lower half of the range of ids are the
    history that is indexed; the others are looked up.  Null and empty texts are equal.  Rows without an id can't
    stay unless their whole group has none; rows that repeat the id that stays are all marked as kept, and
    :func:`drop_copies` leaves one of them.  An empty table gives no rows, and other columns are ignored.
    """
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    middle = digests.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0] or 0
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    groups = digests.groupBy("digest", old.alias("old")).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    merged = merge_groups(groups.where("not old").drop("old"), index_digests(groups.where("old").drop("old")))
    return digests.join(merged, "digest").select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of every group of equal texts, with all its columns: the one with the smallest id."""
    stay = equal_texts(docs).where("kept").select(row_id().alias("_id"), F.col("digest").alias("_key"))
    return chosen_rows(docs, text_digest(F.col("text")), stay)
