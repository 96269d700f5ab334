"""Corpus-wide counts of hashed keys, brought back to the documents that hold them.

Word counts, shingle frequencies and repeated passages all need the same step: how often does each key of this
document occur in the whole corpus?  Exploding every key into a row would move the corpus many times over.
Here documents are dealt into cells of some thousand documents.  Each cell asks for its distinct keys once, as
packed arrays; the owners of the keys add up what the cells hold and answer only where other cells hold a key
too.  A very common key therefore costs one entry per cell, never one per occurrence, and no task or driver sees
more than its share.

A cell sends ``FAN_OUT`` rows per family at most.  Where there are more owners, a row is for a range of them:
neighbouring cells add up what they hold in it, ask together among its smaller ranges, and pass the answer back.  Rows
thus grow with the number of cells, not with its square.

Keys come in families (words and word pairs, say), each counted on its own.  A family of ``short`` keys travels as
32 bits beside the owner: a few keys in ten thousand then share a count, which suits filters and estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.text import mixed
from cargowatch.session import materialize

CELL = "_cell"
REQUEST = "_cell int, family int, owner int, keys binary, weights binary"
_ANSWER = "_cell int, family int, owner int, keys binary, counts binary, distinct_keys long, total long"
PIECE = 16 << 20  # bytes of text whose keys are counted at once
FAN_OUT = 256  # ranges of owners that one cell, or group of cells, sends rows to
_LOW = np.uint64(0xFFFFFFFF)

#: The 64-bit keys of one family and, if they don't count as one each, their weights.
Keys = tuple[np.ndarray, np.ndarray | None]


class Owners(NamedTuple):
    """How many owners share the keys, and how many neighbouring ones a cell's row is for."""

    number: int
    span: int


def owners_for(docs: DataFrame) -> Owners:
    """As many owners as shuffle partitions."""
    number, span = _partitions(docs), 1
    while span * FAN_OUT < number:
        span *= FAN_OUT
    return Owners(number, span)


@dataclass
class Counts:
    """Corpus-wide totals of one family's keys that a cell holds, and of all its keys."""

    keys: np.ndarray
    counts: np.ndarray
    owners: int
    short: bool
    distinct_keys: int = 0
    total: int = 0

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.keys, _placed(keys, self.owners, self.short))]


def _owner(keys: np.ndarray, owners: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def _placed(keys: np.ndarray, owners: int, short: bool) -> np.ndarray:
    """Keys in an order in which every owner has one range."""
    return (_owner(keys, owners) << np.uint64(32)) | (mixed(keys) & _LOW) if short else keys


def _summed(keys: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return np.unique(keys, return_counts=True)
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.rint(np.bincount(at, weights, len(distinct))).astype(np.int64)


def _edges(distinct: np.ndarray, owners: Owners, short: bool, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The first owner of every range from ``first`` to ``last``, and where the ranges begin and end in sorted keys."""
    last = owners.number if last is None else last
    of = distinct >> np.uint64(32) if short else _owner(distinct, owners.number)
    begins = np.arange(first, last, owners.span)
    return begins, np.searchsorted(of, np.append(begins, last).astype(np.uint64))


def _rows(cell: int, family: int, keys: np.ndarray, weights: np.ndarray, edges: tuple[np.ndarray, np.ndarray], low: bool) -> list[tuple]:
    """One row per range of owners; ``low`` keys are sent as their lower half, the owner being the upper."""
    sent, (begins, at) = (keys & _LOW).astype(np.uint32) if low else keys, edges
    return [(cell, family, k, sent[a:b].tobytes(), weights[a:b].tobytes()) for k, a, b in zip(begins.tolist(), at[:-1], at[1:])]


def _request_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table({n: pa.array(x, kind) for n, x, kind in zip((CELL, "family", "owner", "keys", "weights"), zip(*rows), kinds)})


def in_cells(docs: DataFrame, share: float = 1.0) -> DataFrame:
    """Deal documents into cells by a hash of id and text; twice as many cells as shuffle partitions.

    ``share`` says what part of the corpus the documents are; a part needs as much fewer cells.
    """
    cells = max(1, round(2 * share * _partitions(docs)))
    return docs.withColumn(CELL, F.pmod(F.xxhash64("doc_id", "text"), F.lit(cells)).cast("int"))


def _partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def request_rows(cell: int, families: list[Keys], owners: Owners, short: tuple[bool, ...]) -> pa.Table:
    """One row per family and range of owners with a cell's distinct keys and weights."""
    rows = []
    for family, keys in enumerate(families):
        distinct, weights = _summed(_placed(keys[0], owners.number, short[family]), keys[1])
        edges = _edges(distinct, owners, short[family])
        rows += _rows(cell, family, distinct, weights.astype(np.uint32), edges, short[family] and owners.span == 1)
    return _request_table(rows)


def requests(docs: DataFrame, keys_of: Callable[[pa.Table], list[Keys]], short: tuple[bool, ...]) -> DataFrame:
    """The requests of every cell for all of its keys."""
    owners = owners_for(docs)

    def ask(table: pa.Table) -> pa.Table:
        return request_rows(table[CELL][0].as_py(), keys_of(table), owners, short)

    return docs.groupBy(CELL).applyInArrow(ask, REQUEST)


def counted_only(docs: DataFrame, keys_of: Callable[[pa.Table], list[Keys]], short: tuple[bool, ...]) -> DataFrame:
    """Requests that count the keys of ``docs`` where they are stored.  Their cells are below zero and get no answer."""
    owners = owners_for(docs)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = -1 - TaskContext.get().partitionId()
        for batch in batches:
            rows = -(-batch.num_rows // (1 + batch.nbytes // PIECE))
            for begin in range(0, batch.num_rows, max(rows, 1)):
                yield from request_rows(cell, keys_of(pa.Table.from_batches([batch.slice(begin, rows)])), owners, short).to_batches()

    return docs.mapInArrow(ask, REQUEST)


def _held(asked: pa.Table, low: bool, kind: type) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of every request, and the weights of all of them."""
    parts = [np.frombuffer(x.as_py(), np.uint32 if low else np.uint64) for x in asked["keys"]]
    return parts, np.concatenate([np.frombuffer(x.as_py(), kind) for x in asked["weights"]]).astype(np.int64)


def _add_up(short: tuple[bool, ...], span: int, kind: type, below: int = 0) -> Callable[..., pa.Table]:
    """Tell each cell the sums of its keys where other cells hold them too.

    For ranges of several owners, the sums of all other cells come from ``replies`` of ranges of ``below`` owners.
    """

    def add_up(asked: pa.Table, replies: pa.Table | None) -> pa.Table:
        is_short = short[asked["family"][0].as_py()]
        parts, own = _held(asked, is_short and span == 1, kind)
        distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.rint(np.bincount(at, own, len(distinct))).astype(np.int64)
        n_keys, n_all = int((sums > 0).sum()), int(sums.sum())
        if replies is not None:
            n_keys, n_all = (sum(replies[c].to_pylist()) for c in ("distinct_keys", "total"))
            for owner, keys, counts in zip(*(replies[c].to_pylist() for c in ("owner", "keys", "counts"))):
                known = np.frombuffer(keys, np.uint32 if is_short and below == 1 else np.uint64).astype(np.uint64)
                if is_short and below == 1:
                    known |= np.uint64(owner << 32)
                sums[np.searchsorted(distinct, known)] = np.frombuffer(counts, np.int64)
        total = sums[at]
        news, ends = total != own, np.cumsum([0, *map(len, parts)])
        keys, counts = [], []
        answered = asked[CELL].to_numpy() >= 0
        for k in np.flatnonzero(answered):
            part, begin, end = parts[k], ends[k], ends[k + 1]
            chosen = news[begin:end]
            keys.append(part[chosen].tobytes())
            counts.append(total[begin:end][chosen].tobytes())
        n = len(keys)
        return asked.select([CELL, "family", "owner"]).filter(pa.array(answered)).append_column("keys", pa.array(keys, pa.binary())).append_column(
            "counts", pa.array(counts, pa.binary())
        ).append_column("distinct_keys", pa.array([n_keys] * n, pa.int64())).append_column("total", pa.array([n_all] * n, pa.int64()))

    return add_up if below else lambda asked: add_up(asked, None)


def _answers(asked: DataFrame, owners: Owners, short: tuple[bool, ...], kind: type = np.uint32) -> DataFrame:
    """What the owners answer to each request; ``kind`` is the type of the requests' weights."""
    if owners.span == 1:
        return asked.groupBy("family", "owner").applyInArrow(_add_up(short, 1, kind), _ANSWER)
    fan_out, smaller = FAN_OUT, Owners(owners.number, owners.span // FAN_OUT)

    def ask_together(near: pa.Table) -> pa.Table:
        cell, family, first = (near[c][0].as_py() for c in (CELL, "family", "owner"))
        parts, own = _held(near, False, kind)
        distinct, sums = _summed(np.concatenate(parts), own)
        edges = _edges(distinct, smaller, short[family], first, min(first + owners.span, owners.number))
        return _request_table(_rows(cell // fan_out, family, distinct, sums, edges, short[family] and smaller.span == 1))

    asked = materialize(asked, "key-requests")
    near = F.floor(F.col(CELL) / fan_out).cast("int").alias("near")
    replies = _answers(asked.groupBy(near, "family", "owner").applyInArrow(ask_together, REQUEST), smaller, short, np.int64)
    back = replies.groupBy(CELL, "family", F.col("owner") - F.col("owner") % owners.span)
    return asked.where(F.col(CELL) >= 0).groupBy(near, "family", "owner").cogroup(back).applyInArrow(_add_up(short, owners.span, kind, smaller.span), _ANSWER)


def with_global_counts(
    docs: DataFrame,
    keys_of: Callable[[pa.Table], list[Keys]],
    finish: Callable[[pa.Table, list[Counts]], pa.Table],
    schema: str,
    short: tuple[bool, ...] = (False,),
    asked: DataFrame | None = None,
) -> DataFrame:
    """Apply ``finish(documents, counts)`` to every cell of ``docs`` (see :func:`in_cells`).

    ``keys_of(documents)`` lists the keys of a cell by family and must not depend on the order of its rows;
    ``short`` says which families are short.  ``asked`` may hold the requests (see :func:`request_rows`) if they
    are for some of the keys only, the counts of others then being those within the cell, or if more documents count.
    """
    owners = owners_for(docs)

    def merge(table: pa.Table, replies: pa.Table) -> pa.Table:
        found, bounds = [], []
        for family, keys in enumerate(keys_of(table)):
            distinct, weights = _summed(_placed(keys[0], owners.number, short[family]), keys[1])
            found.append(Counts(distinct, weights, owners.number, short[family]))
            bounds.append(_edges(distinct, owners, short[family])[1])
        for reply in replies.to_pylist():
            own, ranges = found[reply["family"]], bounds[reply["family"]]
            begin, end = ranges[reply["owner"] // owners.span :][:2]
            low = own.short and owners.span == 1
            known = np.frombuffer(reply["keys"], np.uint32 if low else np.uint64)
            held = (own.keys[begin:end] & _LOW).astype(np.uint32) if low else own.keys[begin:end]
            own.counts[begin + np.searchsorted(held, known)] = np.frombuffer(reply["counts"], np.int64)
            own.distinct_keys, own.total = own.distinct_keys + reply["distinct_keys"], own.total + reply["total"]
        return finish(table, found)

    asked = requests(docs, keys_of, short) if asked is None else asked
    return docs.groupBy(CELL).cogroup(_answers(asked, owners, short).groupBy(CELL)).applyInArrow(merge, schema)
