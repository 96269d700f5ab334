"""Exact search for the vectors with the highest inner products, with a table of distances to pivots.

Every vector's distance to each pivot is worked out once.  For a query and a candidate, the largest difference between
their distances to one pivot is the least that they can be apart, and so bounds their inner product from above.  Blocks of
queries meet blocks of candidates, which stand in the order of their bounds; a query stops at the first run of candidates
whose bounds, and all later ones, can't reach its lowest score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargowatch.llm.vectors import packed, scaled, unpacked, usable_vectors
from cargowatch.session import materialize

SCALE = 64
QUERIES, CANDIDATES = 4096, 16_384  # in a block
_AT_ONCE, _RUN = 256, 1024
_FOUND = "query_id long, vec_id long, score long"


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far apart from each other: each next one has the largest distance to those chosen before."""
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * (vectors @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def best_scores(query_ids, queries, query_table, ids, vectors, table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query with one block: query index, candidate index, score.

    Vectors hold whole numbers.  Ids must rise; of equal scores those of smaller ids count.  The tables hold distances
    to pivots.
    """
    n, norms = len(ids), (vectors.astype(np.float64) ** 2).sum(1)
    largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    kind = np.float64 if vectors.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    out: list[list[np.ndarray]] = [[], [], []]
    for begin in range(0, len(queries), _AT_ONCE):
        asked, own_ids, own_table = (x[begin : begin + _AT_ONCE] for x in (queries, query_ids, query_table))
        lower = np.zeros((len(asked), n), np.float32)
        for q, c in zip(own_table.T.astype(np.float32), np.ascontiguousarray(table.T, np.float32)):
            np.maximum(lower, np.abs(q[:, None] - c), out=lower)
        slack = 1e-5 * float(max(table.max(), own_table.max()) + 1)
        lower = np.maximum(lower - np.float32(slack), 0).astype(np.float64)
        bounds = ((asked.astype(np.float64) ** 2).sum(1)[:, None] + norms - lower**2) / 2 * (1 + 1e-12) + 1
        order = np.argsort(-bounds.max(0), kind="stable")
        starts = np.arange(0, n, _RUN)
        ahead = np.maximum.reduceat(bounds[:, order], starts, axis=1)
        ahead = np.maximum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1]
        scores = np.full((len(asked), k), np.iinfo(np.int64).min)
        at = np.full((len(asked), k), n)
        for run, start in enumerate(starts):
            active = np.flatnonzero(ahead[:, run] >= scores[:, -1])
            if not len(active):
                break
            some = order[start : start + _RUN]
            new = (asked[active].astype(kind) @ vectors[some].astype(kind).T).astype(np.int64)
            hit_row, hit = np.nonzero((new >= scores[active, -1:]) & (ids[some] != own_ids[active, None]))
            rows = np.concatenate([np.repeat(active, k), active[hit_row]])
            all_scores = np.concatenate([scores[active].ravel(), new[hit_row, hit]])
            all_at = np.concatenate([at[active].ravel(), some[hit]])
            ranked = np.lexsort((all_at, -1 - all_scores, rows))
            firsts = np.searchsorted(rows[ranked], active)
            top = ranked[firsts[:, None] + np.arange(k)]
            scores[active], at[active] = all_scores[top], all_at[top]
        row, rank = np.nonzero(at < n)
        for column, values in zip(out, (begin + row, at[row, rank], scores[row, rank])):
            column.append(values)
    return tuple(np.concatenate(x) for x in out)


def _with_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """vec_id, the whole-number vector and its distances to the pivots, packed."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = scaled(batch["embedding"], SCALE)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], packed(whole.astype(np.int32)), packed(distances(whole.astype(np.float64), pivots))], names=["vec_id", "vector", "pivot_distances"])

    return vectors.select("vec_id", "embedding").mapInArrow(measure, "vec_id long, vector binary, pivot_distances binary")


def top_scores(embeddings: DataFrame, is_query: Column | str, k: int = 20, pivots: int = 32, sample: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of every query row with the other rows: query_id, rank (from 1), vec_id, score.

    Components count as floor(64 * x).  Equal scores rank by the smaller vec_id; a query with fewer other rows gets
    them all.  Rows without an id, and those whose vector is null, empty, of another length than the smallest id's or holds null or
    non-finite components, take no part.  A query doesn't find rows with its own id.  Other columns are ignored, and
    an empty table gives no rows.

    Pivots are chosen among ``sample`` vectors, which affects only the speed.  Work grows with queries times candidates
    as far as the bounds can't exclude them.
    """
    usable = usable_vectors(embeddings.where("vec_id is not null"))
    drawn = usable.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(drawn):
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    table = materialize(_with_table(usable, choose_pivots(scaled(drawn, SCALE).astype(np.float64), pivots)), "pivot-table")
    asking = table.where(is_query)
    n, asked = table.count(), asking.count()
    blocks, groups = -(-n // CANDIDATES), max(1, -(-asked // QUERIES))

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    queries = asking.withColumn("group", dealt(groups)).withColumn("block", every(blocks))
    candidates = table.withColumn("block", dealt(blocks)).withColumn("group", every(groups))

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        if not asking.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        block = block.sort_by("vec_id")
        own, ids = asking["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        sides = [unpacked(t[c], kind) for t in (asking, block) for c, kind in (("vector", np.int32), ("pivot_distances", np.float64))]
        query, found, score = best_scores(own, *sides[:2], ids, *sides[2:], k)
        return pa.table({"query_id": own[query], "vec_id": ids[found], "score": score})

    found = queries.groupBy("group", "block").cogroup(candidates.groupBy("group", "block")).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
