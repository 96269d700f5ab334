"""Link documents whose word-shingle sets are nearly equal, exactly, and find the groups they form.

Two sets that are similar enough share one of their rarest shingles: of a set of n, one of the n - ceil(t n) + 1
rarest.  With exact document frequencies from the whole corpus, almost every set without a near copy has only
shingles of its own there, and is done.  The rest fall into families that share rare shingles, and equal sets
count once.

Inside a family, the sets stand in order of size and every shingle lists the positions of the sets that hold it.
Set relations skip most of the work: each list is read from the current position on, never from its start, and the
overlaps of a set that differs little from one already answered are that set's overlaps, corrected by the lists of
the few shingles in which the two differ.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.components import connected
from cargowatch.llm.global_counts import Counts, Keys, in_cells, with_global_counts
from cargowatch.llm.rows import chosen_rows, row_id, text_key
from cargowatch.llm.text import hashed_words, mixed
from cargowatch.session import materialize

BLOCK = 4096  # larger families are compared block by block


def shingle_sets(column, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of every text, in order; a text with fewer words is one shingle."""
    found = hashed_words(column, lower=True)
    ends, out = np.cumsum(np.append(0, found.counts)), []
    hashes = found.hashes
    if len(hashes) >= words:
        joined = hashes[: len(hashes) - words + 1]
        for k in range(1, words):
            joined = mixed(joined * np.uint64(3) + hashes[k : len(hashes) - words + 1 + k])
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - begin >= words:
            out.append(np.unique(joined[begin : end - words + 1]))
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for h in hashes[begin:end]:
                whole = mixed(whole * np.uint64(3) + h)
            out.append(whole)
        else:
            out.append(hashes[:0])
    return out


def rare_prefix(n: int, percent: int) -> int:
    """How many of the rarest shingles of a set of n must hold one that a similar set shares."""
    return n + (-percent * n // 100) + 1


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of one representative of those it reaches by links."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    ends = np.cumsum(np.append(0, sizes))
    shingles, ids = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    members = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ids, kind="stable")]
    stops = np.cumsum(np.bincount(ids, minlength=len(shingles)))
    heads = np.append(0, stops[:-1])
    root = np.arange(len(sets))

    def listed(chosen: np.ndarray) -> np.ndarray:
        """Positions, from the current one on, of all sets in the lists of ``chosen``."""
        lengths = stops[chosen] - heads[chosen]
        skipped = np.cumsum(lengths) - lengths
        return members[np.arange(lengths.sum()) + np.repeat(heads[chosen] - skipped, lengths)]

    answered, overlaps = ids[:0], np.zeros(len(sets), np.int64)
    in_answered = np.zeros(len(shingles), bool)
    in_own = np.zeros(len(shingles), bool)
    for k in range(len(sets)):
        own = ids[ends[k] : ends[k + 1]]
        added = own[~in_answered[own]]
        if 2 * len(added) < len(own):
            in_own[own] = True
            lost = answered[~in_own[answered]]
            in_own[own] = False
            now = overlaps + np.bincount(listed(added), minlength=len(sets)) - np.bincount(listed(lost), minlength=len(sets))
        else:
            in_answered[answered] = False
            answered, now = own, np.bincount(listed(own), minlength=len(sets))
            in_answered[own], overlaps = True, now
        heads[own] += 1
        last = np.searchsorted(sizes, sizes[k] * 100 // percent, "right")
        shared = now[k + 1 : last]
        for other in k + 1 + np.flatnonzero(100 * shared >= percent * (sizes[k] + sizes[k + 1 : last] - shared)):
            a, b = k, other
            while root[a] != a:
                root[a] = a = root[root[a]]
            while root[b] != b:
                root[b] = b = root[root[b]]
            root[max(a, b)] = min(a, b)
    while (root[root] != root).any():
        root = root[root]
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links; two link when 100 * shared >= ``percent`` * united shingles.

    Texts are compared as sets of distinct ``words``-word shingles without regard to the case of A-Z; a text with
    fewer words is one shingle.  Null and empty texts link with nothing.  Repeated rows link with each other.  Rows
    without an id link like others but name no group; a group of such rows alone has a null component_id.  Columns
    of ``docs`` other than doc_id and text are ignored, and an empty table gives no rows.

    Returns doc_id, n_shingles, component_id (the smallest id in the group), text_key (a hash of the text) and
    group_id (equal within a group; null for texts without words).
    """
    def keys_of(table: pa.Table) -> list[Keys]:
        sets = shingle_sets(table["text"], words)
        return [(np.concatenate(sets), None)]

    def rare_shared(table: pa.Table, counts: list[Counts]) -> pa.Table:
        ids, held, rare = [], [], []
        sets = shingle_sets(table["text"], words)
        spread = np.split(counts[0].of(np.concatenate(sets)), np.cumsum([len(s) for s in sets])[:-1])
        for own, seen in zip(sets, spread):
            ids.append(int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True))
            prefix = np.lexsort((own, seen))[: rare_prefix(len(own), percent)] if len(own) else own[:0].astype(int)
            shared = own[prefix[seen[prefix] > 1]].view(np.int64)
            held.append(own.view(np.int64) if len(shared) else None)
            rare.append(shared if len(shared) else None)
        long_lists = pa.list_(pa.int64())
        return pa.table({
            "doc_id": table["doc_id"], "text_key": table["text_key"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_id": pa.array(ids, pa.int64()),
            "shingles": pa.array(held, long_lists), "rare": pa.array(rare, long_lists),
        })

    schema = "doc_id long, text_key long, n_shingles long, set_id long, shingles array<long>, rare array<long>"
    sets = materialize(with_global_counts(in_cells(docs.select("doc_id", "text", text_key().alias("text_key"))), keys_of, rare_shared, schema, (True,)), "shingle-sets")
    distinct = sets.where("rare is not null").groupBy("set_id").agg(F.min("doc_id").alias("least_id"), F.first("shingles").alias("shingles"), F.first("rare").alias("rare"))
    distinct = materialize(distinct, "distinct-sets")

    holders = distinct.select("set_id", F.explode("rare").alias("shingle"))
    centres = holders.groupBy("shingle").agg(F.min("set_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    families = connected(holders.join(centres, "shingle").select(F.col("set_id").alias("a"), F.col("centre").alias("b")))
    roots = families.select("root").distinct().select(F.col("root").alias("set_id"), F.col("root").alias("family"))
    families = families.select(F.col("node").alias("set_id"), F.col("root").alias("family")).unionByName(roots)
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("x"), F.greatest(k, own).alias("y")))
    dealt = distinct.select("set_id", "shingles").join(families.join(blocks, "family"), "set_id").withColumn("pair", F.explode(pairs))

    def link(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        found = link_sets([np.asarray(s.values).view(np.uint64) for s in table["shingles"]], percent)
        return pa.table({"a": ids, "b": ids[found]})

    links = dealt.groupBy("family", "pair").applyInArrow(link, "a long, b long")
    groups = connected(links)
    groups = groups.select(F.col("node").alias("set_id"), "root").unionByName(groups.select(F.col("root").alias("set_id"), "root").distinct())
    named = distinct.select("set_id", "least_id").join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = named.join(least, "root").select("set_id", "root", "component_id")
    worded = F.col("n_shingles") > 0
    return sets.select("doc_id", "text_key", "n_shingles", "set_id").join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(worded & F.col("root").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key", F.when(worded, F.coalesce("root", "set_id")).alias("group_id"),
    )


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of linked ones, with all its columns: the one with the smallest id.

    All texts without words stay.  Rows equal in id and text count as one.
    """
    linked = link_similar(docs, words, percent).select(row_id().alias("_id"), F.col("text_key").alias("_key"), "group_id", F.col("doc_id").isNull().alias("late"))
    first = linked.where("group_id is not null").groupBy("group_id").agg(F.min(F.struct("late", "_id", "_key")).alias("first")).select("first._id", "first._key")
    return chosen_rows(docs, text_key(), first.unionByName(linked.where("group_id is null").select("_id", "_key")))
