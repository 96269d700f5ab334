"""Compress vectors to a few bytes: each is cut into parts, and a part becomes the number of its codebook entry.

Codebooks are learned by Lloyd's rounds whose members stay where they are.  Rows are dealt by (position, entry, salt),
so the owners of an entry hold its members and add them up in place; the salt spreads an entry that holds a large
share of all rows.  After an update only parts whose nearest entry has changed move on, to their new owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.vectors import packed, scaled, unpacked, usable_vectors

SCALE = 1024
_MEMBER = "position int, entry int, salt int, part binary, moved boolean"
_PAIRS = 1 << 22  # distances worked out at once


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry, exactly; the lower index wins ties."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4.0 * entries.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    entries, own = entries.astype(kind), (entries.astype(kind) ** 2).sum(1)
    found, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    step = max(1, _PAIRS // len(entries))
    for k in range(0, len(parts), step):
        some = parts[k : k + step].astype(kind)
        apart = own - 2 * (some @ entries.T)
        best = apart.argmin(1)
        found[k : k + step] = best
        errors[k : k + step] = apart[np.arange(len(some)), best] + (some**2).sum(1)
    return found, errors


def _members(vectors: DataFrame, positions: int, salts: int) -> DataFrame:
    """One row for each part of each vector, not yet with any owner."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = scaled(batch["embedding"], SCALE).astype(np.int32)
            n, salt = len(whole), batch["salt"]
            for position, part in enumerate(np.split(whole, positions, 1)):
                columns = [pa.array(np.full(n, position, np.int32)), pa.array(np.full(n, -1, np.int32)), salt, packed(part), pa.array(np.ones(n, bool))]
                yield pa.RecordBatch.from_arrays(columns, names=["position", "entry", "salt", "part", "moved"])

    salt = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(salts)).cast("int").alias("salt")
    return vectors.select("embedding", salt).mapInArrow(cut, _MEMBER)


def _reassigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Members with their nearest entries, marked where those are new."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, at, before = unpacked(batch["part"], np.int32), batch["position"].to_numpy(), batch["entry"].to_numpy()
            entry = np.empty(len(at), np.int32)
            for position in np.unique(at):
                entry[at == position] = nearest(parts[at == position], codebooks[position])[0]
            yield pa.RecordBatch.from_arrays([batch["position"], pa.array(entry), batch["salt"], batch["part"], pa.array(entry != before)], names=["position", "entry", "salt", "part", "moved"])

    return members.mapInArrow(assign, _MEMBER)


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry that has members replaced by floor(sum / count) of their components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = codebooks.shape
        sums, counts = np.zeros((shape[0] * shape[1], shape[2]), np.int64), np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            owner = batch["position"].to_numpy().astype(np.int64) * shape[1] + batch["entry"].to_numpy()
            order = np.argsort(owner, kind="stable")
            held, begins = np.unique(owner[order], return_index=True)
            if len(held):
                sums[held] += np.add.reduceat(unpacked(batch["part"], np.int32)[order].astype(np.int64), begins)
                counts += np.bincount(owner, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], names=["owner", "n", "sums"])

    parts = members.mapInArrow(add_up, "owner long, n long, sums array<long>")
    totals = parts.groupBy("owner").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[k]) for k in range(codebooks.shape[2]))).alias("sums"))
    new = codebooks.reshape(-1, codebooks.shape[2]).copy()
    for owner, n, sums in totals.collect():  # one row an entry at most
        new[owner] = np.asarray(sums, np.int64) // n
    return new.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks (position, entry, component) of usable vectors, or None if there are none.

    They start as the parts of the vectors with the smallest ids and are as many as there are vectors, if those are
    fewer than ``entries``.  The driver holds nothing but the codebooks.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return None
    codebooks = np.stack(np.split(scaled(first, SCALE), positions, 1))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members, held = _members(vectors, positions, partitions), []
    for _ in range(rounds):
        placed = _reassigned(members, codebooks).persist(StorageLevel.MEMORY_AND_DISK)
        moving = placed.where("moved").repartition(partitions, "position", "entry", "salt")
        members = placed.where("not moved").unionByName(moving).persist(StorageLevel.MEMORY_AND_DISK)
        codebooks = _updated(members, codebooks)
        for old in [placed, *held]:
            old.unpersist()
        held = [members]
    for old in held:
        old.unpersist()
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Adds ``code`` (two hex digits for each part) and ``error`` (squared distance to the entries) to usable vectors."""
    kept = [f for f in vectors.schema if f.name != "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, book) for part, book in zip(np.split(scaled(batch["embedding"], SCALE), len(codebooks), 1), codebooks)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            columns = [batch[f.name] for f in kept] + [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), "code", "error"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return vectors.mapInArrow(encode, f"{fields}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all usable vectors: vec_id, code, error, label_error (summed over rows with the same label), codebooks_sha256.

    Components count as floor(1024 * x), from -2^28 to 2^28.  Rows whose vector is null, empty or holds null or
    non-finite components are left out, as are those whose vector has another length than that of the smallest id.
    That length must be a multiple of ``positions``.  Repeated rows count as often as they occur, rows without an id
    come last, null labels count as equal, other columns are ignored, and an empty table gives no rows.
    """
    vectors = usable_vectors(embeddings, "label")
    codebooks = learn_codebooks(vectors, positions, entries, rounds)
    if codebooks is None:
        return vectors.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    coded = encode_vectors(vectors, codebooks)
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
