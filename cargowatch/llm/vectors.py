"""Embedding vectors as whole numbers, in NumPy arrays over Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 28  # larger whole components count as this, so that sums of squares stay within 64 bits


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def usable_vectors(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Rows with a usable vector as long as that of the smallest vec_id; others can't be compared with it."""
    rows = embeddings.where(is_usable(F.col("embedding"))).select("vec_id", "embedding", *columns)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    return rows.where(F.size("embedding") == (first[0] if first else 0))


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
    return whole.astype(np.int64).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Rows that :func:`packed` made."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), kind).reshape(len(parts), -1) if parts else np.zeros((0, 0), kind)
