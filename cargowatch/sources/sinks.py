"""Writing results: versioned snapshots published in one step, JSON documents.

There is no table format here, so publication is a directory convention: a
snapshot is written under ``{root}/{name}/data/v={version}`` and becomes
current when a one-row marker for that version lands under
``{root}/{name}/published``.  A marker appears only when its write job
commits, so readers either see the previous version or the new one, never a
mix; old versions stay readable until someone removes them.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version label that sorts in publication order."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{os.urandom(3).hex()}"


def publish_snapshot(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of snapshot ``name`` and publish it; returns the version."""
    version = version or new_version()
    base = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(f"{base}/data/v={version}")
    spark = df.sparkSession
    marker = spark.range(1).select(F.lit(version).alias("version"))
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{base}/published/v={version}")
    return version


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}/published"
    try:
        row = spark.read.parquet(base).agg(F.max("version")).first()
    except Exception as exc:  # no snapshot published yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


def read_snapshot(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """The published (or a named) version of snapshot ``name``, as :func:`publish_snapshot` wrote it."""
    version = version or current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no published snapshot {name} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/data/v={version}")


# Keep NULL fields and full microsecond precision, in UTC with an explicit zone.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_documents(df: DataFrame) -> DataFrame:
    """One JSON object per row, every column present as a key (NULL written as null)."""
    return df.select(
        F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("doc")
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write each row as one JSON line, NULL fields kept."""
    json_documents(df).write.mode("errorifexists").text(path)
