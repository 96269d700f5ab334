"""Stored tables that change without being rewritten.

A published version of a table is a list of layers.  Most hold rows, in files that never change; some hold the keys
of deleted rows, which readers leave out.  Deleting therefore writes only keys, and :func:`compact` later folds them
in.  Rows can be laid out by day or month: then old ones expire by leaving their layers out of the next version, and
only the period that the cutoff lies in is written anew.

Versions are published like those of :mod:`cargowatch.sources.sinks`, and readers keep the version they opened.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargowatch.sources.sinks import current_version, new_version, publish_snapshot

_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


class Layer(NamedTuple):
    """Files of one kind: rows, or keys of rows that are gone (``deletes`` then names the table's key column).

    ``since`` and ``until`` (UTC, as text) enclose the times of its rows, if known; rows without a time never expire
    and have neither, but are marked by an empty ``since``.
    """

    path: str
    deletes: str | None = None
    since: str | None = None
    until: str | None = None


def _base(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def layers_of(spark: SparkSession, root: str, name: str, stored: str | None = None) -> list[Layer]:
    """The layers of the published version under ``root``; before the first one, the table stored at ``stored``."""
    version = current_version(spark, root, name)
    if version is None:
        if stored is None:
            raise FileNotFoundError(f"no published version of {name} under {root}")
        return [Layer(stored)]
    published = spark.read.parquet(f"{_base(root, name)}/published/v={version}")
    if "path" not in published.columns:
        return [Layer(f"{_base(root, name)}/data/v={version}")]
    return [Layer(*row) for row in published.orderBy("position").select(*Layer._fields).collect()]


def publish_layers(spark: SparkSession, root: str, name: str, layers: list[Layer], version: str | None = None) -> str:
    """Make ``layers`` the current version of the table."""
    version = version or new_version()
    rows = [(version, k, *layer) for k, layer in enumerate(layers)]
    listed = spark.createDataFrame(rows, "version string, position int, path string, deletes string, since string, until string")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{_base(root, name)}/published/v={version}")
    return version


def read_layers(spark: SparkSession, layers: list[Layer]) -> DataFrame:
    """The table's rows without the deleted ones."""
    df = spark.read.parquet(*[layer.path for layer in layers if layer.deletes is None])
    for column in sorted({layer.deletes for layer in layers if layer.deletes}):
        gone = spark.read.parquet(*[layer.path for layer in layers if layer.deletes == column])
        df = df.join(gone, df[column] == gone["key"], "left_anti")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table published under ``root``, in layers or as a whole."""
    return read_layers(spark, layers_of(spark, root, name))


def write_keys(keys: DataFrame, root: str, name: str) -> str:
    """Store the keys of deleted rows (the only column of ``keys``) for the layers of one or more tables."""
    path = f"{_base(root, name)}/deleted/v={new_version()}"
    keys.toDF("key").distinct().write.mode("errorifexists").parquet(path)
    return path


def delete_keys(spark: SparkSession, root: str, name: str, column: str, keys_path: str, stored: str | None = None) -> str:
    """Publish a version without the rows whose ``column`` is among the keys at ``keys_path``; writes no rows."""
    return publish_layers(spark, root, name, [*layers_of(spark, root, name, stored), Layer(keys_path, column)])


def append_rows(df: DataFrame, root: str, name: str, stored: str | None = None) -> str:
    """Publish a version with further rows; those already stored aren't touched.  The first version may be new."""
    spark = df.sparkSession
    before = layers_of(spark, root, name, stored) if stored or current_version(spark, root, name) else []
    path = f"{_base(root, name)}/data/v={new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return publish_layers(spark, root, name, [*before, Layer(path)])


def expire(spark: SparkSession, root: str, name: str, time: str, cutoff: Column, period: str = "day", stored: str | None = None) -> str:
    """Publish a version without rows whose ``time`` is before ``cutoff``.

    Layers of other periods stay as they are.  Rows in layers that hold any time, as at first, are laid out by
    ``period`` (``day`` or ``month``).
    """
    limit = spark.range(1).select(F.date_format(cutoff, _TIME)).first()[0]
    layers = layers_of(spark, root, name, stored)
    undated = lambda layer: layer.since == ""
    staying = [x for x in layers if x.deletes or undated(x) or x.since is not None and x.since >= limit]
    mixed = [x for x in layers if x not in staying and (x.until is None or x.until > limit)]
    if mixed:
        version = new_version()
        path = f"{_base(root, name)}/data/v={version}"
        start = F.date_trunc(period, F.col(time))
        rows = spark.read.parquet(*[x.path for x in mixed]).filter(F.col(time).isNull() | (F.col(time) >= cutoff))
        rows.withColumn("period", F.date_format(start, "yyyy-MM-dd")).repartitionByRange("period", time).write.partitionBy("period").parquet(path)
        end = F.date_format(start + F.expr(f"interval 1 {period}"), _TIME)
        periods = rows.select(F.date_format(start, "yyyy-MM-dd"), F.when(start.isNotNull(), F.date_format(F.greatest(start, cutoff), _TIME)), end).distinct().collect()
        staying += [Layer(f"{path}/period={day or _UNDATED}", None, since or "", until) for day, since, until in sorted(periods, key=str)]
        if not periods:  # an empty table still has its columns
            rows.write.parquet(f"{path}/empty")
            staying.append(Layer(f"{path}/empty", None, ""))
    elif all(x.deletes for x in staying):
        emptied = f"{_base(root, name)}/data/v={new_version()}"
        spark.read.parquet(*[x.path for x in layers if not x.deletes]).limit(0).write.parquet(emptied)
        staying.append(Layer(emptied, None, ""))
    return publish_layers(spark, root, name, staying)


def compact(spark: SparkSession, root: str, name: str, stored: str | None = None) -> str:
    """Publish the table as one layer of rows, with all deleted ones left out for good."""
    return publish_snapshot(read_layers(spark, layers_of(spark, root, name, stored)), root, name)
