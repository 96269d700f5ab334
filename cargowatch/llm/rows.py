"""Carry decisions about documents back to their full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_ID = -(2**63)


def row_id() -> Column:
    """The document's id, with one value for rows without any."""
    return F.coalesce("doc_id", F.lit(NO_ID))


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def chosen_rows(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """One row of ``docs``, with its own columns, for each distinct pair of ``chosen`` (_id, _key)."""
    rows = docs.select(F.struct("*").alias("_row"), row_id().alias("_id"), key.alias("_key"))
    first = F.row_number().over(Window.partitionBy("_id", "_key").orderBy(F.xxhash64("_row")))
    found = rows.join(chosen.select("_id", "_key").distinct(), ["_id", "_key"])
    return found.withColumn("_first", first).where("_first = 1").select("_row.*")
