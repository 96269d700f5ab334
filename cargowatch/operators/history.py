"""The users' audit log as a history of single fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal

RECORD = ("table_name", "record_id", "field")


def _fields(json: str) -> Column:
    """The top-level values of a JSON object by key; NULL for any other text."""
    return F.try_variant_get(F.try_parse_json(F.col(json)), "$", "map<string,variant>")


def _value(fields: str) -> Column:
    """The field's value with what is needed to compare it; NULL when the key is absent."""
    v = F.try_element_at(F.col(fields), F.col("field"))
    kind = F.schema_of_variant(v)
    number = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    return F.when(v.isNotNull(), F.struct(
        F.when(number, "number").when(kind == "STRING", "string").when(kind == "VOID", "null").otherwise("other").alias("kind"),
        kind.isin("FLOAT", "DOUBLE").alias("floating"),
        F.try_variant_get(v, "$", "string").alias("text"),
        F.when(number, F.try_variant_get(v, "$", "double")).alias("number"),
    ))


def _equal(a: str, b: str) -> Column:
    """Numbers by value, texts exactly, JSON null only to itself."""
    as_number = (F.col(f"{a}.floating") | F.col(f"{b}.floating")) & F.col(f"{a}.number").eqNullSafe(F.col(f"{b}.number"))
    numbers = (F.col(f"{a}.kind") == "number") & as_number
    return (F.col(f"{a}.kind") == F.col(f"{b}.kind")) & (numbers | F.col(f"{a}.text").eqNullSafe(F.col(f"{b}.text")))


def field_history(audit_logs: DataFrame) -> DataFrame:
    """One row per audit log entry and field it concerns, and whether the change before it went unlogged.

    ``unlogged`` compares the entry's old value with the new value of the
    record's latest earlier entry for that field.  It is NULL for entries
    without a time or record, which are never earlier entries either.

    The earlier value is looked up within the day first; values of earlier
    days come from one row per field and day.  So the window of a record with
    a very long history holds a day of it at most.
    """
    parsed = audit_logs.withColumns({"_old": _fields("old_values"), "_new": _fields("new_values")})
    keys = F.array_union(F.coalesce(F.map_keys("_old"), F.array()), F.coalesce(F.map_keys("_new"), F.array()))
    entries = parsed.withColumn("field", F.explode(keys)).select(
        F.col("id").alias("log_id"), *RECORD, "action", "user_id", F.col("timestamp").alias("changed_at"),
        _value("_old").alias("old"), _value("_new").alias("new"),
    )
    placed = F.col("changed_at").isNotNull() & F.col("table_name").isNotNull() & F.col("record_id").isNotNull()
    ordered = entries.filter(placed).withColumn("day", F.to_date("changed_at"))

    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_day = F.last("new", ignorenulls=True).over(earlier("changed_at", "log_id").partitionBy(*RECORD, "day"))
    order = F.when(F.col("new").isNotNull(), F.struct("changed_at", "log_id"))
    days = ordered.groupBy(*RECORD, "day").agg(F.max_by("new", order).alias("new"))
    days = days.withColumn("carried", F.last("new", ignorenulls=True).over(earlier("day").partitionBy(*RECORD))).drop("new")
    compared = ordered.withColumn("same_day", same_day).join(days, [*RECORD, "day"]).withColumn("before", F.coalesce("same_day", "carried"))
    unlogged = F.col("old").isNotNull() & F.col("before").isNotNull() & ~F.coalesce(_equal("old", "before"), F.lit(False))

    columns = [
        "log_id", "field", "table_name", "record_id", "action", "user_id", "changed_at",
        F.col("old.text").alias("old_value"), F.col("new.text").alias("new_value"),
    ]
    return compared.select(*columns, unlogged.alias("unlogged")).unionByName(
        entries.filter(~placed).select(*columns, F.lit(None).cast("boolean").alias("unlogged"))
    )


def _plain(value: Column) -> Column:
    """The field's value as text, numbers without exponent or trailing zeros."""
    number = F.when(value["floating"], F.coalesce(value["number"].try_cast("decimal(38,18)").cast("string"), value["text"])).otherwise(value["text"])
    short = F.regexp_replace(F.regexp_replace(number, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(value["kind"] == "number", short).when(value["kind"] != "null", value["text"])


def undone_changes(audit_logs: DataFrame, moment: str) -> DataFrame:
    """What records held at ``moment``, for every field that users changed since.

    A field's value is the old value in its first entry since then.  A record
    whose first entry has no old values was created by it and did not exist.
    Entries without a time or record are ignored.  First entries are found by
    partial aggregation, so a record with a very long log is no burden.
    """
    since = audit_logs.filter(
        (F.col("timestamp") >= as_of_literal(moment)) & F.col("table_name").isNotNull() & F.col("record_id").isNotNull()
    )
    order = F.struct("timestamp", "id")
    records = since.groupBy("table_name", "record_id").agg(F.min_by(F.col("old_values").isNotNull(), order).alias("existed"))
    parsed = since.withColumns({"_old": _fields("old_values"), "_new": _fields("new_values")})
    keys = F.array_union(F.coalesce(F.map_keys("_old"), F.array()), F.coalesce(F.map_keys("_new"), F.array()))
    entries = parsed.withColumn("field", F.explode(keys)).withColumn("value", _value("_old"))
    first = entries.groupBy(*RECORD).agg(F.min_by(F.struct(_plain(F.col("value")).alias("text")), order)["text"].alias("value"))
    return first.join(records, ["table_name", "record_id"]).select(*RECORD, "existed", F.when(F.col("existed"), F.col("value")).alias("value"))


def restored_table(current: DataFrame, undone: DataFrame, name: str) -> DataFrame:
    """Table ``name`` before the changes in ``undone``, as :func:`undone_changes` returns them.

    Records that did not exist are left out, and deleted ones return with the
    fields that were logged.  Fields without a change keep their value.
    """
    records = undone.filter(F.col("table_name") == name).groupBy("record_id").agg(
        F.first("existed").alias("_existed"), F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_was")
    )

    def restored(field) -> Column:
        if field.name == "id":
            return F.coalesce("id", "record_id").alias("id")
        was = F.col("_was")[field.name]
        nested = field.dataType.typeName() in ("struct", "array", "map")
        old = F.from_json(was, field.dataType) if nested else was.try_cast(field.dataType)
        changed = F.coalesce(F.map_contains_key("_was", field.name), F.lit(False))
        return F.when(changed, old).otherwise(F.col(field.name)).alias(field.name)

    both = current.join(records, current["id"] == records["record_id"], "full")
    return both.filter(F.coalesce("_existed", F.lit(True))).select(*[restored(f) for f in current.schema.fields])
