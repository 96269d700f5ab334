"""Retention: expiring pings and logs, archiving old shipments, the nightly job.

Cut-offs are strict (``timestamp < as_of - age``), so rows at the cut-off and
rows without a timestamp stay.  Each operator returns the kept and removed
rows as DataFrames plus a one-row summary; writing them is up to the caller
(see :func:`run_daily_maintenance`).
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal
from cargowatch.model import Tables
from cargowatch.operators.reports import company_statistics
from cargowatch.sources.layers import read_table
from cargowatch.sources.sinks import current_version, publish_snapshot

Split = namedtuple("Split", ["kept", "removed", "summary"])
Archive = namedtuple("Archive", ["live", "archived", "summary", "ids"])


def days_before(as_of, days: int) -> Column:
    return as_of_literal(as_of) - F.make_dt_interval(F.lit(days))


def months_before(as_of, months: int) -> Column:
    return F.add_months(as_of_literal(as_of), -months).cast("timestamp")


def _split(df: DataFrame, ts: str, cutoff: Column, removed_name: str, kept_name: str) -> Split:
    old = F.coalesce(F.col(ts) < cutoff, F.lit(False))
    flagged = df.withColumn("_old", old)
    summary = flagged.agg(
        F.count_if("_old").alias(removed_name), F.count_if(~F.col("_old")).alias(kept_name)
    )
    return Split(df.filter(~old), df.filter(old), summary)


def expire_gps(t: Tables, as_of, days: int = 2) -> Split:
    """Pings older than ``days`` are removed; summary columns ``removed`` and ``kept``."""
    return _split(t.gps_tracking, "timestamp", days_before(as_of, days), "removed", "kept")


def expire_device_logs(t: Tables, as_of, days: int = 90) -> Split:
    """Authentication log rows older than ``days``; summary ``auth_logs_removed``, ``auth_logs_kept``."""
    return _split(t.esp_auth_log, "timestamp", days_before(as_of, days), "auth_logs_removed", "auth_logs_kept")


def expire_audit_logs(audit_log: DataFrame, as_of, months: int = 12) -> Split:
    """Audit rows older than ``months`` calendar months; summary has the count and the cutoff."""
    cutoff = months_before(as_of, months)
    s = _split(audit_log, "timestamp", cutoff, "deleted_count", "kept")
    return Split(s.kept, s.removed, s.summary.select("deleted_count", cutoff.alias("cutoff_date")))


def archive_shipments(t: Tables, as_of, months: int = 6) -> Archive:
    """Move delivered or cancelled shipments delivered before the cutoff, with every child row.

    ``live`` and ``archived`` are dicts of table name to DataFrame; live plus
    archived rows equal the input in every table.
    """
    cutoff = months_before(as_of, months)
    old = t.shipments.filter(
        F.col("status").isin("delivered", "cancelled") & F.coalesce(F.col("delivered_at") < cutoff, F.lit(False))
    )
    ids = old.select(F.col("id").alias("shipment_id"))
    live = {"shipments": t.shipments.join(ids.withColumnRenamed("shipment_id", "id"), "id", "left_anti")}
    archived = {"shipments": old}
    for name in ("shipment_items", "gps_tracking", "rfid_scans", "missing_products_log"):
        live[name] = t.table(name).join(ids, "shipment_id", "left_anti")
        archived[name] = t.table(name).join(ids, "shipment_id", "left_semi")
    counts = (
        old.select(F.lit(1).alias("s"), F.lit(0).alias("i"))
        .unionByName(archived["shipment_items"].select(F.lit(0).alias("s"), F.lit(1).alias("i")))
        .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("shipments_archived"),
             F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("items_archived"))
        .select("shipments_archived", "items_archived", cutoff.alias("cutoff_date"))
    )
    return Archive(live, archived, counts, ids)


COMPACTION_KEYS = {
    "gps_tracking": ("shipment_id", "timestamp"),
    "shipment_items": ("shipment_id", "id"),
    "rfid_scans": ("shipment_id", "scan_timestamp"),
}


def compacted(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The same rows laid out for pruning: clustered and sorted by the keys, a shipment with many rows over several files."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def run_daily_maintenance(t: Tables, out_root: str, as_of, gps_days: int = 2) -> DataFrame:
    """Nightly job: expire pings, publish fresh company statistics, compact three tables.

    New versions of ``gps_tracking``, ``shipment_items`` and ``rfid_scans``
    and the statistics snapshot are published under ``out_root``; when
    ``out_root`` already holds published versions of those tables, the job
    continues from them, so a rerun at the same ``as_of`` removes nothing
    more.  Returns one summary row (gps_points_removed, statistics_rows,
    completed_at).
    """
    # A rerun continues from the tables the previous run published.
    for name in ("gps_tracking", "shipment_items", "rfid_scans"):
        if current_version(t.spark, out_root, name) is not None:
            t = t.replace(**{name: read_table(t.spark, out_root, name)})
    pings = expire_gps(t, as_of, gps_days)
    removed = pings.summary.first()["removed"]
    stats = company_statistics(t, as_of)
    version = publish_snapshot(stats, out_root, "company_statistics")
    stats_rows = t.spark.read.parquet(f"{out_root.rstrip('/')}/company_statistics/data/v={version}").count()
    publish_snapshot(compacted(pings.kept, COMPACTION_KEYS["gps_tracking"]), out_root, "gps_tracking")
    for name in ("shipment_items", "rfid_scans"):
        publish_snapshot(compacted(t.table(name), COMPACTION_KEYS[name]), out_root, name)
    return t.spark.range(1).select(
        F.lit(removed).cast("bigint").alias("gps_points_removed"),
        F.lit(stats_rows).cast("bigint").alias("statistics_rows"),
        as_of_literal(as_of).alias("completed_at"),
    )


def daily_maintenance_summary(t: Tables, as_of, gps_days: int = 2) -> DataFrame:
    """The summary row the nightly job would return, computed without writing anything."""
    pings = expire_gps(t, as_of, gps_days).summary
    companies = t.companies.agg(F.count(F.lit(1)).alias("statistics_rows"))
    return pings.select(F.col("removed").alias("gps_points_removed"), F.lit(1).alias("_k")).join(
        companies.withColumn("_k", F.lit(1)), "_k"
    ).select("gps_points_removed", "statistics_rows", as_of_literal(as_of).alias("completed_at"))
