"""Suspicious device behaviour, found in stored pings and authentication attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargowatch.model import Tables
from cargowatch.operators.tracking import devices_by_key, geofence_violations

SEVERITY = {"impossible_speed": "high", "geo_fence_violation": "high", "duplicate_submission": "low", "rate_limit_exceeded": "medium"}


def repeated_pings(pings: DataFrame) -> DataFrame:
    """Pings that equal one with a smaller id in every other column; missing values equal each other."""
    same = Window.partitionBy(*[c for c in pings.columns if c != "id"]).orderBy("id")
    return pings.withColumn("_rank", F.rank().over(same)).filter("_rank > 1").drop("_rank")


def device_anomalies(t: Tables, max_speed: float = 200) -> DataFrame:
    """One row per stored row and anomaly it shows.

    Pings show speeds above ``max_speed`` km/h, positions outside the device's
    box and repeated submissions; authentication attempts show exceeded rate
    limits.  Pings without a device show nothing.  Devices that aren't
    registered have no company.
    """
    pings = t.gps_tracking.filter(F.col("esp_device_id").isNotNull())
    found = lambda rows, kind, row_id="id": rows.select(F.col(row_id).alias("source_id"), F.lit(kind).alias("anomaly_type"), "esp_device_id", F.col("timestamp").alias("detected_at"))
    outside = geofence_violations(t.replace(gps_tracking=pings)).filter("outside").select("ping_id")
    rows = (
        found(pings.filter(F.col("speed") > max_speed), "impossible_speed")
        .unionByName(found(pings.join(outside, F.col("id") == F.col("ping_id"), "left_semi"), "geo_fence_violation"))
        .unionByName(found(repeated_pings(pings), "duplicate_submission"))
        .unionByName(found(t.esp_auth_log.filter("auth_result = 'rate_limited'"), "rate_limit_exceeded"))
        .distinct()
    )
    severity = F.coalesce(*[F.when(F.col("anomaly_type") == kind, level) for kind, level in SEVERITY.items()])
    companies = devices_by_key(t).select("esp_device_id", "company_id")
    return rows.join(companies, "esp_device_id", "left").select(
        "source_id", "anomaly_type", "esp_device_id", "company_id", severity.alias("severity"), "detected_at"
    )


def not_yet_logged(anomalies: DataFrame, log: DataFrame) -> DataFrame:
    """Anomalies that the log lacks, as open log rows."""
    return anomalies.join(log, ["source_id", "anomaly_type"], "left_anti").withColumns(
        {"is_resolved": F.lit(False), "resolved_at": F.lit(None).cast("timestamp"), "resolution_notes": F.lit(None).cast("string")}
    )
