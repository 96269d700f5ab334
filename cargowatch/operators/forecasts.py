"""When shipments under way will arrive, judged by earlier trips to the same site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def exact_medians(values: DataFrame, key: str, value: str, bucket_width: int) -> DataFrame:
    """``n`` and the exact ``median`` of whole numbers per key, as twice its value (``doubled``), so that it is whole.

    Values are counted in buckets of ``bucket_width``.  Running totals of the
    counts show which bucket holds the middle ranks, and only its values are
    counted one by one.  No task sorts or holds all values of a key.
    """
    rows = values.select(key, F.col(value).alias("value"), F.floor(F.col(value) / bucket_width).alias("bucket"))
    up_to = lambda order, *keys: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    holds = lambda rank: (F.col(rank) > F.col("reached") - F.col("count")) & (F.col(rank) <= F.col("reached"))

    buckets = rows.groupBy(key, "bucket").count()
    buckets = buckets.withColumns({"reached": F.sum("count").over(up_to("bucket", key)), "n": F.sum("count").over(Window.partitionBy(key))})
    buckets = buckets.withColumns({"low": F.floor((F.col("n") + 1) / 2), "high": F.floor((F.col("n") + 2) / 2)})
    middle = buckets.filter(holds("low") | holds("high")).select(key, "bucket", "n", "low", "high", (F.col("reached") - F.col("count")).alias("before"))

    exact = rows.join(middle, [key, "bucket"]).groupBy(key, "bucket", "n", "low", "high", "before", "value").count()
    exact = exact.withColumn("reached", F.col("before") + F.sum("count").over(up_to("value", key, "bucket")))
    doubled = F.sum(F.when(holds("low"), F.col("value")).otherwise(0) + F.when(holds("high"), F.col("value")).otherwise(0))
    return exact.groupBy(key, "n").agg(doubled.alias("doubled"))


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column))


def arrival_forecast(shipments: DataFrame) -> DataFrame:
    """Expected arrival and delay of every started shipment in transit.

    A trip lasts from start to delivery.  The expected length is the median of
    all trips to the same site, or of all trips anywhere for a site without
    any; NULL when nothing was ever delivered.
    """
    trips = shipments.filter(
        F.col("status").isin("delivered", "partially_delivered") & (F.col("delivered_at") >= F.col("started_at"))
    ).select("destination_id", (_micros("delivered_at") - _micros("started_at")).alias("length"))
    sites = exact_medians(trips.filter("destination_id is not null"), "destination_id", "length", HOUR_US)
    # One row, also for a table without any trip.
    everywhere = exact_medians(trips.withColumn("all", F.lit(1)), "all", "length", HOUR_US // 60).agg(F.max("doubled"))

    travelling = shipments.filter((F.col("status") == "in_transit") & F.col("started_at").isNotNull())
    doubled = F.coalesce("doubled", everywhere.scalar())
    arrival = _micros("started_at") + doubled / 2
    return travelling.join(sites, "destination_id", "left").select(
        F.col("id").alias("shipment_id"), "destination_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("site_deliveries"),
        (doubled / (2 * HOUR_US)).alias("expected_hours"),
        F.timestamp_micros(F.floor(arrival)).alias("predicted_arrival"),
        ((_micros("started_at") - _micros("estimated_arrival") + doubled / 2) / HOUR_US).alias("delay_hours"),
    )
