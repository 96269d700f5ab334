"""Alert feeds: the live monitoring feed and the critical-alert check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal, micros_between, round_half_up_quotient
from cargowatch.model import ACTIVE_STATUSES, Tables

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000

ALERT_COLUMNS = ["alert_type", "severity", "message", "shipment_id", "shipment_number", "company_name", "last_update"]


def alerts(t: Tables, as_of, offline_minutes: int = 30) -> DataFrame:
    """Live alert feed.

    GPS_OFFLINE (High): an active shipment whose truck's newest ping, over all
    of that truck's pings, is more than ``offline_minutes`` old; trucks that
    never pinged raise nothing.  DELAYED_DELIVERY (Medium): in transit past its
    ETA.  MISSING_PRODUCTS (High): every open loss of a known product.
    """
    now = as_of_literal(as_of)
    ships = t.shipments.select(
        F.col("id").alias("shipment_id"), "shipment_number", "company_id", "truck_id", "status", "estimated_arrival",
    ).join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")

    truck_last = (
        t.gps_tracking.filter(F.col("timestamp").isNotNull())
        .groupBy("truck_id")
        .agg(F.max("timestamp").alias("last_ping"))
    )
    silence = micros_between(now, F.col("last_ping"))
    offline = (
        ships.filter(F.col("status").isin(list(ACTIVE_STATUSES)))
        .join(t.trucks.select(F.col("id").alias("truck_id"), "user_assigned_name"), "truck_id")
        .join(truck_last, "truck_id")
        .filter(silence > F.lit(offline_minutes * MINUTE_US))
        .select(
            F.lit("GPS_OFFLINE").alias("alert_type"), F.lit("High").alias("severity"),
            F.concat_ws(
                "", F.lit("Truck "), F.coalesce("user_assigned_name", F.lit("")),
                F.lit(" has not sent GPS data for "),
                round_half_up_quotient(silence, F.lit(MINUTE_US)).cast("string"), F.lit(" minutes"),
            ).alias("message"),
            "shipment_id", "shipment_number", "company_name", F.col("last_ping").alias("last_update"),
        )
    )
    delayed = ships.filter((F.col("status") == "in_transit") & (F.col("estimated_arrival") < now)).select(
        F.lit("DELAYED_DELIVERY").alias("alert_type"), F.lit("Medium").alias("severity"),
        F.concat_ws("", F.lit("Shipment "), F.col("shipment_number"), F.lit(" is past estimated arrival time")).alias(
            "message"
        ),
        "shipment_id", "shipment_number", "company_name", F.col("estimated_arrival").alias("last_update"),
    )
    missing = (
        t.missing_products_log.filter(F.col("resolution_status") == "open")
        .select("shipment_id", "product_id", "missing_quantity", "reported_at")
        .join(t.products.select(F.col("id").alias("product_id"), "product_name"), "product_id")
        .join(ships.select("shipment_id", "shipment_number", "company_name"), "shipment_id")
        .select(
            F.lit("MISSING_PRODUCTS").alias("alert_type"), F.lit("High").alias("severity"),
            F.concat_ws(
                "", F.col("missing_quantity").cast("string"), F.lit(" units of "), F.col("product_name"),
                F.lit(" missing in shipment "), F.col("shipment_number"),
            ).alias("message"),
            "shipment_id", "shipment_number", "company_name", F.col("reported_at").alias("last_update"),
        )
    )
    return offline.unionByName(delayed).unionByName(missing)


def sort_alert_feed(feed: DataFrame) -> DataFrame:
    """Presentation order of the feed: High first, then Medium, newest first within each."""
    rank = F.when(F.col("severity") == "High", 1).when(F.col("severity") == "Medium", 2).otherwise(3)
    return feed.orderBy(rank, F.col("last_update").desc_nulls_last())


def critical_alerts(t: Tables, as_of, loss_over: float = 10000, silent_hours: int = 1, overdue_hours: int = 2,
                    loss_window_hours: int = 24) -> DataFrame:
    """Critical alerts with a stable id per alert.

    GPS_OFFLINE (CRITICAL): an active shipment with a known truck whose own
    newest ping is over an hour old.  OVERDUE_DELIVERY (HIGH): in transit and
    more than two hours past its ETA.  HIGH_VALUE_LOSS (CRITICAL): an open loss
    of a known shipment above ``loss_over`` reported in the last 24 hours.
    """
    now = as_of_literal(as_of)
    ship_last = (
        t.gps_tracking.filter(F.col("timestamp").isNotNull())
        .groupBy("shipment_id")
        .agg(F.max("timestamp").alias("last_ping"))
    )
    silence = micros_between(now, F.col("last_ping"))
    offline = (
        t.shipments.filter(F.col("status").isin(list(ACTIVE_STATUSES)))
        .select(F.col("id").alias("shipment_id"), "truck_id")
        .join(t.trucks.select(F.col("id").alias("truck_id"), "user_assigned_name"), "truck_id")
        .join(ship_last, "shipment_id")
        .filter(silence > F.lit(silent_hours * HOUR_US))
        .select(
            F.lit("GPS_OFFLINE").alias("alert_type"), F.lit("CRITICAL").alias("severity"),
            F.concat(
                F.lit("Truck "), F.col("user_assigned_name"), F.lit(" - No GPS signal for "),
                round_half_up_quotient(silence, F.lit(1_000_000)).cast("string"), F.lit(" seconds"),
            ).alias("message"),
            F.col("shipment_id").alias("affected_entity_id"), now.alias("created_at"),
            F.col("shipment_id").alias("_key"),
        )
    )
    late = micros_between(now, F.col("estimated_arrival"))
    overdue_before = now - F.make_dt_interval(hours=F.lit(overdue_hours))
    hours_text = (round_half_up_quotient(late, F.lit(HOUR_US // 100)) / F.lit(100)).cast("decimal(38,2)").cast("string")
    overdue = (
        t.shipments.filter((F.col("status") == "in_transit") & (F.col("estimated_arrival") < overdue_before))
        .select(
            F.lit("OVERDUE_DELIVERY").alias("alert_type"), F.lit("HIGH").alias("severity"),
            F.concat(F.lit("Shipment "), F.col("shipment_number"), F.lit(" is "), hours_text, F.lit(" hours overdue")).alias(
                "message"
            ),
            F.col("id").alias("affected_entity_id"), now.alias("created_at"), F.col("id").alias("_key"),
        )
    )
    reported_after = now - F.make_dt_interval(hours=F.lit(loss_window_hours))
    losses = (
        t.missing_products_log.filter(
            (F.col("resolution_status") == "open")
            & (F.col("estimated_loss_value") > F.lit(loss_over))
            & (F.col("reported_at") > reported_after)
        )
        .select(F.col("id").alias("_key"), "shipment_id", "estimated_loss_value", "reported_at")
        .join(t.shipments.select(F.col("id").alias("shipment_id"), "shipment_number"), "shipment_id")
        .select(
            F.lit("HIGH_VALUE_LOSS").alias("alert_type"), F.lit("CRITICAL").alias("severity"),
            F.concat(
                F.lit("Missing products worth ₹"), F.col("estimated_loss_value").cast("string"),
                F.lit(" in shipment "), F.col("shipment_number"),
            ).alias("message"),
            F.col("shipment_id").alias("affected_entity_id"), F.col("reported_at").alias("created_at"), "_key",
        )
    )
    out = offline.unionByName(overdue).unionByName(losses)
    alert_id = F.sha2(F.concat_ws("|", F.col("alert_type"), F.col("_key")), 256)
    return out.select(
        alert_id.alias("alert_id"), "alert_type", "severity", "message", "affected_entity_id", "created_at",
    )
