"""Shipment, product and company reports.

Pattern used throughout: aggregate each fact table at its own grain first
(partial aggregation runs before the shuffle), then join the small results to
the dimension rows.  Nothing is summed after a fan-out join, so no total is
multiplied by another table's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal, count_where, percent_2dp
from cargowatch.model import ACTIVE_STATUSES, COMPLETED_STATUSES, FINISHED_STATUSES, Tables

SHIPMENT_DETAIL_COLUMNS = [
    "shipment_id", "shipment_number", "shipment_status", "shipment_created", "started_at",
    "estimated_arrival", "delivered_at", "company_id", "company_name", "company_code", "truck_id",
    "registration_number", "truck_name", "truck_type", "driver_name", "driver_phone", "origin_location",
    "origin_latitude", "origin_longitude", "destination_location", "destination_latitude",
    "destination_longitude", "rfid_destination_id", "rfid_location_name", "destination_esp_id",
    "shipment_value", "total_items", "items_delivered", "items_missing", "notes",
]


def company_names(t: Tables) -> DataFrame:
    return t.companies.select(F.col("id").alias("company_id"), "company_name", "company_code")


def line_counts(t: Tables) -> DataFrame:
    """Per shipment id: manifest line count and delivered / missing line counts."""
    return t.shipment_items.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        count_where(F.col("status") == "delivered").alias("items_delivered"),
        count_where(F.col("status") == "missing").alias("items_missing"),
    )


def shipment_details(t: Tables, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """One row per shipment with its company, truck and site, plus line counts.

    Shipments whose company, truck or destination row is missing are dropped
    (inner joins).  ``statuses`` restricts the shipments before any join.
    """
    s = t.shipments
    if statuses is not None:
        s = s.filter(F.col("status").isin(list(statuses)))
    s = s.select(
        F.col("id").alias("shipment_id"), "shipment_number", F.col("status").alias("shipment_status"),
        F.col("created_at").alias("shipment_created"), "started_at", "estimated_arrival", "delivered_at",
        "company_id", "truck_id", "destination_id", "origin_location", "origin_latitude", "origin_longitude",
        "destination_location", "destination_latitude", "destination_longitude",
        F.col("total_value").alias("shipment_value"), "notes",
    )
    trucks = t.trucks.select(
        F.col("id").alias("truck_id"), "registration_number", F.col("user_assigned_name").alias("truck_name"),
        "truck_type", "driver_name", "driver_phone",
    )
    sites = t.rfid_destinations.select(
        F.col("id").alias("destination_id"), F.col("location_name").alias("rfid_location_name"),
        F.col("esp_device_id").alias("destination_esp_id"),
    )
    out = (
        s.join(company_names(t), "company_id")
        .join(trucks, "truck_id")
        .join(sites, "destination_id")
        .withColumn("rfid_destination_id", F.col("destination_id"))
        .join(line_counts(t), "shipment_id", "left")
    )
    out = out.fillna(0, subset=["total_items", "items_delivered", "items_missing"])
    return out.select(*SHIPMENT_DETAIL_COLUMNS)


def active_shipments(t: Tables) -> DataFrame:
    """Shipment details of shipments still under way (pending or in transit)."""
    return shipment_details(t, ACTIVE_STATUSES)


def shipment_history(t: Tables) -> DataFrame:
    """Shipment details of finished shipments (delivered, partially delivered, cancelled)."""
    return shipment_details(t, FINISHED_STATUSES)


def missing_products_report(t: Tables) -> DataFrame:
    """Every loss row with its shipment, company, product and category."""
    ships = t.shipments.select(
        F.col("id").alias("shipment_id"), "shipment_number", F.col("status").alias("shipment_status"),
        "delivered_at", "company_id",
    )
    products = t.products.select(
        F.col("id").alias("product_id"), "product_name", "sku",
        F.col("category.category_name").alias("product_category"),
    )
    return (
        t.missing_products_log.join(ships, "shipment_id")
        .join(company_names(t), "company_id")
        .join(products, "product_id")
        .select(
            F.col("id").alias("log_id"), "reported_at", "discrepancy_type", "resolution_status",
            "shipment_number", "shipment_status", "delivered_at", "company_name", "company_code",
            "product_name", "sku", "product_category", "expected_quantity", "received_quantity",
            "missing_quantity", "estimated_loss_value", "rfid_tag", "resolution_notes",
        )
    )


def lost_goods_search(t: Tables) -> DataFrame:
    """Open losses with every scan of the missing goods' tag, to show which turned up since and where.

    A loss without a tag takes that of its manifest line.  Tags are compared
    without case and outer spaces.  ``astray`` says that the last scan was at
    another site than the shipment's destination.  Only scans of missing tags
    are aggregated, and a tag scanned very often costs one row per map task.
    """
    tag = lambda column: F.nullif(F.lower(F.trim(column)), F.lit(""))
    losses = t.missing_products_log.filter(F.col("resolution_status").isin("open", "investigating")).select(
        F.col("id").alias("loss_id"), "shipment_id", "rfid_tag",
        F.when(F.col("rfid_tag").isNull(), F.col("shipment_item_id")).alias("line"),
    )
    lines = t.shipment_items.select(F.col("id").alias("line"), F.col("rfid_tag").alias("line_tag"))
    sites = t.shipments.select(
        F.col("id").alias("shipment_id"), F.col("destination_id").alias("site"), F.lit(True).alias("shipped")
    )
    tagged = losses.join(lines, "line", "left").withColumn("tag", tag(F.coalesce("rfid_tag", "line_tag")))
    scans = t.rfid_scans.select(tag(F.col("rfid_tag")).alias("tag"), "id", "scan_timestamp", "destination_id")
    seen = scans.join(tagged.select("tag"), "tag", "left_semi").groupBy("tag").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.max_by(F.struct("scan_timestamp", "destination_id"), F.struct("scan_timestamp", "id")).alias("last"),
    )
    return tagged.join(seen, "tag", "left").join(sites, "shipment_id", "left").select(
        "loss_id", "shipment_id", F.coalesce("sightings", F.lit(0)).alias("sightings"),
        F.col("last.scan_timestamp").alias("last_seen_at"), F.col("last.destination_id").alias("last_site_id"),
        F.when(F.col("last").isNotNull() & F.col("shipped"), ~F.col("last.destination_id").eqNullSafe(F.col("site"))).alias("astray"),
    )


def rfid_scan_activity(t: Tables) -> DataFrame:
    """Every scan with its shipment, company, site and product, classified."""
    ships = t.shipments.select(
        F.col("id").alias("shipment_id"), "shipment_number", F.col("status").alias("shipment_status"), "company_id",
    )
    sites = t.rfid_destinations.select(
        F.col("id").alias("destination_id"), F.col("location_name").alias("destination_name"),
        F.col("esp_device_id").alias("scanner_device_id"),
    )
    line_products = t.shipment_items.select(F.col("id").alias("shipment_item_id"), "product_id").join(
        t.products.select(F.col("id").alias("product_id"), F.col("product_name").alias("line_product")),
        "product_id", "left",
    )
    scans = t.rfid_scans.select(
        F.col("id").alias("scan_id"), "scan_timestamp", "rfid_tag", "is_expected", "is_matched",
        "shipment_id", "destination_id", "shipment_item_id",
    )
    out = (
        scans.join(ships, "shipment_id")
        .join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")
        .join(sites, "destination_id")
        .join(line_products, "shipment_item_id", "left")
    )
    product_name = F.when(F.col("shipment_item_id").isNull(), F.lit("Unknown/Unmatched")).otherwise(
        F.col("line_product")
    )
    result = (
        F.when(F.col("is_matched") == F.lit(True), "Matched & Verified")
        .when(F.col("is_expected") == F.lit(True), "Expected but Not Matched")
        .otherwise("Unexpected Scan")
    )
    return out.select(
        "scan_id", "scan_timestamp", "rfid_tag", "is_expected", "is_matched", "shipment_number",
        "shipment_status", "company_name", "destination_name", "scanner_device_id",
        product_name.alias("product_name"), result.alias("scan_result"),
    )


def product_company_shipped(t: Tables) -> DataFrame:
    """Per (product, shipping company): distinct shipments and quantity shipped.

    Lines count toward the company of the shipment they belong to; lines of
    unknown shipments are dropped by the inner join.
    """
    ships = t.shipments.select(F.col("id").alias("shipment_id"), "company_id")
    return (
        t.shipment_items.select("shipment_id", "product_id", "quantity")
        .join(ships, "shipment_id")
        .groupBy("product_id", "company_id")
        .agg(
            F.count_distinct("shipment_id").alias("times_shipped"),
            F.sum("quantity").alias("total_quantity_shipped"),
        )
    )


def product_catalog(t: Tables) -> DataFrame:
    """Per product: owner, category, and how much its own company shipped and lost."""
    ships = t.shipments.select(F.col("id").alias("shipment_id"), "company_id")
    lost = (
        t.missing_products_log.select("shipment_id", "product_id", "missing_quantity")
        .join(ships, "shipment_id")
        .groupBy("product_id", "company_id")
        .agg(F.sum("missing_quantity").alias("total_quantity_lost"))
    )
    products = t.products.select(
        "company_id", F.col("id").alias("product_id"), "product_name", "sku", "description", "unit_value",
        "tracking_mode", F.col("category.category_name").alias("category_name"),
        F.col("created_at").alias("added_date"),
    )
    out = (
        products.join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")
        .join(product_company_shipped(t), ["product_id", "company_id"], "left")
        .join(lost, ["product_id", "company_id"], "left")
    )
    return out.select(
        "company_id", "company_name", "product_id", "product_name", "sku", "description", "unit_value",
        "tracking_mode", "category_name",
        F.coalesce("times_shipped", F.lit(0)).cast("bigint").alias("times_shipped"),
        "total_quantity_shipped",
        F.coalesce("total_quantity_lost", F.lit(0)).cast("decimal(20,2)").alias("total_quantity_lost"),
        "added_date",
    )


def shipment_summary(t: Tables) -> DataFrame:
    """Per shipment: line count and sums of quantity, value, received and missing."""
    lines = t.shipment_items.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_value").alias("total_value"),
        F.sum("quantity_received").alias("total_received"),
        F.sum("quantity_missing").alias("total_missing"),
    )
    return (
        t.shipments.select("id", "shipment_number", "company_id", "status")
        .join(lines.withColumnRenamed("shipment_id", "id"), "id", "left")
        .select(
            "id", "shipment_number", "company_id", "status",
            F.coalesce("total_items", F.lit(0)).alias("total_items"),
            "total_quantity", "total_value", "total_received", "total_missing",
        )
    )


def truck_utilization(t: Tables) -> DataFrame:
    """Per active truck: in use or available, shipment counts, last start, operators."""
    trucks = t.trucks.filter(F.col("is_active") == F.lit(True))
    usage = t.shipments.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(F.col("status") == "delivered").alias("completed_shipments"),
        count_where(F.col("status").isin(list(ACTIVE_STATUSES))).alias("active_shipments"),
        F.max("started_at").alias("last_used_at"),
    )
    operators = (
        trucks.select(F.col("id").alias("truck_id"), F.explode("companies").alias("op"))
        .select("truck_id", F.col("op.company_id").alias("company_id"))
        .join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")
        .groupBy("truck_id")
        .agg(F.array_sort(F.collect_set("company_name")).alias("associated_companies"))
    )
    out = (
        trucks.select(
            F.col("id").alias("truck_id"), "registration_number", "user_assigned_name", "truck_type", "capacity_kg",
        )
        .join(usage, "truck_id", "left")
        .join(operators, "truck_id", "left")
    )
    return out.select(
        "truck_id", "registration_number", "user_assigned_name", "truck_type", "capacity_kg",
        F.when(F.coalesce("active_shipments", F.lit(0)) > 0, "In Use").otherwise("Available").alias("current_status"),
        F.coalesce("total_shipments", F.lit(0)).alias("total_shipments"),
        F.coalesce("completed_shipments", F.lit(0)).alias("completed_shipments"),
        F.coalesce("active_shipments", F.lit(0)).alias("active_shipments"),
        "last_used_at", "associated_companies",
    )


def daily_shipment_summary(t: Tables) -> DataFrame:
    """Per creation date (UTC) and company: status counts, value and punctuality."""
    delivered = F.col("status") == "delivered"
    g = (
        t.shipments.withColumn("shipment_date", F.to_date("created_at"))
        .groupBy("shipment_date", "company_id")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            count_where(delivered).alias("delivered_count"),
            count_where(F.col("status") == "partially_delivered").alias("partially_delivered_count"),
            count_where(F.col("status") == "in_transit").alias("in_transit_count"),
            count_where(F.col("status") == "pending").alias("pending_count"),
            F.sum("total_value").alias("total_shipment_value"),
            F.avg("total_value").alias("avg_shipment_value"),
            count_where(delivered & (F.col("delivered_at") <= F.col("estimated_arrival"))).alias("on_time_deliveries"),
            count_where(delivered & (F.col("delivered_at") > F.col("estimated_arrival"))).alias("delayed_deliveries"),
        )
    )
    return g.join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id").select(
        "shipment_date", "company_id", "company_name", "total_shipments", "delivered_count",
        "partially_delivered_count", "in_transit_count", "pending_count", "total_shipment_value",
        "avg_shipment_value", "on_time_deliveries", "delayed_deliveries",
    )


def product_loss_analysis(t: Tables) -> DataFrame:
    """Per product and shipping company with losses: incidents, quantities, value, loss rate."""
    ships = t.shipments.select(F.col("id").alias("shipment_id"), "company_id")
    products = t.products.select(
        F.col("id").alias("product_id"), "product_name", "sku",
        F.col("category.category_name").alias("category_name"),
    )
    losses = (
        t.missing_products_log.select(
            "shipment_id", "product_id", "missing_quantity", "estimated_loss_value", "reported_at",
        )
        .join(ships, "shipment_id")
        .groupBy("product_id", "company_id")
        .agg(
            F.count_distinct("shipment_id").alias("incidents_count"),
            F.sum("missing_quantity").alias("total_missing_quantity"),
            F.sum("estimated_loss_value").alias("total_loss_value"),
            F.avg(F.col("missing_quantity").cast("double")).alias("avg_missing_per_incident"),
            F.max("reported_at").alias("last_incident_date"),
        )
    )
    shipped = product_company_shipped(t).select(
        "product_id", "company_id", F.col("total_quantity_shipped").alias("shipped")
    )
    out = (
        losses.join(products, "product_id")
        .join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")
        .join(shipped, ["product_id", "company_id"], "left")
    )
    rate = F.when(
        F.col("shipped") > 0,
        F.col("total_missing_quantity").cast("double") * F.lit(100.0) / F.col("shipped").cast("double"),
    ).otherwise(F.lit(0.0))
    return out.select(
        "product_id", "product_name", "sku", "category_name", "company_id", "company_name", "incidents_count",
        "total_missing_quantity", "total_loss_value", "avg_missing_per_incident", "last_incident_date",
        rate.alias("loss_rate_percentage"),
    )


DELIVERY_PERFORMANCE_COLUMNS = [
    "company_id", "company_name", "month", "total_deliveries", "successful_deliveries", "partial_deliveries",
    "on_time_count", "on_time_percentage", "total_items_shipped", "total_items_received", "total_items_missing",
    "delivery_accuracy_percentage", "total_value_delivered", "total_loss_value",
]


def delivery_performance(t: Tables) -> DataFrame:
    """Completed shipments per company and delivery month (UTC).

    Losses are summed per shipment before the join, so a shipment with several
    loss rows is still counted once in the delivery counts.
    """
    loss = t.missing_products_log.groupBy("shipment_id").agg(
        F.sum("estimated_loss_value").alias("shipment_loss")
    )
    done = t.shipments.filter(F.col("status").isin(list(COMPLETED_STATUSES))).select(
        F.col("id").alias("shipment_id"), "company_id", "status", "delivered_at", "estimated_arrival",
        "total_value", "verification",
    )
    g = (
        done.join(loss, "shipment_id", "left")
        .withColumn("month", F.date_trunc("month", "delivered_at"))
        .groupBy("company_id", "month")
        .agg(
            F.count(F.lit(1)).alias("total_deliveries"),
            count_where(F.col("status") == "delivered").alias("successful_deliveries"),
            count_where(F.col("status") == "partially_delivered").alias("partial_deliveries"),
            count_where(F.col("delivered_at") <= F.col("estimated_arrival")).alias("on_time_count"),
            F.sum("verification.total_items_expected").alias("total_items_shipped"),
            F.sum("verification.total_items_received").alias("total_items_received"),
            F.sum("verification.total_items_missing").alias("total_items_missing"),
            F.sum("total_value").alias("total_value_delivered"),
            F.sum("shipment_loss").alias("loss_sum"),
        )
    )
    out = g.join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")
    return out.select(
        "company_id", "company_name", "month", "total_deliveries", "successful_deliveries",
        "partial_deliveries", "on_time_count",
        percent_2dp(F.col("on_time_count"), F.col("total_deliveries")).alias("on_time_percentage"),
        "total_items_shipped", "total_items_received", "total_items_missing",
        percent_2dp(F.col("total_items_received"), F.col("total_items_shipped")).alias("delivery_accuracy_percentage"),
        "total_value_delivered",
        F.coalesce("loss_sum", F.lit(0)).cast("decimal(25,2)").alias("total_loss_value"),
    )


def company_statistics(t: Tables, as_of) -> DataFrame:
    """Per company figures, each aggregated at the grain of its own table."""
    s = t.shipments
    ship_stats = s.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(F.col("status") == "delivered").alias("delivered_shipments"),
        count_where(F.col("status") == "in_transit").alias("active_shipments"),
        F.sum(F.when(F.col("status") == "delivered", F.col("total_value"))).alias("delivered_value"),
        F.max("created_at").alias("last_shipment_date"),
        F.sum("verification.total_items_received").alias("received"),
        F.sum("verification.total_items_expected").alias("expected"),
    )
    truck_stats = (
        t.trucks.select("id", F.explode("companies.company_id").alias("company_id"))
        .groupBy("company_id")
        .agg(F.count_distinct("id").alias("total_trucks"))
    )
    product_stats = t.products.groupBy("company_id").agg(F.count(F.lit(1)).alias("total_products"))
    loss_stats = (
        t.missing_products_log.select("shipment_id", "estimated_loss_value")
        .join(s.select(F.col("id").alias("shipment_id"), "company_id"), "shipment_id")
        .groupBy("company_id")
        .agg(F.sum("estimated_loss_value").alias("loss"))
    )
    out = (
        t.companies.select(F.col("id").alias("company_id"), "company_name", "company_code")
        .join(ship_stats, "company_id", "left")
        .join(truck_stats, "company_id", "left")
        .join(product_stats, "company_id", "left")
        .join(loss_stats, "company_id", "left")
    )
    zero = F.lit(0)
    return out.select(
        "company_id", "company_name", "company_code",
        F.coalesce("total_shipments", zero).alias("total_shipments"),
        F.coalesce("delivered_shipments", zero).alias("delivered_shipments"),
        F.coalesce("active_shipments", zero).alias("active_shipments"),
        F.coalesce("total_trucks", zero).alias("total_trucks"),
        F.coalesce("total_products", zero).alias("total_products"),
        F.coalesce("delivered_value", zero).cast("decimal(25,2)").alias("total_delivered_value"),
        F.coalesce("loss", zero).cast("decimal(25,2)").alias("total_loss_value"),
        "last_shipment_date",
        percent_2dp(F.col("received"), F.col("expected")).alias("overall_delivery_accuracy"),
        as_of_literal(as_of).alias("last_refreshed"),
    )


def monthly_report(t: Tables, month, as_of) -> DataFrame:
    """Per company: shipments created in ``month`` and losses reported in it.

    ``month`` may be any instant inside the month; it is truncated to the
    first instant of its UTC month.
    """
    start = F.date_trunc("month", as_of_literal(month))
    end = F.add_months(start, 1).cast("timestamp")
    in_month = (F.col("created_at") >= start) & (F.col("created_at") < end)
    ms = t.shipments.filter(in_month)
    ship_stats = ms.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status") == "delivered").alias("delivered"),
        count_where(F.col("status") == "in_transit").alias("in_transit"),
        count_where(F.col("status") == "pending").alias("pending"),
        count_where(F.col("delivered_at") <= F.col("estimated_arrival")).alias("on_time"),
        F.sum("total_value").alias("value"),
        F.count_distinct("truck_id").alias("trucks_utilized"),
    )
    line_stats = (
        t.shipment_items.select("shipment_id", "product_id", "quantity")
        .join(ms.select(F.col("id").alias("shipment_id"), "company_id"), "shipment_id")
        .groupBy("company_id")
        .agg(
            F.count_distinct("product_id").alias("products_shipped"),
            F.sum("quantity").alias("quantity_shipped"),
        )
    )
    reported = (F.col("reported_at") >= start) & (F.col("reported_at") < end)
    loss_stats = (
        t.missing_products_log.filter(reported)
        .select("shipment_id", "estimated_loss_value")
        .join(t.shipments.select(F.col("id").alias("shipment_id"), "company_id"), "shipment_id")
        .groupBy("company_id")
        .agg(F.sum("estimated_loss_value").alias("loss"))
    )
    out = (
        t.companies.select(F.col("id").alias("company_id"), "company_name")
        .join(ship_stats, "company_id", "left")
        .join(line_stats, "company_id", "left")
        .join(loss_stats, "company_id", "left")
    )
    zero = F.lit(0)
    loss = F.coalesce("loss", zero).cast("decimal(25,2)")
    value = F.coalesce("value", zero).cast("decimal(25,2)")
    period = F.concat(F.rpad(F.date_format(start, "MMMM"), 9, " "), F.lit(" "), F.date_format(start, "yyyy"))
    return out.select(
        "company_id", "company_name", period.alias("report_period"),
        F.struct(
            F.coalesce("total", zero).alias("total"),
            F.coalesce("delivered", zero).alias("delivered"),
            F.coalesce("in_transit", zero).alias("in_transit"),
            F.coalesce("pending", zero).alias("pending"),
            percent_2dp(F.col("on_time"), F.col("delivered")).alias("on_time_delivery_rate"),
        ).alias("shipments"),
        F.struct(
            value.alias("total_shipment_value"),
            loss.alias("total_loss_value"),
            percent_2dp(loss, F.col("value"), 100).alias("loss_percentage"),
        ).alias("financials"),
        F.struct(
            F.coalesce("products_shipped", zero).cast("bigint").alias("total_products_shipped"),
            F.coalesce("quantity_shipped", zero).cast("decimal(20,2)").alias("total_quantity_shipped"),
        ).alias("products"),
        F.coalesce("trucks_utilized", zero).cast("bigint").alias("trucks_utilized"),
        as_of_literal(as_of).alias("generated_at"),
    )


def company_quick_stats(t: Tables, as_of) -> DataFrame:
    """Per company: active shipments, trucks in transit, deliveries today, open losses."""
    today = F.to_date(as_of_literal(as_of))
    ship_stats = t.shipments.groupBy("company_id").agg(
        count_where(F.col("status").isin(list(ACTIVE_STATUSES))).alias("active_shipments"),
        F.count_distinct(F.when(F.col("status") == "in_transit", F.col("truck_id"))).alias("trucks_in_use"),
        count_where(F.to_date("delivered_at") == today).alias("deliveries_today"),
    )
    issues = (
        t.missing_products_log.filter(F.col("resolution_status") == "open")
        .select("shipment_id")
        .join(t.shipments.select(F.col("id").alias("shipment_id"), "company_id"), "shipment_id")
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("pending_issues"))
    )
    out = (
        t.companies.select(F.col("id").alias("company_id"))
        .join(ship_stats, "company_id", "left")
        .join(issues, "company_id", "left")
    )
    zero = F.lit(0)
    return out.select(
        "company_id",
        F.coalesce("active_shipments", zero).alias("active_shipments"),
        F.coalesce("trucks_in_use", zero).alias("trucks_in_use"),
        F.coalesce("deliveries_today", zero).alias("deliveries_today"),
        F.coalesce("pending_issues", zero).alias("pending_issues"),
    )


def shipment_status_documents(t: Tables) -> DataFrame:
    """Per shipment, its real-time status document as nested records.

    Whole shipment, company, truck and destination rows; the manifest lines as
    an array sorted by line id (NULL when there are none); and the latest
    position {lat, lng, timestamp}, NULL when never pinged.
    """
    from cargowatch.operators.tracking import latest_ping

    def whole(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.select(F.col("id").alias(key), F.struct(*df.columns).alias(name))

    items = t.shipment_items.groupBy("shipment_id").agg(
        F.array_sort(F.collect_list(F.struct(*t.shipment_items.columns))).alias("items")
    )
    latest = latest_ping(t.gps_tracking, "shipment_id", ["latitude", "longitude", "timestamp"]).select(
        "shipment_id",
        F.struct(
            F.col("latest.latitude").alias("lat"), F.col("latest.longitude").alias("lng"),
            F.col("latest.timestamp").alias("timestamp"),
        ).alias("latest_location"),
    )
    s = t.shipments
    out = (
        s.select(F.col("id").alias("shipment_id"), "company_id", "truck_id", "destination_id",
                 F.struct(*s.columns).alias("shipment_details"))
        .join(whole(t.companies, "company", "company_id"), "company_id", "left")
        .join(whole(t.trucks, "truck", "truck_id"), "truck_id", "left")
        .join(whole(t.rfid_destinations, "destination", "destination_id"), "destination_id", "left")
        .join(items, "shipment_id", "left")
        .join(latest, "shipment_id", "left")
    )
    return out.select("shipment_id", "shipment_details", "company", "truck", "destination", "items", "latest_location")


def shipment_status_json(t: Tables) -> DataFrame:
    """The status documents flattened to one JSON text per part, for export and comparison."""
    docs = shipment_status_documents(t)
    from cargowatch.sources.sinks import JSON_OPTIONS

    return docs.select(
        "shipment_id",
        *[F.to_json(F.col(c), JSON_OPTIONS).alias(c)
          for c in ("shipment_details", "company", "truck", "destination", "items", "latest_location")],
    )
