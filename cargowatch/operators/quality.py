"""Data quality: integrity checks, schema rule checks, census and snapshots, tenant scope."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal
from cargowatch.model import ACTIVE_STATUSES, COMPLETED_STATUSES, DOMAIN_TABLES, SHIPMENT_STATUSES, Tables
from cargowatch.session import materialize



def integrity_report(t: Tables, as_of, stale_days: int = 7) -> DataFrame:
    """Six integrity checks, always six rows (check_name, issue_count, severity, description)."""
    now = as_of_literal(as_of)
    ship_ids = t.shipments.select(F.col("id").alias("shipment_id"))
    items = t.shipment_items.select("shipment_id")
    checks = [
        ("Orphaned Shipment Items", "High", "Shipment items whose shipment does not exist",
         items.join(ship_ids, "shipment_id", "left_anti")),
        ("Orphaned GPS Records", "Medium", "GPS pings whose shipment does not exist",
         t.gps_tracking.select("shipment_id").join(ship_ids, "shipment_id", "left_anti")),
        ("Orphaned RFID Scans", "Medium", "RFID scans whose shipment does not exist",
         t.rfid_scans.select("shipment_id").join(ship_ids, "shipment_id", "left_anti")),
        ("Shipments Without Items", "High", "Pending or in-transit shipments with no manifest lines",
         t.shipments.filter(F.col("status").isin(list(ACTIVE_STATUSES)))
         .select(F.col("id").alias("shipment_id"))
         .join(items, "shipment_id", "left_anti")),
        ("Stale In-Transit Shipments", "High", f"In transit and started more than {stale_days} days ago",
         t.shipments.filter(
             (F.col("status") == "in_transit")
             & (F.col("started_at") < now - F.make_dt_interval(days=F.lit(stale_days)))
         )),
        ("Missing Delivery Verification", "Medium", "Completed shipments without a delivery verification",
         t.shipments.filter(F.col("status").isin(list(COMPLETED_STATUSES)) & F.col("verification").isNull())),
    ]
    rows = [
        df.agg(F.count(F.lit(1)).cast("int").alias("issue_count")).select(
            F.lit(name).alias("check_name"), "issue_count", F.lit(severity).alias("severity"),
            F.lit(description).alias("description"),
        )
        for name, severity, description, df in checks
    ]
    return reduce(DataFrame.unionByName, rows)


def table_census(t: Tables, tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Row count and stored bytes per table, plus a ``total`` row.

    Counts come from one scan per table that reads no column data; bytes are
    the sizes of the distinct files behind each table; a table without rows counts 0 of both.  ``rollup`` adds the
    total in the same pass.
    """
    parts = [
        t.table(name).select(
            F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
        )
        for name in tables
    ]
    per_file = reduce(DataFrame.unionByName, parts).groupBy("table_name", "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size")
    )
    census = per_file.rollup("table_name").agg(
        F.sum("rows").cast("bigint").alias("row_count"), F.sum("file_size").cast("bigint").alias("bytes")
    )
    counted = census.select(F.coalesce("table_name", F.lit("total")).alias("table_name"), "row_count", "bytes")
    names = t.spark.range(1).select(F.explode(F.array(*map(F.lit, [*tables, "total"]))).alias("table_name"))
    zero = F.lit(0).cast("bigint")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", zero).alias("row_count"), F.coalesce("bytes", zero).alias("bytes")
    )


def operations_snapshot(t: Tables, as_of) -> DataFrame:
    """One row: all shipments, active shipments, pings today and scans today (UTC date of ``as_of``)."""
    today = F.to_date(as_of_literal(as_of))
    flags = (
        t.shipments.select(
            F.lit(1).alias("ship"), F.col("status").isin(list(ACTIVE_STATUSES)).cast("int").alias("active"),
            F.lit(0).alias("ping"), F.lit(0).alias("scan"),
        )
        .unionByName(
            t.gps_tracking.filter(F.to_date("timestamp") == today).select(
                F.lit(0).alias("ship"), F.lit(0).alias("active"), F.lit(1).alias("ping"), F.lit(0).alias("scan")
            )
        )
        .unionByName(
            t.rfid_scans.filter(F.to_date("scan_timestamp") == today).select(
                F.lit(0).alias("ship"), F.lit(0).alias("active"), F.lit(0).alias("ping"), F.lit(1).alias("scan")
            )
        )
    )
    return flags.agg(
        F.coalesce(F.sum("ship"), F.lit(0)).cast("bigint").alias("total_shipments"),
        F.coalesce(F.sum(F.coalesce("active", F.lit(0))), F.lit(0)).cast("bigint").alias("active_shipments"),
        F.coalesce(F.sum("ping"), F.lit(0)).cast("bigint").alias("gps_points_today"),
        F.coalesce(F.sum("scan"), F.lit(0)).cast("bigint").alias("rfid_scans_today"),
    )


def price_items(items: DataFrame) -> DataFrame:
    """Line totals recomputed as quantity x unit price, rounded half away from zero to cents."""
    total = F.round(F.col("quantity") * F.col("unit_value"), 2).cast("decimal(15,2)")
    return items.withColumn("total_value", total)


def tenant_scope(t: Tables, owner_id: str) -> DataFrame:
    """Entities owned by one user: their companies and those companies' products and shipments."""
    companies = t.companies.filter(F.col("owner_id") == F.lit(owner_id)).select(F.col("id").alias("company_id"))
    return (
        companies.select(F.lit("company").alias("entity"), F.col("company_id").alias("id"))
        .unionByName(
            t.products.join(companies, "company_id", "left_semi").select(F.lit("product").alias("entity"), "id")
        )
        .unionByName(
            t.shipments.join(companies, "company_id", "left_semi").select(F.lit("shipment").alias("entity"), "id")
        )
    )


def restrict_to_owner(report: DataFrame, t: Tables, owner_id: str) -> DataFrame:
    """Keep the report rows whose ``company_id`` belongs to one owner."""
    owned = t.companies.filter(F.col("owner_id") == F.lit(owner_id)).select(F.col("id").alias("company_id"))
    return report.join(owned, "company_id", "left_semi")


# Schema rules checked in bulk.  Lengths and enums follow the table DDL.  A shipment's delivery verdict is a nested
# column; its rules hold where there is a verdict.
NOT_NULL = {
    "companies": ["id", "owner_id", "company_name", "company_code"],
    "trucks": ["id", "registration_number"],
    "products": ["id", "company_id", "product_name"],
    "rfid_destinations": ["id", "company_id", "location_name"],
    "shipments": [
        "id", "company_id", "truck_id", "destination_id", "shipment_number", "verification.id",
        "verification.destination_id", "verification.total_items_expected", "verification.total_items_received",
        "verification.total_items_missing",
    ],
    "shipment_items": ["id", "shipment_id", "product_id", "quantity"],
    "gps_tracking": ["id", "shipment_id", "truck_id", "latitude", "longitude"],
    "rfid_scans": ["id", "shipment_id", "destination_id", "rfid_tag"],
    "missing_products_log": [
        "id", "shipment_id", "shipment_item_id", "product_id", "expected_quantity", "received_quantity",
        "missing_quantity",
    ],
    "esp_devices": ["id", "company_id", "esp_device_id", "device_type", "api_key_hash"],
    "esp_auth_log": ["id", "esp_device_id", "auth_result"],
}
MAX_LENGTH = {
    "companies": {"company_name": 255, "company_code": 50, "phone": 20, "email": 255},
    "trucks": {
        "registration_number": 50, "user_assigned_name": 255, "truck_type": 100, "driver_name": 255,
        "driver_phone": 20, "driver_license": 100, "esp_device_id": 100,
    },
    "products": {"product_name": 255, "sku": 100},
    "rfid_destinations": {"location_name": 255, "esp_device_id": 100},
    "shipments": {"shipment_number": 100, "origin_location": 255, "destination_location": 255},
    "shipment_items": {"unit": 20, "rfid_tag": 255},
    "gps_tracking": {"esp_device_id": 100},
    "rfid_scans": {"rfid_tag": 255, "esp_device_id": 100},
    "missing_products_log": {"rfid_tag": 255},
    "esp_devices": {
        "esp_device_id": 100, "device_name": 255, "firmware_version": 50, "hardware_version": 50, "mac_address": 17,
    },
    "esp_auth_log": {"esp_device_id": 100, "api_key_provided": 255, "ip_address": 45, "endpoint": 255},
}
ENUMS = {
    "products": {"tracking_mode": ("individual", "batch")},
    "shipments": {
        "status": SHIPMENT_STATUSES, "verification.verification_status": ("pending", "complete", "discrepancy"),
    },
    "shipment_items": {"status": ("pending", "in_transit", "delivered", "partially_delivered", "missing")},
    "missing_products_log": {
        "discrepancy_type": ("missing", "partial", "damaged", "other"),
        "resolution_status": ("open", "investigating", "resolved", "closed"),
    },
    "esp_devices": {"device_type": ("gps_tracker", "rfid_reader"), "bound_to_type": ("truck", "destination")},
    "esp_auth_log": {
        "auth_result": (
            "success", "invalid_key", "device_not_found", "device_disabled", "blacklisted", "not_approved",
            "rate_limited",
        )
    },
}
UNIQUE = {
    "companies": ["id", "company_code"],
    "trucks": ["id", "registration_number", "esp_device_id"],
    "products": ["id"],
    "rfid_destinations": ["id", "esp_device_id"],
    "shipments": ["id", "shipment_number", "verification.id"],
    "shipment_items": ["id"],
    "gps_tracking": ["id"],
    "rfid_scans": ["id"],
    "missing_products_log": ["id"],
    "esp_devices": ["id", "esp_device_id", "api_key_hash"],
    "esp_auth_log": ["id"],
}
FOREIGN_KEYS = {
    "products": [("company_id", "companies")],
    "rfid_destinations": [("company_id", "companies")],
    "shipments": [
        ("company_id", "companies"), ("truck_id", "trucks"), ("destination_id", "rfid_destinations"),
        ("verification.destination_id", "rfid_destinations"),
    ],
    "shipment_items": [("shipment_id", "shipments"), ("product_id", "products")],
    "gps_tracking": [("shipment_id", "shipments"), ("truck_id", "trucks")],
    "rfid_scans": [
        ("shipment_id", "shipments"), ("destination_id", "rfid_destinations"), ("shipment_item_id", "shipment_items"),
    ],
    "missing_products_log": [
        ("shipment_id", "shipments"), ("shipment_item_id", "shipment_items"), ("product_id", "products"),
    ],
    "esp_devices": [("company_id", "companies")],
    "esp_auth_log": [("company_id", "companies")],
}


def truck_link_violations(t: Tables) -> DataFrame:
    """Trucks whose operators hold a missing, repeated or unknown company, one row per truck and rule."""
    operators = F.col("companies.company_id")
    named = F.array_compact(operators)
    checks = F.array(
        F.when(F.exists(operators, lambda c: c.isNull()), "not_null"),
        F.when(F.size(F.array_distinct(named)) < F.size(named), "unique"),
    )
    row_rules = t.trucks.select(F.col("id").alias("row_id"), F.explode(F.array_compact(checks)).alias("rule"))
    unknown = (
        t.trucks.select(F.col("id").alias("row_id"), F.explode(F.array_distinct(named)).alias("company_id"))
        .join(t.companies.select(F.col("id").alias("company_id")), "company_id", "left_anti")
        .select("row_id", F.lit("foreign_key_companies").alias("rule")).distinct()
    )
    return row_rules.unionByName(unknown).select(
        F.lit("trucks").alias("table_name"), "rule", F.lit("companies.company_id").alias("column_name"), "row_id"
    )


def constraint_violations(t: Tables) -> DataFrame:
    """One row per (table, rule, row) that breaks a NOT NULL, length, enum, key or reference rule.

    Row rules are evaluated in one projection per table.  For key and
    reference rules, only what may break them travels with its row: first
    hashes of keys are counted, and the distinct references looked up in their
    parents; what repeats or is missing is stored, so that Spark knows its size
    and broadcasts it to the rows while it is small.  NULL passes enum, unique
    and reference rules.
    """
    out: list[DataFrame] = [truck_link_violations(t)]
    for name in NOT_NULL:
        df = t.table(name)
        checks = []
        for c in NOT_NULL[name]:
            missing = F.col(c).isNull() & (F.col(c.split(".")[0]).isNotNull() if "." in c else F.lit(True))
            checks.append(F.when(missing, F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
        for c, n in MAX_LENGTH.get(name, {}).items():
            checks.append(F.when(F.length(c) > n, F.struct(F.lit(f"max_length_{n}").alias("rule"), F.lit(c).alias("column_name"))))
        for c, allowed in ENUMS.get(name, {}).items():
            checks.append(
                F.when(~F.col(c).isin(list(allowed)), F.struct(F.lit("enum").alias("rule"), F.lit(c).alias("column_name")))
            )
        out.append(
            df.select(F.col("id").alias("row_id"), F.explode(F.array_compact(F.array(*checks))).alias("v"))
            .select(F.lit(name).alias("table_name"), "v.rule", "v.column_name", "row_id")
        )
    return reduce(DataFrame.unionByName, [*out, repeated_keys(t), unknown_references(t)])


def repeated_keys(t: Tables) -> DataFrame:
    """Every row whose key, or other column that must be unique, holds a value that other rows hold too."""
    values = reduce(DataFrame.unionByName, [
        t.table(name).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
            ])).alias("k"),
        ).select("table_name", "k.column_name", "k.value", "row_id").filter(F.col("value").isNotNull())
        for name, columns in UNIQUE.items()
    ]).withColumn("hash", F.xxhash64("table_name", "column_name", "value"))
    hashes = values.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    suspects = materialize(values.join(materialize(hashes, "repeated-hashes"), "hash", "left_semi").drop("hash"), "suspect-keys")
    key = ["table_name", "column_name", "value"]
    repeated = suspects.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key)
    return suspects.join(repeated, key, "left_semi").select(
        "table_name", F.when(F.col("column_name") == "id", "primary_key").otherwise("unique").alias("rule"),
        "column_name", "row_id",
    )


def unknown_references(t: Tables) -> DataFrame:
    """Every row and column that names a parent row which isn't stored."""
    references = reduce(DataFrame.unionByName, [
        t.table(name).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(parent).alias("parent"), F.col(c).alias("ref"))
                for c, parent in columns
            ])).alias("r"),
        ).select("table_name", "row_id", "r.*").filter(F.col("ref").isNotNull())
        for name, columns in FOREIGN_KEYS.items()
    ])
    stored = reduce(DataFrame.unionByName, [
        t.table(parent).select(F.lit(parent).alias("parent"), F.col("id").alias("ref"))
        for parent in sorted({parent for columns in FOREIGN_KEYS.values() for _, parent in columns})
    ])
    named = references.select("parent", "ref").distinct()
    missing = materialize(named.join(stored, ["parent", "ref"], "left_anti"), "missing-parents")
    return references.join(missing, ["parent", "ref"], "left_semi").select(
        "table_name", F.concat(F.lit("foreign_key_"), "parent").alias("rule"), "column_name", "row_id"
    )
