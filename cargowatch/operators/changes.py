"""Generic table changes: insert with defaults, patch by id, delete along foreign keys.

These are the table-level forms of the create, update and delete endpoints:
each takes whole DataFrames of rows or keys and returns new DataFrames; the
caller decides where to write them.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal, stable_uuid
from cargowatch.model import SCHEMAS, Tables

# Column defaults of the schema, applied to inserted rows that lack the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "companies": {"is_active": True},
    "trucks": {"is_active": True},
    "products": {"tracking_mode": "batch"},
    "rfid_destinations": {"is_active": True},
    "shipments": {"status": "pending"},
    "shipment_items": {"unit": "pieces", "quantity_received": 0, "quantity_missing": 0, "status": "pending"},
    "rfid_scans": {"is_expected": False, "is_matched": False},
    "missing_products_log": {"resolution_status": "open"},
    "esp_devices": {
        "is_active": True, "is_approved": False, "failed_auth_attempts": 0, "is_blacklisted": False,
        "requests_last_hour": 0,
    },
}
# Columns that default to the time of the insert.
NOW_DEFAULTS = {
    "gps_tracking": ("timestamp",),
    "rfid_scans": ("scan_timestamp",),
    "missing_products_log": ("reported_at",),
    "esp_devices": ("last_rate_limit_reset", "registered_at"),
    "esp_auth_log": ("timestamp",),
}
# Tables whose rows carry created_at / updated_at, stamped on insert and on update.
STAMPED = ("companies", "trucks", "products", "rfid_destinations", "shipments", "shipment_items", "esp_devices")

# Foreign-key edges: (child table, child column, parent table, cascades on delete).
REFERENCES = (
    ("companies", "owner_id", "users", True),
    ("products", "company_id", "companies", True),
    ("rfid_destinations", "company_id", "companies", True),
    ("shipments", "company_id", "companies", True),
    ("esp_devices", "company_id", "companies", True),
    ("shipments", "truck_id", "trucks", False),
    ("shipments", "destination_id", "rfid_destinations", False),
    ("shipment_items", "shipment_id", "shipments", True),
    ("shipment_items", "product_id", "products", False),
    ("gps_tracking", "shipment_id", "shipments", True),
    ("gps_tracking", "truck_id", "trucks", False),
    ("rfid_scans", "shipment_id", "shipments", True),
    ("rfid_scans", "destination_id", "rfid_destinations", False),
    ("rfid_scans", "shipment_item_id", "shipment_items", False),
    ("missing_products_log", "shipment_id", "shipments", True),
    ("missing_products_log", "shipment_item_id", "shipment_items", False),
    ("missing_products_log", "product_id", "products", False),
)

Deleted = namedtuple("Deleted", ["tables", "deleted", "blocked"])


def _typed(t: Tables, name: str) -> dict:
    return {f.name: f.dataType for f in t.spark.createDataFrame([], SCHEMAS[name]).schema.fields}


def append_rows(t: Tables, name: str, rows: DataFrame, as_of) -> DataFrame:
    """The table with ``rows`` appended; absent columns take their defaults.

    A row without ``id`` gets one derived from its content, so a retried
    insert yields the same id; stamped tables get ``created_at`` and
    ``updated_at`` = ``as_of`` unless supplied.
    """
    now = as_of_literal(as_of)
    types = _typed(t, name)
    given = set(rows.columns)
    exprs: list[Column] = []
    for col, dtype in types.items():
        if col in given:
            value = F.col(col)
            if col == "id":
                value = F.coalesce(F.col("id"), stable_uuid(F.lit(name), F.to_json(F.struct(*rows.columns))))
        elif col == "id":
            value = stable_uuid(F.lit(name), F.to_json(F.struct(*rows.columns)))
        elif col in ("created_at", "updated_at") and name in STAMPED:
            value = now
        elif col in NOW_DEFAULTS.get(name, ()):
            value = now
        elif col in DEFAULTS.get(name, {}):
            value = F.lit(DEFAULTS[name][col])
        else:
            value = F.lit(None)
        exprs.append(value.cast(dtype).alias(col))
    return t.table(name).unionByName(rows.select(*exprs))


def apply_updates(t: Tables, name: str, changes: DataFrame, as_of) -> DataFrame:
    """Patch rows by ``id``: every column present in ``changes`` replaces the stored value.

    An explicit NULL in a supplied column is written as NULL; columns not in
    ``changes`` keep their values; ids that match no row are ignored.  Stamped
    tables get ``updated_at`` = ``as_of`` on changed rows.  ``changes`` holds
    at most one row per id.
    """
    table = t.table(name)
    supplied = [c for c in changes.columns if c != "id" and c in table.columns]
    patch = changes.select("id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in supplied])
    j = table.join(patch, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in table.columns:
        if c in supplied:
            cols.append(F.when(hit, F.col(f"_new_{c}").cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and name in STAMPED and "updated_at" not in supplied:
            cols.append(F.when(hit, as_of_literal(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def delete_rows(t: Tables, name: str, keys: DataFrame) -> Deleted:
    """Delete rows by ``id`` (column ``id`` of ``keys``) following the foreign-key graph.

    Cascading edges remove children with their parent.  A key is blocked, and
    nothing under it is removed, when a row outside the removed set refers to
    any row that would be removed through a non-cascading edge.  Returns the
    new tables, the deleted keys and the blocked keys.
    """
    known = [n for n in SCHEMAS]
    wanted = keys.select("id").distinct().join(t.table(name).select("id"), "id", "left_semi")

    def closure(roots: DataFrame) -> dict[str, DataFrame]:
        """Rows removed per table, each tagged with the root key that removes it."""
        removed = {name: roots.select("id", F.col("id").alias("_root"))}
        frontier = [name]
        while frontier:
            parent = frontier.pop()
            for child, col, par, cascade in REFERENCES:
                if par != parent or not cascade or child not in known:
                    continue
                rows = t.table(child).select("id", col).join(
                    removed[parent].select(F.col("id").alias(col), "_root"), col
                ).select("id", "_root")
                removed[child] = rows if child not in removed else removed[child].unionByName(rows)
                frontier.append(child)
        return removed

    removed = closure(wanted)
    blockers = []
    for child, col, par, cascade in REFERENCES:
        if cascade or par not in removed or child not in known:
            continue
        referencing = t.table(child).select("id", col)
        if child in removed:
            referencing = referencing.join(removed[child].select("id"), "id", "left_anti")
        blockers.append(
            referencing.select(F.col(col).alias("id")).join(removed[par], "id").select("_root")
        )
    blocked = None
    for b in blockers:
        blocked = b if blocked is None else blocked.unionByName(b)
    blocked = (blocked.distinct() if blocked is not None else wanted.limit(0).select(F.col("id").alias("_root")))
    blocked = blocked.select(F.col("_root").alias("id"))
    deleted = wanted.join(blocked, "id", "left_anti")
    final = closure(deleted)
    tables = {
        table: t.table(table).join(rows.select("id"), "id", "left_anti") for table, rows in final.items()
    }
    return Deleted(tables, deleted, blocked)
