"""Tables as they stood at a past moment, and each tenant's own copy of its rows."""

import collections
import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from cargowatch.model import Tables
from cargowatch.operators import history, tenants
from cargowatch.plans import jobs
from cargowatch.session import scratch_path
from cargowatch.sources import sinks
from tests.conftest import tables_dir
from tests.helpers import T0, rows_of


def entry(k, record, old, new, days=1, table="products"):
    at = None if days is None else T0 + dt.timedelta(days=days, seconds=k)
    return dict(id=f"{k:04}", table_name=table, record_id=record, old_values=old, new_values=new, timestamp=at)


def test_values_before_the_first_change(spark):
    # Made-up log entries.
    logs = [
        entry(1, "p1", '{"sku": "A", "unit_value": 12.50}', '{"sku": "B", "unit_value": 13}'),
        entry(2, "p1", '{"sku": "B", "size": 1e3}', '{"sku": "C"}'),
        entry(3, "p1", '{"sku": "old"}', '{"sku": "A"}', days=-1),
        entry(4, "p2", None, '{"sku": "N"}'),
        entry(5, "p2", '{"sku": "N"}', '{"sku": "M", "late": 1}', days=2),
        entry(6, "p3", '{"sku": null, "n": 100, "t": true, "d": 10.00}', None),
        entry(7, "p4", "[1]", '{"sku": "x"}'),
        entry(8, "p5", '{"sku": "x"}', None, days=None),
        entry(9, None, '{"sku": "x"}', None),
    ]
    found = history.undone_changes(rows_of(spark, "audit_logs", logs).repartition(3), str(T0))
    assert {(r.record_id, r.field): (r.existed, r.value) for r in found.collect()} == {
        ("p1", "sku"): (True, "A"), ("p1", "unit_value"): (True, "12.5"), ("p1", "size"): (True, "1000"),
        ("p2", "sku"): (False, None), ("p2", "late"): (False, None),
        ("p3", "sku"): (True, None), ("p3", "n"): (True, "100"), ("p3", "t"): (True, "true"), ("p3", "d"): (True, "10"),
        ("p4", "sku"): (True, None),
    }


def test_restored_products(spark):
    logs = [
        entry(1, "p1", '{"sku": "A", "unit_value": 12.50}', '{"sku": "B", "unit_value": 13}'),
        entry(2, "new", None, '{"sku": "N"}'),
        entry(3, "gone", '{"product_name": "Crate", "category": {"category_id": "c", "category_name": "Box"}}', None),
        entry(4, "p2", '{"sku": "truck"}', None, table="trucks"),
    ]
    now = [dict(id="p1", product_name="Pen", sku="B", unit_value=decimal.Decimal(13)), dict(id="p2", sku="S"), dict(id="new", sku="N")]
    undone = history.undone_changes(rows_of(spark, "audit_logs", logs), str(T0))
    current = rows_of(spark, "products", now)
    restored = history.restored_table(current, undone, "products")
    assert [(f.name, f.dataType) for f in restored.schema] == [(f.name, f.dataType) for f in current.schema]
    rows = {r.id: r for r in restored.collect()}
    assert set(rows) == {"p1", "p2", "gone"}
    assert (rows["p1"].sku, rows["p1"].unit_value, rows["p1"].product_name) == ("A", decimal.Decimal("12.50"), "Pen")
    assert rows["p2"].sku == "S" and rows["gone"].product_name == "Crate" and rows["gone"].category.category_name == "Box"


def test_restoring_publishes_all_three_tables(spark):
    root, out = tables_dir("odd"), scratch_path(spark, "restored")
    undone = jobs.restore_as_of(spark, root, out_root=out)
    assert undone.groupBy("table_name", "record_id", "field").count().filter("count > 1").isEmpty()
    created = undone.filter("not existed").select(F.col("record_id").alias("id"))
    for name in ("products", "trucks", "shipments"):
        assert sinks.read_snapshot(spark, out, name).join(created, "id", "left_semi").isEmpty()


def test_exported_rows_equal_the_stored_ones(spark):
    root, out = tables_dir("sf0.001"), scratch_path(spark, "exported")
    counts = {(r.owner_id, r.table_name): r.row_count for r in jobs.tenant_export(spark, root, out).collect()}
    t = Tables(spark, root)
    owner = random.Random(1).choice(sorted({o for o, _ in counts}))
    companies = {r.id for r in t.companies.filter(F.col("owner_id") == owner).collect()}
    ships = t.shipments.filter(F.col("company_id").isin(list(companies)))
    stored = {
        "shipments": ships, "trucks": t.trucks.filter(F.arrays_overlap("companies.company_id", F.array(*map(F.lit, companies)))),
        "gps_tracking": t.gps_tracking.join(ships.select(F.col("id").alias("shipment_id")), "shipment_id", "left_semi").select(*t.gps_tracking.columns),
        "companies": t.companies.filter(F.col("owner_id") == owner),
    }
    for name, rows in stored.items():
        if (owner, name) in counts:
            own = spark.read.parquet(f"{out}/{name}/{tenants.TENANT}={owner}")
            assert own.columns == rows.columns
            as_text = lambda df: collections.Counter(map(str, df.collect()))
            assert as_text(own) == as_text(rows) and own.count() == counts[owner, name]
        else:
            assert rows.isEmpty()
