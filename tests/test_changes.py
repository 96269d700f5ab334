"""Generic insert, patch and cascading delete on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from cargowatch.model import Tables
from cargowatch.operators import changes
from tests.helpers import empty, rows_of

AS_OF = "2026-01-01 00:00:00"


def test_append_fills_defaults_and_ids(spark):
    t = Tables(spark, None, {"shipment_items": empty(spark, "shipment_items")})
    rows = spark.createDataFrame([("s1", "p1", 2.5)], "shipment_id string, product_id string, quantity double")
    out = changes.append_rows(t, "shipment_items", rows, AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert r["id"] and r["unit"] == "pieces" and r["status"] == "pending" and float(r["quantity_received"]) == 0
    assert r["created_at"] == dt.datetime(2026, 1, 1) and str(r["quantity"]) == "2.50"
    again = changes.append_rows(t, "shipment_items", rows, AS_OF).collect()[0]
    assert again["id"] == r["id"]


def test_updates_only_supplied_columns(spark):
    prods = rows_of(spark, "products", [dict(id="p1", company_id="c", product_name="A", sku="S"),
                                        dict(id="p2", company_id="c", product_name="B", sku="T")])
    t = Tables(spark, None, {"products": prods})
    patch = spark.createDataFrame([("p1", None), ("zz", "X")], "id string, sku string")
    out = {r["id"]: r for r in changes.apply_updates(t, "products", patch, AS_OF).collect()}
    assert out["p1"]["sku"] is None and out["p1"]["product_name"] == "A"
    assert out["p1"]["updated_at"] == dt.datetime(2026, 1, 1) and out["p2"]["updated_at"] is None
    assert out["p2"]["sku"] == "T" and set(out) == {"p1", "p2"}


def test_delete_cascades_and_blocks(spark):
    companies = rows_of(spark, "companies", [dict(id="c1", owner_id="u", company_name="A", company_code="A"),
                                             dict(id="c2", owner_id="u", company_name="B", company_code="B")])
    products = rows_of(spark, "products", [dict(id="p1", company_id="c1", product_name="x"),
                                           dict(id="p2", company_id="c2", product_name="y")])
    ships = rows_of(spark, "shipments", [dict(id="s1", company_id="c1", truck_id="t", destination_id="d"),
                                         dict(id="s2", company_id="c2", truck_id="t", destination_id="d")])
    items = rows_of(spark, "shipment_items", [dict(id="i1", shipment_id="s1", product_id="p1"),
                                              dict(id="i2", shipment_id="s2", product_id="p1")])
    frames = {name: empty(spark, name) for name in ("rfid_destinations", "esp_devices", "gps_tracking", "rfid_scans",
                                                    "missing_products_log", "trucks")}
    frames.update(companies=companies, products=products, shipments=ships, shipment_items=items)
    t = Tables(spark, None, frames)
    # c1's product p1 is on a line of c2's shipment, so deleting c1 alone is blocked.
    run = changes.delete_rows(t, "companies", spark.createDataFrame([("c1",), ("c9",)], "id string"))
    assert [r["id"] for r in run.blocked.collect()] == ["c1"]
    assert run.deleted.count() == 0
    # c2 holds nothing others refer to: it goes, with its shipments, lines and products.
    run = changes.delete_rows(t, "companies", spark.createDataFrame([("c2",)], "id string"))
    assert run.blocked.count() == 0 and [r["id"] for r in run.deleted.collect()] == ["c2"]
    assert sorted(r["id"] for r in run.tables["shipments"].collect()) == ["s1"]
    assert sorted(r["id"] for r in run.tables["shipment_items"].collect()) == ["i1"]
    assert sorted(r["id"] for r in run.tables["products"].collect()) == ["p1"]
    assert run.tables["companies"].filter(F.col("id") == "c2").count() == 0
