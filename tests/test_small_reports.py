"""Thresholds, edges and message formats on small made-up tables."""

import datetime as dt
from decimal import Decimal

from cargowatch.model import Tables
from cargowatch.operators import alerts, tracking
from tests.helpers import empty, rows_of

AS_OF = "2026-01-01 00:00:00"
NOW = dt.datetime(2026, 1, 1)


def D(x):
    return Decimal(x)


def test_geofence_edges(spark):
    box = dict(allowed_latitude_min=D("10.00000000"), allowed_latitude_max=D("20.00000000"),
               allowed_longitude_min=D("30.00000000"), allowed_longitude_max=D("40.00000000"))
    open_box = dict(box, allowed_longitude_max=None)
    devs = rows_of(spark, "esp_devices", [
        dict(id="d1", company_id="c", esp_device_id="G1", device_type="gps_tracker", api_key_hash="h", permissions=box),
        dict(id="d2", company_id="c", esp_device_id="G2", device_type="gps_tracker", api_key_hash="h",
             permissions=open_box),
        dict(id="d3", company_id="c", esp_device_id="G3", device_type="gps_tracker", api_key_hash="h"),
    ])
    pings = rows_of(spark, "gps_tracking", [
        dict(id="p1", shipment_id="s", truck_id="t", latitude=D("10.00000000"), longitude=D("40.00000000"),
             esp_device_id="G1"),
        dict(id="p2", shipment_id="s", truck_id="t", latitude=D("9.99999999"), longitude=D("35"), esp_device_id="G1"),
        dict(id="p3", shipment_id="s", truck_id="t", latitude=D("50"), longitude=D("35"), esp_device_id="G2"),
        dict(id="p4", shipment_id="s", truck_id="t", latitude=D("50"), longitude=D("35"), esp_device_id="G3"),
        dict(id="p5", shipment_id="s", truck_id="t", latitude=D("50"), longitude=D("35"), esp_device_id=None),
        dict(id="p6", shipment_id="s", truck_id="t", latitude=D("15"), longitude=D("40.00000001"), esp_device_id="G1"),
    ])
    t = Tables(spark, None, {"esp_devices": devs, "gps_tracking": pings})
    got = {r["ping_id"]: r["outside"] for r in tracking.geofence_violations(t).collect()}
    assert got == {"p1": False, "p2": True, "p3": False, "p4": False, "p5": False, "p6": True}


def test_alert_messages(spark):
    companies = rows_of(spark, "companies", [dict(id="c", owner_id="u", company_name="C", company_code="X")])
    trucks = rows_of(spark, "trucks", [dict(id="t1", registration_number="R", user_assigned_name=None, companies=[]),
                                       dict(id="t2", registration_number="S", user_assigned_name="Van", companies=[])])
    ships = rows_of(spark, "shipments", [
        dict(id="s1", company_id="c", truck_id="t1", destination_id="d", shipment_number="N1", status="in_transit",
             estimated_arrival=NOW - dt.timedelta(hours=3, minutes=15, seconds=18)),
        dict(id="s2", company_id="c", truck_id="t2", destination_id="d", shipment_number="N2", status="pending"),
    ])
    pings = rows_of(spark, "gps_tracking", [
        dict(id="g1", shipment_id="s1", truck_id="t1", latitude=D("1"), longitude=D("1"),
             timestamp=NOW - dt.timedelta(minutes=45, seconds=30)),
        dict(id="g2", shipment_id="x", truck_id="t2", latitude=D("1"), longitude=D("1"),
             timestamp=NOW - dt.timedelta(minutes=29)),
    ])
    losses = rows_of(spark, "missing_products_log", [
        dict(id="m1", shipment_id="s2", shipment_item_id="i", product_id="p", expected_quantity=D("2"),
             received_quantity=D("0"), missing_quantity=D("2"), resolution_status="open",
             estimated_loss_value=D("12000.5"), reported_at=NOW - dt.timedelta(hours=1)),
    ])
    products = rows_of(spark, "products", [dict(id="p", company_id="c", product_name="Valve")])
    t = Tables(spark, None, {"companies": companies, "trucks": trucks, "shipments": ships, "gps_tracking": pings,
                              "missing_products_log": losses, "products": products})
    feed = {(r["alert_type"], r["shipment_id"]): r["message"] for r in alerts.alerts(t, AS_OF).collect()}
    assert feed == {
        ("GPS_OFFLINE", "s1"): "Truck  has not sent GPS data for 46 minutes",
        ("DELAYED_DELIVERY", "s1"): "Shipment N1 is past estimated arrival time",
        ("MISSING_PRODUCTS", "s2"): "2.00 units of Valve missing in shipment N2",
    }
    critical = {(r["alert_type"], r["affected_entity_id"]): r["message"] for r in alerts.critical_alerts(t, AS_OF).collect()}
    assert critical == {
        ("OVERDUE_DELIVERY", "s1"): "Shipment N1 is 3.26 hours overdue",
        ("HIGH_VALUE_LOSS", "s2"): "Missing products worth ₹12000.50 in shipment N2",
    }
    assert empty(spark, "shipments").count() == 0


def test_constraint_violations_on_small_tables(spark):
    from cargowatch.operators import quality

    frames = {name: empty(spark, name) for name in quality.NOT_NULL}
    frames["companies"] = rows_of(spark, "companies", [
        dict(id="c1", owner_id="u", company_name="A", company_code="X"),
        dict(id="c2", owner_id=None, company_name="B" * 256, company_code="X"),
    ])
    frames["products"] = rows_of(spark, "products", [
        dict(id="p1", company_id="c1", product_name="P", tracking_mode="bulk"),
        dict(id="p1", company_id="c9", product_name="Q", tracking_mode=None),
    ])
    t = Tables(spark, None, frames)
    got = sorted(tuple(r) for r in quality.constraint_violations(t).collect())
    assert got == sorted([
        ("companies", "not_null", "owner_id", "c2"),
        ("companies", "max_length_255", "company_name", "c2"),
        ("companies", "unique", "company_code", "c1"),
        ("companies", "unique", "company_code", "c2"),
        ("products", "enum", "tracking_mode", "p1"),
        ("products", "primary_key", "id", "p1"),
        ("products", "primary_key", "id", "p1"),
        ("products", "foreign_key_companies", "company_id", "p1"),
    ])
