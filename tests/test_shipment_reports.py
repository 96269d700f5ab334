"""Shipment, truck, product and company reports on small made-up tables, with rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cargowatch.model import Tables
from cargowatch.operators import quality, reports, tracking
from tests.helpers import empty, rows_of

NEW_YEAR = dt.datetime(2026, 1, 1)
STARTED = dt.datetime(2025, 12, 30, 8)


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "companies": [dict(id="c1", company_name="Acme", company_code="A"), dict(id="c2", company_name="Beta", company_code="B")],
        "trucks": [
            dict(id="t1", registration_number="R1", is_active=True,
                 companies=[dict(company_id="c2"), dict(company_id="c1"), dict(company_id="gone")]),
            dict(id="t2", registration_number="R2", is_active=False, companies=[dict(company_id="c1"), dict(company_id="c1")]),
            dict(id="t3", registration_number="R3", is_active=True, companies=[dict(company_id=None)]),
        ],
        "rfid_destinations": [dict(id="d1", company_id="c1", location_name="Dock", esp_device_id="E1")],
        "products": [dict(id="p1", company_id="c1", product_name="Tea"), dict(id="p2", company_id="c2", product_name="Nuts")],
        "shipments": [
            dict(id="s1", shipment_number="1", company_id="c1", truck_id="t1", destination_id="d1", status="in_transit",
                 started_at=STARTED),
            dict(id="s2", shipment_number="2", company_id="c1", truck_id="t1", destination_id="d1", status="delivered",
                 delivered_at=NEW_YEAR,
                 verification=dict(id="v1", destination_id="nowhere", total_items_expected=1, total_items_received=1,
                                   verification_status="lost")),
            dict(id="s3", shipment_number="3", company_id="c2", truck_id="t2", destination_id="d1", status="cancelled"),
            dict(id="s4", shipment_number="4", company_id="c1", truck_id="t1", destination_id="closed", status="pending"),
        ],
        "shipment_items": [
            dict(id="i1", shipment_id="s1", product_id="p1", quantity=Decimal(2), status="delivered"),
            dict(id="i2", shipment_id="s1", product_id="p1", quantity=Decimal(3), status="missing"),
            dict(id="i3", shipment_id="s1", product_id="p2", quantity=Decimal(5), status="pending"),
            dict(id="i4", shipment_id="s3", product_id="p1", quantity=Decimal(9), status="delivered"),
        ],
        "missing_products_log": [
            dict(id="m1", shipment_id="s1", product_id="p1", missing_quantity=Decimal("1.5"), resolution_status="open"),
            dict(id="m2", shipment_id="s3", product_id="p1", missing_quantity=Decimal(4), resolution_status="closed"),
        ],
    }
    frames = {name: rows_of(spark, name, r) for name, r in rows.items()}
    unused = ("gps_tracking", "rfid_scans", "esp_devices", "esp_auth_log")
    return Tables(spark, None, frames | {name: empty(spark, name) for name in unused})


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_details_count_lines_and_need_every_party(tables):
    columns = ("shipment_id", "company_name", "registration_number", "rfid_location_name", "total_items", "items_delivered",
               "items_missing")
    under_way = [("s1", "Acme", "R1", "Dock", 3, 1, 1)]
    finished = [("s2", "Acme", "R1", "Dock", 0, 0, 0), ("s3", "Beta", "R2", "Dock", 1, 1, 0)]
    assert values(reports.shipment_details(tables), *columns) == under_way + finished
    assert values(reports.active_shipments(tables), *columns) == under_way
    assert values(reports.shipment_history(tables), *columns) == finished


def test_active_trucks_with_their_use(tables):
    assert values(
        reports.truck_utilization(tables), "truck_id", "current_status", "total_shipments", "completed_shipments",
        "active_shipments", "last_used_at", "associated_companies",
    ) == [("t1", "In Use", 3, 1, 2, STARTED, ["Acme", "Beta"]), ("t3", "Available", 0, 0, 0, None, None)]


def test_catalog_counts_what_the_owner_shipped(tables):
    assert values(
        reports.product_catalog(tables), "product_id", "company_name", "times_shipped", "total_quantity_shipped",
        "total_quantity_lost",
    ) == [("p1", "Acme", 1, Decimal(5), Decimal("1.5")), ("p2", "Beta", 0, None, Decimal(0))]


def test_company_figures_of_the_day(tables):
    assert values(reports.company_quick_stats(tables, NEW_YEAR.isoformat(" ")), "*") == [("c1", 2, 1, 1, 1), ("c2", 0, 0, 0, 0)]


def test_rules_of_truck_operators_and_verdicts(tables):
    found = quality.constraint_violations(tables).where(
        "column_name = 'companies.company_id' or column_name like 'verification.%'")
    assert values(found, "row_id", "rule", "column_name") == [
        ("s2", "enum", "verification.verification_status"),
        ("s2", "foreign_key_rfid_destinations", "verification.destination_id"),
        ("s2", "not_null", "verification.total_items_missing"),
        ("t1", "foreign_key_companies", "companies.company_id"),
        ("t2", "unique", "companies.company_id"),
        ("t3", "not_null", "companies.company_id"),
    ]


def test_shipment_summary(spark):
    line = lambda i, s, **more: dict(dict(id=i, shipment_id=s, product_id="p"), **more)
    items = [
        line("1", "a", quantity=Decimal("2.50"), total_value=Decimal(10), quantity_received=Decimal(2), quantity_missing=Decimal("0.50")),
        line("2", "a", quantity=Decimal(1), quantity_missing=Decimal(1)), line("3", "b"), line("4", "gone", quantity=Decimal(9)),
    ]
    t = Tables(spark, None, {"shipment_items": rows_of(spark, "shipment_items", items), "shipments": rows_of(spark, "shipments", [dict(id=i) for i in "abc"])})
    found = {r.id: tuple(r)[4:] for r in reports.shipment_summary(t).collect()}
    assert found == {"a": (2, Decimal("3.50"), 10, 2, Decimal("1.50")), "b": (1, None, None, None, None), "c": (0, None, None, None, None)}


def test_route_statistics(spark):
    at = lambda m: STARTED + dt.timedelta(minutes=m)
    pings = [dict(id=str(m), shipment_id="s1", truck_id="t1", timestamp=at(m), speed=Decimal(v), latitude=Decimal(m), longitude=Decimal(1)) for m, v in ((0, 10), (90, 50), (30, 60))]
    tables = {"gps_tracking": rows_of(spark, "gps_tracking", pings), "shipments": rows_of(spark, "shipments", [dict(id="s1", shipment_number="7")])}
    route = tracking.route_statistics(Tables(spark, None, tables)).first()
    assert (route.shipment_id, route.journey_start, route.journey_end, route.total_gps_points) == ("s1", at(0), at(90), 3)
    assert (route.avg_speed_kmh, route.max_speed_kmh) == (40, 60)
