"""The request log applied as a whole: each request meets the devices and shipments as they stood on arrival.

All devices, keys and requests are made up for the tests.
"""

import hashlib
import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest

from cargowatch.model import SCHEMAS, Tables
from cargowatch.plans.ingest import replay_requests
from tests.helpers import T0, empty, request, requests_df, rows_of

PING = '{"latitude": 52.5, "longitude": 13.4}'
LATER = "2026-01-01 00:00:00"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def device_id(registration):
    """The id that the registration request of this number gives its device."""
    h = digest(f"device|{registration}")
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def replay(spark, requests, **tables):
    frames = {name: rows_of(spark, name, tables[name]) if name in tables else empty(spark, name)
              for name in SCHEMAS if name != "api_requests"}
    run = replay_requests(requests_df(spark, requests), Tables(spark, None, frames), LATER)
    outcomes = [(r["request_id"], r["outcome"]) for r in run.outcomes.collect()]
    assert len(outcomes) == len(requests) and len(dict(outcomes)) == len(requests)
    return dict(outcomes), run.tables


def admin(rid, device, action, **body):
    return request(rid, json.dumps(body), endpoint=f"/api/devices/{device}/{action}", device=None, key=None, user="u1")


@pytest.fixture
def fleet():
    return dict(
        companies=[dict(id="c1")], trucks=[dict(id="truck-1"), dict(id="truck-2")],
        shipments=[dict(id="s1", truck_id="truck-1", status="in_transit", created_at=T0),
                   dict(id="s2", truck_id="truck-2", status="pending", created_at=T0)],
    )


def test_new_device_pings_once_approved_and_bound(spark, fleet):
    new = device_id(2)
    body = dict(company_id="c1", device_id="D1", device_name="n", device_type="gps_tracker", api_key_hash=digest("k"))
    outcomes, tables = replay(spark, [
        request(1, PING),
        request(2, json.dumps(body), endpoint="/api/devices/register", device=None, key=None),
        request(3, PING),
        admin(4, new, "approve"),
        request(5, PING),
        admin(6, new, "bind", bound_to_type="truck", bound_to_id="truck-1"),
        request(7, PING),
        admin(8, new, "bind", bound_to_type="truck", bound_to_id="truck-2"),
        request(9, PING),
        admin(10, new, "blacklist", reason="lost"),
        request(11, PING),
    ], **fleet)
    assert outcomes == {
        1: "device_not_found", 2: "registered", 3: "not_approved", 4: "approved", 5: "no_active_shipment", 6: "bound",
        7: "recorded", 8: "bound", 9: "recorded", 10: "blacklisted", 11: "blacklisted",
    }
    pings = {(r["shipment_id"], r["truck_id"]) for r in tables["gps_tracking"].collect()}
    assert pings == {("s1", "truck-1"), ("s2", "truck-2")}
    stored = tables["esp_devices"].first()
    assert (stored["is_approved"], stored["is_active"], stored["is_blacklisted"], stored["blacklist_reason"]) == (
        True, False, True, "lost")
    assert {r["id"]: r["status"] for r in tables["shipments"].collect()} == {"s1": "in_transit", "s2": "in_transit"}


def test_key_counts_from_its_rotation_on(spark, fleet):
    tracker = dict(id="d1", esp_device_id="D1", company_id="c1", device_type="gps_tracker", api_key_hash=digest("old"),
                   is_active=True, is_approved=True, is_blacklisted=False, failed_auth_attempts=0, requests_last_hour=0,
                   last_rate_limit_reset=T0, bound_to_type="truck", bound_to_id="truck-1",
                   permissions=dict(can_send_gps=True))
    outcomes, tables = replay(spark, [
        request(1, PING, key="old"), request(2, PING, key="new"),
        admin(3, "d1", "rotate-key", api_key_hash=digest("new")),
        request(4, PING, key="new"), request(5, PING, key="old"),
        admin(6, "d1", "rotate-key", api_key_hash=digest("newer")),
    ], esp_devices=[tracker], **fleet)
    assert outcomes == {1: "recorded", 2: "invalid_key", 3: "rotated", 4: "recorded", 5: "invalid_key", 6: "rotated"}
    stored = tables["esp_devices"].first()
    assert (stored["api_key_hash"], stored["failed_auth_attempts"]) == (digest("newer"), 0)


def test_ping_goes_to_the_newest_shipment_created_by_then(spark, fleet):
    tracker = dict(id="d1", esp_device_id="D1", company_id="c1", device_type="gps_tracker", api_key_hash=digest("k"),
                   is_active=True, is_approved=True, bound_to_type="truck", bound_to_id="truck-1",
                   permissions=dict(can_send_gps=True))
    order = dict(company_id="c1", truck_id="truck-1", destination_id="site-1", origin_location="a",
                 destination_location="b", items=[dict(product_id="p1", quantity=1)])
    outcomes, tables = replay(spark, [
        request(1, PING), request(2, json.dumps(order), endpoint="/api/shipments", device=None, key=None, user="u1"),
        request(3, PING),
    ], esp_devices=[tracker], rfid_destinations=[dict(id="site-1", company_id="c1")],
        products=[dict(id="p1", company_id="c1")], **fleet)
    assert outcomes == {1: "recorded", 2: "created", 3: "recorded"}
    by_time = [r["shipment_id"] for r in tables["gps_tracking"].orderBy("timestamp").collect()]
    assert by_time[0] == "s1" and by_time[1] not in ("s1", "s2")


def test_scan_meets_the_lines_created_by_then(spark, fleet):
    reader = dict(id="d1", esp_device_id="D1", company_id="c1", device_type="rfid_reader", api_key_hash=digest("k"),
                  is_active=True, is_approved=True, bound_to_type="destination", bound_to_id="site-1",
                  permissions=dict(can_send_rfid=True))
    order = dict(company_id="c1", truck_id="truck-1", destination_id="site-1", origin_location="a",
                 destination_location="b", items=[dict(product_id="p1", quantity=1, rfid_tag="TAG-1")])
    fleet["shipments"][0]["destination_id"] = "site-1"

    def scan(rid, tag):
        return request(rid, json.dumps(dict(rfid_tag=tag)), endpoint="/api/devices/rfid/scan")

    outcomes, tables = replay(spark, [
        scan(1, "TAG-1"), request(2, json.dumps(order), endpoint="/api/shipments", device=None, key=None, user="u1"),
        scan(3, "TAG-1"), scan(4, "TAG-2"),
    ], esp_devices=[reader], rfid_destinations=[dict(id="site-1", company_id="c1")],
        products=[dict(id="p1", company_id="c1")], **fleet)
    assert outcomes == {1: "recorded", 2: "created", 3: "recorded", 4: "recorded"}
    new = next(r["id"] for r in tables["shipments"].collect() if r["id"] not in ("s1", "s2"))
    found = [(r["shipment_id"], r["is_matched"]) for r in tables["rfid_scans"].orderBy("scan_timestamp").collect()]
    assert found == [("s1", False), (new, True), (new, False)]


def device(name, kind, asset):
    return dict(id=name, esp_device_id=name, company_id="c1", device_type=kind, api_key_hash=digest("k"), is_active=True,
                is_approved=True, bound_to_type="truck" if kind == "gps_tracker" else "destination", bound_to_id=asset,
                permissions=dict(can_send_gps=True, can_send_rfid=True))


def change(rid, shipment, action):
    path = f"/api/shipments/{shipment}"
    if action == "complete":
        return request(rid, None, endpoint=f"{path}/complete", device=None, key=None, user="u1")
    if action == "delete":
        return request(rid, None, method="DELETE", endpoint=path, device=None, key=None, user="u1")
    return request(rid, json.dumps(dict(status=action)), method="PUT", endpoint=path, device=None, key=None, user="u1")


def in_sequence(log, shipments):
    """Apply the log to (id -> [created, truck, status]) one request at a time; pings and scans name the shipment they reach."""
    found, live = {}, {k: list(v) for k, v in shipments.items()}
    for rid, kind, target in log:
        status = live[target][2] if target in live else None
        active = status in ("pending", "in_transit")
        if kind in ("ping", "scan"):
            reached = max(((v[0], k) for k, v in live.items() if v[2] in ("pending", "in_transit") and kind in ("scan", v[1] == target and "ping")),
                          default=(None, None))[1]
            found[rid] = reached
            if kind == "ping" and reached:
                live[reached][2] = "in_transit"
        elif kind == "delete":
            found[rid] = "deleted" if status == "pending" else "not_pending" if status else "not_found"
            if status == "pending":
                del live[target]
        elif kind == "complete":
            found[rid] = "complete" if active else "not_eligible"
            live.get(target, [0, 0, 0])[2] = "delivered" if active else status
        else:
            found[rid] = "updated" if status == "pending" else "not_updatable"
            if status == "pending":
                live[target][2] = kind
    return found, {k: v[2] for k, v in live.items()}


def test_requests_meet_shipments_as_earlier_ones_left_them(spark):
    rng = random.Random(7)
    shipments = {f"s{k:02}": (T0 - timedelta(hours=k % 9), f"truck-{k % 3}", rng.choice(["pending", "pending", "in_transit", "delivered"]))
                 for k in range(36)}
    log = []
    for rid in range(1, 241):
        kind = rng.choice(["ping", "ping", "scan", "delete", "complete", "cancelled", "in_transit"])
        target = f"truck-{rng.randrange(3)}" if kind == "ping" else rng.choice([*shipments, "unknown"])
        log.append((rid, kind, target))
    expected, statuses = in_sequence(log, shipments)
    sent = [
        request(rid, PING, device=target) if kind == "ping"
        else request(rid, '{"rfid_tag": "TAG"}', endpoint="/api/devices/rfid/scan", device="reader") if kind == "scan"
        else change(rid, target, kind) for rid, kind, target in log
    ]
    outcomes, tables = replay(
        spark, sent, companies=[dict(id="c1")],
        esp_devices=[device("reader", "rfid_reader", "site"), *(device(f"truck-{k}", "gps_tracker", f"truck-{k}") for k in range(3))],
        shipments=[dict(id=k, created_at=at, truck_id=truck, status=status, destination_id="site") for k, (at, truck, status) in shipments.items()],
    )
    devices = [r for r, kind, _ in log if kind in ("ping", "scan")]
    assert {r: outcomes[r] == "recorded" for r in devices} == {r: expected[r] is not None for r in devices}
    assert {r: o for r, o in outcomes.items() if r not in devices} == {r: o for r, o in expected.items() if r not in devices}
    assert {r["id"]: r["status"] for r in tables["shipments"].collect()} == statuses
    at = {T0 + timedelta(seconds=r): expected[r] for r, kind, _ in log if kind == "ping" and expected[r]}
    assert {r["timestamp"]: r["shipment_id"] for r in tables["gps_tracking"].collect()} == at
    at = {T0 + timedelta(seconds=r): expected[r] for r, kind, _ in log if kind == "scan" and expected[r] in statuses}
    assert {r["scan_timestamp"]: r["shipment_id"] for r in tables["rfid_scans"].collect()} == at


def test_scan_of_a_line_reaches_the_older_shipment_once_the_newer_ended(spark):
    shipments = [dict(id=k, truck_id=k, status="pending", created_at=T0 - timedelta(hours=age), destination_id="site")
                 for k, age in (("old", 2), ("new", 1))]
    lines = [dict(id=f"line-{k}", shipment_id=k, product_id="p", quantity=Decimal(1), rfid_tag="TAG") for k in ("old", "new")]
    scan = dict(endpoint="/api/devices/rfid/scan", device="reader")
    outcomes, tables = replay(spark, [
        request(1, '{"rfid_tag": "TAG"}', **scan), change(2, "new", "complete"), request(3, '{"rfid_tag": "TAG"}', **scan),
        change(4, "old", "cancelled"), request(5, '{"rfid_tag": "TAG"}', **scan), change(6, "new", "complete"), change(7, "old", "lost"),
    ], companies=[dict(id="c1")], esp_devices=[device("reader", "rfid_reader", "site")], shipments=shipments, shipment_items=lines)
    assert outcomes == {1: "recorded", 2: "complete", 3: "recorded", 4: "updated", 5: "rejected", 6: "not_eligible", 7: "invalid_status"}
    assert [(r["shipment_item_id"], r["is_matched"]) for r in tables["rfid_scans"].orderBy("scan_timestamp").collect()] == [
        ("line-new", True), ("line-old", True)]
