"""Stored tables lose rows without being rewritten: unchanged files stay, and only what is new gets written."""

import datetime as dt
import os


from cargowatch.functions import as_of_literal
from cargowatch.model import Tables
from cargowatch.operators import retention
from cargowatch.plans import jobs
from cargowatch.sources import layers
from tests.conftest import tables_dir
from tests.helpers import T0, request, requests_df, rows_of

CHILDREN = ("shipment_items", "gps_tracking", "rfid_scans", "missing_products_log")


def files(folder):
    """Every data file below a folder with its size and time of change."""
    found = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: (os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in found}


def pings(spark, days):
    rows = [dict(id=f"{d}-{h}", shipment_id="s", truck_id="t", timestamp=T0 + dt.timedelta(days=d, hours=h)) for d in days for h in (0, 12)]
    return rows_of(spark, "gps_tracking", [*rows, dict(id="undated", shipment_id="s", truck_id="t")])


def test_expiry_rewrites_only_the_day_of_the_cutoff(spark, tmp_path):
    stored, out = f"{tmp_path}/gps_tracking.parquet", f"{tmp_path}/out"
    pings(spark, range(6)).write.parquet(stored)
    ids = lambda: sorted(r.id for r in layers.read_table(spark, out, "gps_tracking").collect())
    expire = lambda at: layers.expire(spark, out, "gps_tracking", "timestamp", as_of_literal(at), "day", stored)
    expire(T0 + dt.timedelta(days=1))
    first = files(out)
    assert ids() == sorted([f"{d}-{h}" for d in range(1, 6) for h in (0, 12)] + ["undated"])

    expire(T0 + dt.timedelta(days=3, hours=6))
    second = files(out)
    assert ids() == sorted(["3-12", "4-0", "4-12", "5-0", "5-12", "undated"])
    written = {f for f in second if f not in first and "/data/" in f}
    assert first.items() <= second.items() and len(written) == 1 and "period=2026-01-02" in written.pop()
    held = {layer.path for layer in layers.layers_of(spark, out, "gps_tracking")}
    assert len([p for p in held if any(f.startswith(p) for f in first)]) == 3  # two later days and the undated row

    expire(T0 + dt.timedelta(days=3, hours=6))
    assert {f for f in files(out) if "/data/" in f} == {f for f in second if "/data/" in f}
    expire(T0 + dt.timedelta(days=30))
    assert ids() == ["undated"]


def test_a_table_that_expires_whole_stays_readable(spark, tmp_path):
    stored, out = f"{tmp_path}/gps_tracking.parquet", f"{tmp_path}/out"
    pings(spark, range(2)).filter("timestamp is not null").write.parquet(stored)
    for days in (1, 9, 10):
        layers.expire(spark, out, "gps_tracking", "timestamp", as_of_literal(T0 + dt.timedelta(days=days)), "day", stored)
    left = layers.read_table(spark, out, "gps_tracking")
    assert left.count() == 0 and left.columns == pings(spark, []).columns


def test_deleting_one_shipment_writes_its_key(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    log = [request(1, None, method="DELETE", endpoint="/api/shipments/s7"), request(2, None, method="DELETE", endpoint="/api/shipments/none")]
    requests_df(spark, log).write.parquet(f"{root}/api_requests.parquet")
    rows_of(spark, "shipments", [dict(id=f"s{k}", status="pending", notes="n" * 500) for k in range(3000)]).write.parquet(f"{root}/shipments.parquet")
    for name in CHILDREN:
        rows_of(spark, name, [dict(id=f"{name}-{k}", shipment_id=f"s{k % 3000}") for k in range(6000)]).write.parquet(f"{root}/{name}.parquet")
    before = files(root)
    assert {r.request_id: r.outcome for r in jobs.pending_shipment_deletion(spark, root, out).collect()} == {1: "deleted", 2: "not_found"}
    assert files(root) == before
    keys = [f for f in files(out) if "/deleted/" in f]
    assert spark.read.parquet(*keys).collect() == [("s7",)] and not [f for f in files(out) if "/data/" in f]
    assert layers.read_table(spark, out, "shipments").count() == 2999
    for name in CHILDREN:
        left = layers.read_table(spark, out, name)
        assert left.count() == 5998 and left.filter("shipment_id = 's7'").count() == 0

    layers.compact(spark, out, "shipments")
    assert [x.deletes for x in layers.layers_of(spark, out, "shipments")] == [None]
    assert layers.read_table(spark, out, "shipments").count() == 2999


def test_live_and_archived_rows_are_the_input(spark, tmp_path):
    root, out = tables_dir("sf0.001"), str(tmp_path)
    summary = jobs.shipment_archiving(spark, root, out_root=out).first()
    t = Tables(spark, root)
    for name in ("shipments", *CHILDREN):
        live, archived = layers.read_table(spark, out, name), layers.read_table(spark, out, f"{name}_archived")
        assert archived.count() == {"shipments": summary.shipments_archived, "shipment_items": summary.items_archived}.get(name, archived.count())
        ids = lambda df: sorted(r.id for r in df.select("id").collect())
        assert sorted(ids(live) + ids(archived)) == ids(t.table(name))


def test_nightly_job_goes_on_from_expired_pings(spark, tmp_path):
    root, out = tables_dir("sf0.001"), str(tmp_path)
    assert jobs.gps_expiry(spark, root, out_root=out).first().removed > 0
    assert jobs.gps_expiry(spark, root, out_root=out).first().removed == 0
    assert retention.run_daily_maintenance(Tables(spark, root), out, "2026-01-01 00:00:00").first().gps_points_removed == 0
