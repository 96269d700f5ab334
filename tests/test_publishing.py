"""Snapshots publish as a whole; the nightly job is idempotent on its own output."""

from cargowatch.model import Tables
from cargowatch.operators import retention
from cargowatch.session import scratch_path
from cargowatch.sources.sinks import current_version, publish_snapshot, read_snapshot
from tests.conftest import tables_dir


def test_readers_keep_their_snapshot_until_they_reopen(spark):
    root = scratch_path(spark, "snapshots")
    assert current_version(spark, root, "stats") is None
    first = spark.createDataFrame([(1,)], "v int")
    v1 = publish_snapshot(first, root, "stats")
    reader = read_snapshot(spark, root, "stats")
    v2 = publish_snapshot(spark.createDataFrame([(2,), (3,)], "v int"), root, "stats")
    assert v2 > v1 and current_version(spark, root, "stats") == v2
    assert [r["v"] for r in reader.collect()] == [1]
    assert sorted(r["v"] for r in read_snapshot(spark, root, "stats").collect()) == [2, 3]


def test_daily_maintenance_rerun_removes_nothing_more(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    out = scratch_path(spark, "nightly")
    first = retention.run_daily_maintenance(t, out, "2026-01-01 00:00:00").first()
    assert first["gps_points_removed"] > 0
    assert first["statistics_rows"] == t.companies.count()
    again = retention.run_daily_maintenance(t, out, "2026-01-01 00:00:00").first()
    assert again["gps_points_removed"] == 0
    kept = read_snapshot(spark, out, "gps_tracking").count()
    assert kept + first["gps_points_removed"] == t.gps_tracking.count()
    assert read_snapshot(spark, out, "shipment_items").count() == t.shipment_items.count()
