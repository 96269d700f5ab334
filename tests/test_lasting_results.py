"""Jobs that change tables publish them; streams lose nothing between runs; odd requests get an outcome."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cargowatch.model import Tables
from cargowatch.operators import quality, tracking
from cargowatch.plans import jobs
from cargowatch.sources.layers import read_table
from cargowatch.sources.sinks import publish_snapshot, read_snapshot
from tests.conftest import tables_dir
from tests.helpers import T0, empty, rows_of


def halves(spark, name, time, folder, newest_first=False):
    """The table's rows before and after the middle of its time span, to be stored one after the other."""
    table = Tables(spark, tables_dir("sf0.001")).table(name)
    ends = table.select(F.min(time).alias("a"), F.max(time).alias("b")).first()
    early = F.coalesce(F.col(time) < F.lit(ends["a"] + (ends["b"] - ends["a"]) / 2), F.lit(True))
    parts = [table.filter(early), table.filter(~early)]
    return [lambda p=p: p.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet") for p in (parts[::-1] if newest_first else parts)]


def test_silences_by_hand(spark):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [dict(id=str(m), shipment_id="s", truck_id="t", timestamp=at(m)) for m in (0, 29, 59, 90, 200)]
    rows.append(dict(id="x", shipment_id="late", truck_id="t", timestamp=at(180)))
    found = {(r.silent_from, r.silent_until, r.gap_minutes) for r in tracking.silence_gaps(rows_of(spark, "gps_tracking", rows)).collect()}
    assert found == {(at(59), at(90), 31.0), (at(90), at(200), 110.0)}


def test_empty_table_is_counted(spark, tmp_path):
    empty(spark, "trucks").write.parquet(f"{tmp_path}/trucks.parquet")
    rows = quality.table_census(Tables(spark, str(tmp_path)), ("trucks",)).collect()
    assert {r.table_name: r.row_count for r in rows} == {"trucks": 0, "total": 0}


def test_device_changes_are_published_once(spark, tmp_path):
    root, out = tables_dir("sf0.001"), str(tmp_path)
    created = jobs.device_registration(spark, root, out).filter("outcome = 'registered'").count()
    jobs.device_registration(spark, root, out)
    assert read_snapshot(spark, out, "esp_devices").count() == Tables(spark, root).esp_devices.count() + created


def test_old_audit_rows_go(spark, tmp_path):
    root = tables_dir("sf0.001")
    summary = jobs.audit_log_expiry(spark, root, out_root=str(tmp_path)).first()
    kept = read_table(spark, str(tmp_path), "audit_logs")
    assert summary.deleted_count + kept.count() == Tables(spark, root).audit_logs.count()
    assert kept.filter("timestamp < '2025-01-01'").count() == 0


def test_a_second_snapshot_replaces_the_first(spark, tmp_path):
    for n in (1, 2):
        publish_snapshot(spark.range(n), str(tmp_path), "numbers")
    assert read_snapshot(spark, str(tmp_path), "numbers").count() == 2


def test_mileage_by_hand(spark):
    rows = [
        dict(id="1", truck_id="t", shipment_id="s", latitude=0.0, longitude=0.0, timestamp=T0), dict(id="2", truck_id="t", shipment_id="s", latitude=0.0, longitude=1.0, timestamp=T0 + dt.timedelta(hours=2)),
        dict(id="3", truck_id="t", shipment_id="s", latitude=0.0, longitude=1.0, timestamp=T0 + dt.timedelta(hours=25)),
        dict(id="4", truck_id="t", shipment_id="other", latitude=0.0, longitude=9.0, timestamp=T0),
    ]
    schema = "id string, truck_id string, shipment_id string, latitude double, longitude double, timestamp timestamp"
    found = {r.date.day: (round(r.distance_km, 2), r.hours, r.shipments, r.pings) for r in tracking.fleet_mileage(spark.createDataFrame(rows, schema)).collect()}
    assert found == {30: (111.19, 2.0, 2, 3), 31: (0.0, 23.0, 1, 1)}
