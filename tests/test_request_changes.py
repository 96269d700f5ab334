"""Request-driven changes: ordering rules on made-up requests, and laws on the sample tables."""

import datetime as dt
from decimal import Decimal

from cargowatch.model import Tables
from cargowatch.operators import  retention
from cargowatch.plans import jobs
from tests.conftest import tables_dir
from tests.helpers import empty

S1, S2, S3 = "11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222", "33333333-3333-3333-3333-333333333333"


def bundle(spark, **frames):
    return Tables(spark, None, frames)


def test_numbering_is_gapless_and_unique(spark):
    df = jobs.number_shipments(spark, tables_dir("sf0.01"))
    rows = df.collect()
    counters = sorted(int(r["shipment_number"].rsplit("-", 1)[1]) for r in rows)
    assert counters == list(range(1, len(rows) + 1))
    assert len({r["shipment_number"] for r in rows}) == len(rows)


def test_verification_counts_add_up(spark):
    df = jobs.delivery_verification_run(spark, tables_dir("sf0.01"))
    for r in df.collect():
        assert r["total_items_received"] + r["total_items_missing"] == r["total_items_expected"]
        assert (r["verification_status"] == "complete") == (r["total_items_missing"] == 0)


def test_retention_laws(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    as_of = "2026-01-01 00:00:00"
    split = retention.expire_gps(t, as_of)
    s = split.summary.first()
    assert s["removed"] + s["kept"] == t.gps_tracking.count()
    again = retention.expire_gps(t.replace(gps_tracking=split.kept), as_of).summary.first()
    assert again["removed"] == 0
    archive = retention.archive_shipments(t, as_of)
    for name, live in archive.live.items():
        assert live.count() + archive.archived[name].count() == t.table(name).count(), name


def test_tenant_reports_partition_the_whole(spark):
    root = tables_dir("sf0.01")
    t = Tables(spark, root)
    owners = [r[0] for r in t.companies.select("owner_id").distinct().collect()]
    whole = jobs.delivery_performance(spark, root).count()
    parts = sum(jobs.tenant_delivery_performance(spark, root, owner_id=o).count() for o in owners)
    assert parts == whole
    assert jobs.tenant_scope(spark, root, owner_id="nobody").count() == 0


def test_census_total(spark):
    rows = {r["table_name"]: r for r in jobs.table_census(spark, tables_dir("sf0.01")).collect()}
    total = rows.pop("total")
    assert total["row_count"] == sum(r["row_count"] for r in rows.values())
    assert total["bytes"] == sum(r["bytes"] for r in rows.values())
    assert rows["shipments"]["row_count"] == Tables(spark, tables_dir("sf0.01")).shipments.count()
