"""Plan checks over every batch job: no Cartesian products, Python only where the fold needs it."""

import inspect

import pytest

from cargowatch.plans import jobs
from tests.conftest import tables_dir

BATCH_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and name != "open_tables"
)
# Jobs whose plan contains the per-device authentication fold (the only Python on executors).
FOLD_JOBS = {"authenticate_requests", "gps_ingest_batch", "scan_ingest_batch", "request_replay"}
# Jobs that write snapshots or checkpoints while building their result.
WRITING_JOBS = {"daily_maintenance", "statistics_refresh", "request_replay", "number_shipments", "shipment_creation"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in BATCH_JOBS if n not in WRITING_JOBS])
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    plan = physical_plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    python_nodes = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
    if name not in FOLD_JOBS:
        assert not any(node in plan for node in python_nodes), name


def test_report_scans_prune_columns(spark):
    """The delivery report reads only the shipment columns it uses."""
    df = jobs.delivery_performance(spark, tables_dir("sf0.001"))
    scans = [line for line in physical_plan(df).splitlines() if "shipments.parquet" in line]
    assert scans
    for line in scans:
        for unused in ("notes", "origin_location", "shipment_number", "truck_id"):
            assert unused not in line, line
