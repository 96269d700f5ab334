"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from cargowatch.plans import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

JOBS = ["delivery_performance", "current_truck_positions", "authenticate_requests", "number_shipments",
        "scan_matching", "shipment_status_updates", "recent_device_logs"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_for_any_partition_count(spark, name):
    root = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(getattr(jobs, name)(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], name)
