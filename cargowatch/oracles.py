"""Reference SQL statements for DuckDB, one per report that SQL can state.

Each ``.sql`` file beside the operators states a report's result over the
domain tables registered as views under their own names, written
independently of the Spark code (correlated subqueries, window ranking), with
the reports' default parameters.  The test suite compares the Spark result
with DuckDB's.
"""

from __future__ import annotations

from importlib import resources

ORACLE_NAMES = (
    "missing_products_report", "rfid_scan_activity",
    "active_shipments_with_location",
    "daily_shipment_summary", "product_loss_analysis", "delivery_performance", "company_statistics",
    "failed_auth_devices", "device_activity", "operations_snapshot",
    "current_truck_positions", "recent_device_logs", "alerts", "price_items",
    "geofence_violations", "integrity_report", "gps_expiry", "device_log_expiry", "shipment_archiving",
    "number_shipments", "permitted_requests", "shipment_routes", "monthly_report", "tenant_scope",
    "tenant_delivery_performance", "tenant_export", "lost_goods_search",
)


def oracle_sql(name: str) -> str:
    """The SQL text stored as ``cargowatch/operators/{name}.sql``."""
    return resources.files("cargowatch.operators").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_statements() -> dict[str, str]:
    return {name: oracle_sql(name) for name in ORACLE_NAMES}
