"""Report jobs over a folder of domain tables.

Each function takes ``(spark, root)`` where ``root`` holds one Parquet
dataset per table (``{root}/shipments.parquet`` and so on), opens the tables
it needs and returns the report as a lazy DataFrame.  Time-dependent reports
take ``as_of``; the defaults are the reporting instants the operations team
uses for the close of 2025.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargowatch.model import Tables
from cargowatch.operators import (
    admin,
    alerts,
    anomalies,
    auth,
    devices,
    forecasts,
    history,
    products,
    quality,
    reports,
    retention,
    shipments,
    tenants,
    tracking,
    validation,
)
from cargowatch.plans import ingest
from cargowatch.session import materialize, releasing_cached, scratch_path, use_utc
from cargowatch.sources import layers, sinks

REPORT_AS_OF = "2026-01-01 00:00:00"
MIDDAY_AS_OF = "2025-12-31 12:00:00"
REPORT_MONTH = "2025-12-01 00:00:00"


def open_tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def applied(outcomes: DataFrame, changed: dict[str, DataFrame], out_root: str | None) -> DataFrame:
    """Publish the tables that a job changed, then return its outcomes.

    Each is a new snapshot version under ``out_root``, by default a fresh
    shared folder.  Names ending in ``_new`` hold rows to append, others whole
    tables; a rerun publishes another version and adds nothing to the last.
    """
    ingest.publish_tables(changed, out_root or scratch_path(outcomes.sparkSession, "changes"))
    return outcomes


def shipment_details(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipment_details(open_tables(spark, root))


def active_shipments(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_shipments(open_tables(spark, root))


def shipment_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipment_history(open_tables(spark, root))


def missing_products_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_products_report(open_tables(spark, root))


def lost_goods_search(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_goods_search(open_tables(spark, root))


def rfid_scan_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.rfid_scan_activity(open_tables(spark, root))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_catalog(open_tables(spark, root))


def shipment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipment_summary(open_tables(spark, root))


def truck_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.truck_utilization(open_tables(spark, root))


def daily_shipment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_shipment_summary(open_tables(spark, root))


def product_loss_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_loss_analysis(open_tables(spark, root))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_performance(open_tables(spark, root))


def company_statistics(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.company_statistics(open_tables(spark, root), as_of)


def monthly_report(spark: SparkSession, root: str, month: str = REPORT_MONTH, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.monthly_report(open_tables(spark, root), month, as_of)


def company_quick_stats(spark: SparkSession, root: str, as_of: str = MIDDAY_AS_OF) -> DataFrame:
    return reports.company_quick_stats(open_tables(spark, root), as_of)


# Tracking and alerts ------------------------------------------------------

def active_shipments_with_location(spark: SparkSession, root: str) -> DataFrame:
    return tracking.active_shipments_with_location(open_tables(spark, root))


def shipment_routes(spark: SparkSession, root: str) -> DataFrame:
    return tracking.shipment_routes(open_tables(spark, root))


def current_truck_positions(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return tracking.current_truck_positions(open_tables(spark, root), as_of)


def geofence_violations(spark: SparkSession, root: str) -> DataFrame:
    return tracking.geofence_violations(open_tables(spark, root))


def alert_feed(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return alerts.alerts(open_tables(spark, root), as_of)


def critical_alerts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return alerts.critical_alerts(open_tables(spark, root), as_of)


# Devices ------------------------------------------------------------------

def device_status(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return devices.device_status(open_tables(spark, root), as_of)


def failed_auth_devices(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return devices.failed_auth_devices(open_tables(spark, root), as_of)


def device_activity(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return devices.device_activity(open_tables(spark, root), as_of)


def recent_device_logs(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return devices.recent_device_logs(open_tables(spark, root), limit)


# Quality ------------------------------------------------------------------

def integrity_report(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return quality.integrity_report(open_tables(spark, root), as_of)


def table_census(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_census(open_tables(spark, root))


def operations_snapshot(spark: SparkSession, root: str, as_of: str = MIDDAY_AS_OF) -> DataFrame:
    return quality.operations_snapshot(open_tables(spark, root), as_of)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(open_tables(spark, root))


def price_items(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_items(open_tables(spark, root).shipment_items).select("id", "total_value")


def first_owner(t: Tables) -> str | None:
    """The smallest owner id: the tenant the scoped jobs report for when none is named."""
    return t.companies.agg(F.min("owner_id")).first()[0]


def tenant_scope(spark: SparkSession, root: str, owner_id: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    return quality.tenant_scope(t, owner_id if owner_id is not None else first_owner(t))


def tenant_delivery_performance(spark: SparkSession, root: str, owner_id: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    owner = owner_id if owner_id is not None else first_owner(t)
    return quality.restrict_to_owner(reports.delivery_performance(t), t, owner)


# Request validation -------------------------------------------------------

def payload_parsing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed device payloads; bodies that are no JSON objects are published as ``quarantined_requests``."""
    parsed = validation.parse_payloads(open_tables(spark, root).api_requests)
    fields = parsed.select("request_id", "kind", "parse_ok", *validation.GPS_READINGS, "rfid_tag", "scan_time")
    return applied(fields, {"quarantined_requests": validation.quarantine(parsed)}, out_root)


def validate_gps_payloads(spark: SparkSession, root: str) -> DataFrame:
    checked = validation.validate_gps(open_tables(spark, root).api_requests)
    return checked.select("request_id", "is_valid", validation.error_fields().alias("error_fields"))


def validate_scan_payloads(spark: SparkSession, root: str) -> DataFrame:
    checked = validation.validate_scans(open_tables(spark, root).api_requests)
    return checked.select("request_id", "is_valid", validation.error_fields().alias("error_fields"))


def validate_shipment_requests(spark: SparkSession, root: str) -> DataFrame:
    checked = validation.validate_shipment_requests(open_tables(spark, root).api_requests)
    return checked.select("request_id", "is_valid", validation.error_fields().alias("error_fields"), "unit_defaults")


def validate_device_requests(spark: SparkSession, root: str) -> DataFrame:
    checked = validation.validate_device_requests(open_tables(spark, root).api_requests)
    return checked.select("request_id", "kind", "is_valid", validation.error_fields().alias("error_fields"))


# Request-driven state changes ------------------------------------------------

@releasing_cached
def authenticate_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = auth.authenticate(t.api_requests, t)
    return applied(run.results.select(
        "request_id", "esp_device_id", "auth_result", "failed_auth_attempts", "requests_last_hour", "is_blacklisted"
    ), {
        "esp_auth_log_new": run.auth_log, "esp_devices": auth.apply_device_state(t.esp_devices, run.device_state),
    }, out_root)


def permitted(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return devices.permitted_requests(t.api_requests, t).select("request_id", "permission", "permitted")


def number_shipments(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    return shipments.number_shipments(open_tables(spark, root).api_requests, start)


@releasing_cached
def ping_attribution(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = shipments.attribute_pings(t.api_requests, t)
    return applied(run.outcomes.select(
        "request_id", "shipment_id", "truck_id", "outcome", "started_shipment"
    ), {"gps_tracking_new": run.pings, "shipments": shipments.apply_started(t.shipments, run.started)}, out_root)


@releasing_cached
def scan_matching(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = shipments.match_scans(shipments.scan_submissions(t.api_requests), t)
    return applied(run.outcomes, {"rfid_scans_new": run.scans}, out_root)


def delivery_verification_run(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = shipments.verify_deliveries(shipments.completion_targets(t.api_requests), t, as_of)
    return applied(run.verdicts, {
        "shipments": run.shipments, "shipment_items_changed": run.items, "missing_products_log_new": run.losses,
    }, out_root)


@releasing_cached
def delivery_reconciliation(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Verdict per completed shipment after the day's scans; new scans, verdicts and losses are published."""
    t = open_tables(spark, root)
    scans, run = ingest.reconcile_deliveries(t.api_requests, t, as_of)
    return applied(run.verdicts, {
        "rfid_scans_new": scans.scans, "shipments": run.shipments, "shipment_items_changed": run.items, "missing_products_log_new": run.losses,
    }, out_root)


def shipment_creation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = shipments.create_shipments(t.api_requests, t)
    return applied(run.outcomes, {"shipments_new": run.shipments, "shipment_items_new": run.items}, out_root)


def shipment_status_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = shipments.transition_shipments(t.api_requests, t)
    return applied(run.outcomes, {"shipments": run.shipments}, out_root)


def _without_shipments(t: Tables, ids: DataFrame, out_root: str) -> None:
    """Publish the shipment tables without these shipments and all that belongs to them; only their ids are written."""
    path = layers.write_keys(ids, out_root, "shipments")
    for name in ("shipments", *shipments.CHILD_TABLES):
        layers.delete_keys(t.spark, out_root, name, "id" if name == "shipments" else "shipment_id", path, t.path(name))


def pending_shipment_deletion(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcome per deletion request; the tables are published without the deleted rows (see ``sources.layers``)."""
    t = open_tables(spark, root)
    run = shipments.delete_pending_shipments(t.api_requests, t)
    _without_shipments(t, run.gone, out_root or scratch_path(spark, "changes"))
    return run.outcomes


def device_registration(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = admin.register_devices(t.api_requests, t)
    return applied(run.outcomes, {"esp_devices": run.devices}, out_root)


def device_approval(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = admin.approve_devices(t.api_requests, t)
    return applied(run.outcomes, {"esp_devices": run.devices}, out_root)


def device_binding(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = admin.bind_devices(t.api_requests, t)
    return applied(run.outcomes, {"esp_devices": run.devices}, out_root)


def device_blacklisting(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = admin.blacklist_devices(t.api_requests, t)
    return applied(run.outcomes, {"esp_devices": run.devices}, out_root)


def device_key_rotation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = admin.rotate_device_keys(t.api_requests, t)
    return applied(run.outcomes, {"esp_devices": run.devices}, out_root)


def product_creation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = products.create_products(t.api_requests, t)
    return applied(run.outcomes, {"products": run.products}, out_root)


def product_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = products.update_products(t.api_requests, t)
    return applied(run.outcomes, {"products": run.products}, out_root)


def product_deletion(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = products.delete_products(t.api_requests, t)
    return applied(run.outcomes, {"products": run.products}, out_root)


SHIPMENT_BACKFILLS = (("notes", "string", None), ("priority", "string", "normal"))


def add_column_if_missing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the shipment backfills in order to the stored table, publish it, and report which columns were added."""
    use_utc(spark)
    df = spark.read.parquet(Tables(spark, root).path("shipments"))
    rows = []
    for name, type_name, default in SHIPMENT_BACKFILLS:
        df, added = products.add_column_if_missing(df, name, type_name, default)
        rows.append((name, added))
    return applied(spark.createDataFrame(rows, "column_name string, added boolean"), {"shipments": df}, out_root)


@releasing_cached
def gps_ingest_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """GPS ingest outcomes; the new pings, logs, device counters and started shipments are published."""
    t = open_tables(spark, root)
    run = ingest.gps_ingest(t.api_requests, t)
    return applied(run.outcomes, {
        "gps_tracking_new": run.new_rows, "esp_auth_log_new": run.auth.auth_log, "esp_data_log_new": run.data_log,
        "device_state": run.auth.device_state, "started_shipments": run.started,
    }, out_root)


@releasing_cached
def scan_ingest_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = open_tables(spark, root)
    run = ingest.scan_ingest(t.api_requests, t)
    return applied(run.outcomes, {
        "rfid_scans_new": run.new_rows, "esp_auth_log_new": run.auth.auth_log, "esp_data_log_new": run.data_log,
        "device_state": run.auth.device_state,
    }, out_root)


@releasing_cached
def request_replay(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Outcome per request of the whole log; with ``out_root`` the changed tables are published there."""
    t = open_tables(spark, root)
    replay = ingest.replay_requests(t.api_requests, t, as_of)
    if out_root is not None:
        ingest.publish_tables(replay.tables, out_root)
    return replay.outcomes


# Retention and publishing -----------------------------------------------------

def _expired(t: Tables, name: str, summarise, cutoff, period: str, out_root: str | None) -> DataFrame:
    """Expire a table's old rows from where the last run under ``out_root`` left it, and count them."""
    out = out_root or scratch_path(t.spark, "changes")
    before = layers.read_layers(t.spark, layers.layers_of(t.spark, out, name, t.path(name)))
    layers.expire(t.spark, out, name, "timestamp", cutoff, period, t.path(name))
    return summarise(t.replace(**{name: before})).summary


def gps_expiry(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, days: int = 2, out_root: str | None = None) -> DataFrame:
    cutoff = retention.days_before(as_of, days)
    return _expired(open_tables(spark, root), "gps_tracking", lambda t: retention.expire_gps(t, as_of, days), cutoff, "day", out_root)


def device_log_expiry(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, days: int = 90, out_root: str | None = None) -> DataFrame:
    cutoff = retention.days_before(as_of, days)
    return _expired(open_tables(spark, root), "esp_auth_log", lambda t: retention.expire_device_logs(t, as_of, days), cutoff, "month", out_root)


def audit_log_expiry(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, months: int = 12,
                     out_root: str | None = None) -> DataFrame:
    cutoff = retention.months_before(as_of, months)
    return _expired(open_tables(spark, root), "audit_logs", lambda t: retention.expire_audit_logs(t.audit_logs, as_of, months), cutoff, "month", out_root)


def shipment_archiving(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, months: int = 6, out_root: str | None = None) -> DataFrame:
    """Counts of what moved; archived rows are published as ``{table}_archived``, and the live tables without them."""
    t = open_tables(spark, root)
    run = retention.archive_shipments(t, as_of, months)
    out = out_root or scratch_path(spark, "changes")
    _without_shipments(t, run.ids, out)
    return applied(run.summary, {f"{name}_archived": df for name, df in run.archived.items()}, out)


def daily_maintenance(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Run the nightly job; new table versions go to ``out_root`` (a fresh shared folder by default)."""
    t = open_tables(spark, root)
    return retention.run_daily_maintenance(t, out_root or scratch_path(spark, "maintenance"), as_of)


def statistics_refresh(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Publish a new company statistics snapshot and return what readers now see."""
    t = open_tables(spark, root)
    out = out_root or scratch_path(spark, "statistics")
    sinks.publish_snapshot(reports.company_statistics(t, as_of), out, "company_statistics")
    return sinks.read_snapshot(spark, out, "company_statistics")


def report_json_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Delivery performance as JSON documents, also written as JSON lines (to a fresh shared folder by default)."""
    report = reports.delivery_performance(open_tables(spark, root))
    sinks.export_json(report, out_path or scratch_path(spark, "report"))
    return sinks.json_documents(report)


def shipment_status_documents(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipment_status_json(open_tables(spark, root))


def shipment_route_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per pinged shipment: journey start, end, duration, point count and speeds, without the points."""
    return tracking.route_statistics(open_tables(spark, root))


def fleet_mileage(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres and hours on the road per truck and day."""
    return tracking.fleet_mileage(open_tables(spark, root).gps_tracking)


def device_anomaly_log(spark: SparkSession, root: str, max_speed: float = 200, out_root: str | None = None) -> DataFrame:
    """All anomalies that stored pings and authentication attempts show.

    Those that the anomaly log under ``out_root`` lacks are added to it as
    open ones, so a rerun adds nothing.
    """
    found = anomalies.device_anomalies(open_tables(spark, root), max_speed)
    out = out_root or scratch_path(spark, "changes")
    known = sinks.current_version(spark, out, "device_anomaly_log") is not None
    log = layers.read_table(spark, out, "device_anomaly_log") if known else found.limit(0)
    layers.append_rows(anomalies.not_yet_logged(found, log), out, "device_anomaly_log")
    return found


def audit_field_history(spark: SparkSession, root: str) -> DataFrame:
    """What users changed, field by field, and which changes were made without a log entry."""
    return history.field_history(open_tables(spark, root).audit_logs)


def restore_as_of(spark: SparkSession, root: str, moment: str = "2025-07-01 00:00:00", out_root: str | None = None) -> DataFrame:
    """What users changed since ``moment``, undone: publishes products, trucks and shipments as they stood then."""
    t = open_tables(spark, root)
    undone = materialize(history.undone_changes(t.audit_logs, moment), "undone-changes")
    names = ("products", "trucks", "shipments")
    return applied(undone, {name: history.restored_table(t.table(name), undone, name) for name in names}, out_root)


def tenant_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export every owner's rows of all tables, each owner's in folders of their own, and count them."""
    rows = tenants.tenant_rows(open_tables(spark, root))
    tenants.export_tenants(rows, out_root or scratch_path(spark, "tenant-export"))
    return tenants.rows_per_tenant(rows)


def arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected arrival and delay of every shipment in transit."""
    return forecasts.arrival_forecast(open_tables(spark, root).shipments)


@releasing_cached
def device_log_report(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The newest authentication attempts and data submissions of every registered device."""
    t = open_tables(spark, root)
    return devices.device_log_report(t, ingest.data_log(t.api_requests, t), limit)
