"""Domain model: table schemas, status domains and the table bundle.

Every table is read with an explicit schema so that no scan infers types.
Times are UTC instants (``TimestampType`` with the session zone set to UTC);
money and quantities are decimals with the precision the schema declares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Shipment status domain and the groups the reports use.
SHIPMENT_STATUSES = ("pending", "in_transit", "delivered", "partially_delivered", "cancelled")
ACTIVE_STATUSES = ("pending", "in_transit")
COMPLETED_STATUSES = ("delivered", "partially_delivered")
FINISHED_STATUSES = ("delivered", "partially_delivered", "cancelled")

# Device endpoints and their permission flags.
GPS_ENDPOINT = "/api/devices/gps/submit"
RFID_ENDPOINT = "/api/devices/rfid/scan"
DEVICE_ENDPOINTS = (GPS_ENDPOINT, RFID_ENDPOINT)

_PERMISSIONS = (
    "struct<id:string,can_send_gps:boolean,can_send_rfid:boolean,can_read_shipments:boolean,"
    "can_update_status:boolean,max_requests_per_hour:int,max_payload_size_kb:int,"
    "allowed_latitude_min:decimal(10,8),allowed_latitude_max:decimal(10,8),"
    "allowed_longitude_min:decimal(11,8),allowed_longitude_max:decimal(11,8),"
    "created_at:timestamp,updated_at:timestamp>"
)
_VERIFICATION = (
    "struct<id:string,destination_id:string,total_items_expected:int,total_items_received:int,"
    "total_items_missing:int,verification_status:string,verified_at:timestamp,verified_by:string,"
    "notes:string,created_at:timestamp>"
)

SCHEMAS: dict[str, str] = {
    "companies": (
        "id string, owner_id string, company_name string, company_code string, address string, "
        "phone string, email string, is_active boolean, created_at timestamp, updated_at timestamp"
    ),
    "trucks": (
        "id string, registration_number string, user_assigned_name string, truck_type string, "
        "capacity_kg decimal(10,2), driver_name string, driver_phone string, driver_license string, "
        "esp_device_id string, is_active boolean, created_at timestamp, updated_at timestamp, "
        "companies array<struct<company_id:string,assigned_at:timestamp>>"
    ),
    "products": (
        "id string, company_id string, product_name string, "
        "category struct<category_id:string,category_name:string>, sku string, description string, "
        "unit_value decimal(12,2), tracking_mode string, created_at timestamp, updated_at timestamp"
    ),
    "rfid_destinations": (
        "id string, company_id string, location_name string, address string, esp_device_id string, "
        "latitude decimal(10,8), longitude decimal(11,8), is_active boolean, created_at timestamp, "
        "updated_at timestamp"
    ),
    "shipments": (
        "id string, company_id string, truck_id string, destination_id string, shipment_number string, "
        "origin_location string, origin_latitude decimal(10,8), origin_longitude decimal(11,8), "
        "destination_location string, destination_latitude decimal(10,8), "
        "destination_longitude decimal(11,8), status string, started_at timestamp, "
        "estimated_arrival timestamp, delivered_at timestamp, total_value decimal(15,2), notes string, "
        f"created_at timestamp, updated_at timestamp, verification {_VERIFICATION}"
    ),
    "shipment_items": (
        "id string, shipment_id string, product_id string, quantity decimal(10,2), unit string, "
        "unit_value decimal(12,2), total_value decimal(15,2), rfid_tag string, "
        "quantity_received decimal(10,2), quantity_missing decimal(10,2), status string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "gps_tracking": (
        "id string, shipment_id string, truck_id string, latitude decimal(10,8), longitude decimal(11,8), "
        "altitude decimal(8,2), speed decimal(6,2), heading decimal(5,2), accuracy decimal(6,2), "
        "timestamp timestamp, esp_device_id string, battery_level int, signal_strength int"
    ),
    "rfid_scans": (
        "id string, shipment_id string, destination_id string, shipment_item_id string, rfid_tag string, "
        "scan_timestamp timestamp, esp_device_id string, is_expected boolean, is_matched boolean"
    ),
    "missing_products_log": (
        "id string, shipment_id string, shipment_item_id string, product_id string, "
        "expected_quantity decimal(10,2), received_quantity decimal(10,2), missing_quantity decimal(10,2), "
        "rfid_tag string, discrepancy_type string, estimated_loss_value decimal(15,2), "
        "reported_at timestamp, resolution_status string, resolution_notes string"
    ),
    "esp_devices": (
        "id string, company_id string, esp_device_id string, device_name string, device_type string, "
        "api_key_hash string, api_secret_hash string, bound_to_type string, bound_to_id string, "
        "is_active boolean, is_approved boolean, approval_notes string, approved_by string, "
        "approved_at timestamp, last_authenticated_at timestamp, last_seen_at timestamp, "
        "failed_auth_attempts int, last_failed_auth_at timestamp, is_blacklisted boolean, "
        "blacklisted_at timestamp, blacklist_reason string, blacklisted_by string, "
        "requests_last_hour int, last_rate_limit_reset timestamp, firmware_version string, "
        "hardware_version string, mac_address string, registered_at timestamp, created_at timestamp, "
        f"updated_at timestamp, permissions {_PERMISSIONS}"
    ),
    "esp_auth_log": (
        "id string, esp_device_id string, company_id string, api_key_provided string, auth_result string, "
        "ip_address string, user_agent string, endpoint string, timestamp timestamp"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp, method string, endpoint string, esp_device_id string, "
        "api_key string, user_id string, ip_address string, user_agent string, body string"
    ),
    "audit_logs": (
        "id string, user_id string, company_id string, action string, table_name string, record_id string, "
        "old_values string, new_values string, ip_address string, user_agent string, timestamp timestamp"
    ),
}

# Tables whose rows are counted and checked; the users' audit log stands beside them.
DOMAIN_TABLES = tuple(name for name in SCHEMAS if name != "audit_logs")


class Tables:
    """Bundle of the domain tables under one root folder.

    Tables are read lazily, each with its declared schema, so a report that
    touches three tables scans only those three.  ``replace`` returns a new
    bundle in which some tables are swapped for derived DataFrames; operators
    that change data return such a bundle rather than mutating anything.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"table {name} was not supplied and the bundle has no root folder")
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(f"unknown table {name}")
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Open the domain tables stored as ``{root}/{name}.parquet``."""
    return Tables(spark, root)
