"""Names and schemas of the warehouse's source tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READINGS = "telemetry_readings"
ALERTS = "device_alert_logs"

# The nine source tables with their columns in file order. The first column is the intended primary key.
TABLE_COLUMNS = {
    "customers": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "billing_tier",
        "signup_date",
        "account_status",
    ),
    "properties": (
        "property_id",
        "customer_id",
        "property_name",
        "property_type",
        "street_address",
        "city",
        "postal_code",
    ),
    "rooms": (
        "room_id",
        "property_id",
        "room_name",
        "floor_number",
        "square_footage",
        "hvac_zone_id",
    ),
    "devices": (
        "device_id",
        "room_id",
        "firmware_id",
        "device_model",
        "mac_address",
        "serial_number",
        "hardware_status",
    ),
    "firmware_releases": (
        "firmware_id",
        "version_string",
        "release_date",
        "min_hardware_req",
        "is_critical_patch",
    ),
    "invoices": (
        "invoice_id",
        "customer_id",
        "billing_period_start",
        "billing_period_end",
        "amount_due",
        "payment_status",
    ),
    "utility_tariffs": (
        "tariff_id",
        "postal_code",
        "rate_per_kwh",
        "is_peak_pricing",
        "effective_from",
    ),
    READINGS: (
        "reading_id",
        "device_id",
        "timestamp",
        "metric_type",
        "metric_value",
        "unit_of_measure",
    ),
    ALERTS: (
        "alert_id",
        "device_id",
        "timestamp",
        "error_code",
        "security_level",
        "resolved_at",
    ),
}

# Columns that merges add to a core table to track row lineage.
LINEAGE_COLUMNS = ("origin", "received_at", "message_id", "changed_at", "change_id")

# Sentinel string for null or missing JSON values in staging.
JSON_NULL_TEXT = "None"

# The metric_type values aggregated in the hourly fact table.
TEMPERATURE = "Temperature"
POWER = "Power_Usage"
MOTION = "Motion_Detected"


def staged_name(table: str) -> str:
    """Return the staging table name for a source table."""
    return f"stg_{table}"


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(column, StringType()) for column in columns])


# Schemas of all datasets that a source directory can contain, each stored as `<name>.parquet`.
INPUT_SCHEMAS = {
    **{
        staged_name(table): build_string_schema(columns)
        for table, columns in TABLE_COLUMNS.items()
    },
    "landing_files": StructType(
        [
            StructField("file_id", LongType()),
            *build_string_schema(["folder", "file_name", "content"]),
        ]
    ),
    "export_lines": StructType(
        [
            StructField("line_id", LongType()),
            *build_string_schema(["folder", "file_name", "line"]),
        ]
    ),
    "telemetry_feed": StructType(
        [
            StructField("message_id", LongType()),
            StructField("received_at", TimestampType()),
            *build_string_schema(["payload"]),
        ]
    ),
    "device_changes": StructType(
        [
            StructField("change_id", LongType()),
            StructField("changed_at", TimestampType()),
            *build_string_schema(["change_type", *TABLE_COLUMNS["devices"]]),
        ]
    ),
}
