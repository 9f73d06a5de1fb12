"""Device change data capture (CDC): current state, SCD Type 2 history and point-in-time room metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import hour_start, period_number
from meterhouse.model.cleaning import clean
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import (
    climate_measures,
    climate_partial_aggregates,
    climate_merge_aggregates,
    filter_timestamped_readings,
)
from meterhouse.operators.asof import asof_join, build_event_minute_bitmaps, with_moment
from meterhouse.operators.reshape import get_latest_rows, union_all
from meterhouse.operators.running import (
    SLICE_SECONDS,
    over_following,
    over_preceding,
    over_preceding_and_current,
    with_running_aggregates,
)
from meterhouse.operators.upserts import (
    get_latest_unapplied_changes,
    with_missing_columns,
)
from meterhouse.schemas import TABLE_COLUMNS, READINGS
from meterhouse.sources.inputs import read_input
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.tables import DELETED_COLUMN, Table

# A change to any of these columns starts a new version in the history.
TRACKED_COLUMNS = ("room_id", "firmware_id", "hardware_status")

# Sentinel earlier than any parseable timestamp, in epoch seconds.
_MIN_TIME = -(2**40)


def merge_changes(changes: DataFrame, devices: Table) -> None:
    """Upsert each device's latest change into the stored table.

    A delete leaves a timestamped tombstone, so that an older, late-arriving change
    can't restore the device.
    """
    existing = with_missing_columns(
        devices.read(with_deleted=True), changed_at="timestamp", change_id="long"
    )
    latest_changes = get_latest_unapplied_changes(
        changes, existing, "device_id", ["changed_at", "change_id"]
    )
    upserts = latest_changes.select(
        *TABLE_COLUMNS["devices"],
        "changed_at",
        "change_id",
        _is_delete().alias(DELETED_COLUMN)
    )
    devices.upsert(clean(upserts, "devices"))


def build_device_versions(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version per interval in which a device's `TRACKED_COLUMNS` are unchanged.

    `devices` is the initial snapshot, with one row per device; its versions have a null `valid_from`.
    """
    changed_at = F.col("changed_at")
    state = F.col("state")
    change_events = _deduplicate_changes(changes).select(
        "device_id",
        changed_at,
        F.when(~_is_delete(), F.struct(*TRACKED_COLUMNS)).alias("state"),
    )
    events = union_all(
        [
            change_events,
            devices.select("device_id", F.struct(*TRACKED_COLUMNS).alias("state")),
        ]
    )
    window_args = (
        ["device_id"],
        ["changed_at"],
        F.coalesce(period_number(changed_at, SLICE_SECONDS), F.lit(_MIN_TIME)),
    )

    with_previous = with_running_aggregates(
        events,
        *window_args,
        previous=over_preceding(F.max, F.struct(changed_at, state))
    )
    transitions = materialize(
        with_previous.where(~state.eqNullSafe(F.col("previous.state"))).drop("previous")
    )
    versions = with_running_aggregates(
        transitions,
        *window_args,
        version_no=over_preceding_and_current(F.sum, state.isNotNull().cast("int")),
        valid_to=over_following(F.min, changed_at)
    )
    return versions.where(state.isNotNull()).select(
        "device_id",
        F.col("version_no").cast("int"),
        "state.*",
        changed_at.alias("valid_from"),
        "valid_to",
    )


def aggregate_room_hours_asof(
    readings: DataFrame, devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate hourly measures per room, using each device's room as of the reading's timestamp."""
    room_id = F.when(~_is_delete(), F.col("room_id")).alias("room_id")
    room_changes = _deduplicate_changes(changes).select(
        "device_id",
        F.col("changed_at").alias("moment"),
        F.struct(room_id).alias("place"),
    )
    initial_rooms = devices.select(
        "device_id",
        F.timestamp_seconds(F.lit(_MIN_TIME)).alias("moment"),
        F.struct("room_id").alias("place"),
    )
    change_bitmaps = build_event_minute_bitmaps(changes, "changed_at", ["device_id"])
    grouped_readings = with_moment(
        filter_timestamped_readings(readings), "timestamp", change_bitmaps
    ).groupBy("device_id", "moment")
    with_rooms = asof_join(
        materialize(grouped_readings.agg(*climate_partial_aggregates())),
        room_changes.union(initial_rooms),
        ["device_id"],
        "moment",
    )
    return (
        with_rooms.where(F.col("place.room_id").isNotNull())
        .groupBy("place.room_id", hour_start("moment").alias("event_hour"))
        .agg(*climate_merge_aggregates())
        .select("room_id", "event_hour", *climate_measures())
    )


def apply_device_changes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the core device table, handling late and duplicate changes."""
    fleet = open_fleet(spark, source, warehouse)
    devices = fleet.warehouse.core("devices")
    if not devices.exists():
        devices.replace(fleet.core("devices"))
    merge_changes(read_input(spark, source, "device_changes"), devices)
    return devices.read().select(*TABLE_COLUMNS["devices"], "changed_at")


@releasing_scratch
def device_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 dimension that tracks each device's room, firmware and status."""
    fleet = open_fleet(spark, source, warehouse)
    devices = fleet.unique_as_staged("devices", *TRACKED_COLUMNS)
    versions = build_device_versions(
        devices, read_input(spark, source, "device_changes")
    )
    return fleet.warehouse.table("analytics.dim_device_history").replace(versions)


def room_hours_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return hourly room measures based on point-in-time device locations."""
    fleet = open_fleet(spark, source)
    changes = read_input(spark, source, "device_changes")
    return aggregate_room_hours_asof(
        fleet.core(READINGS), fleet.unique_as_staged("devices", "room_id"), changes
    )


def _is_delete() -> Column:
    return F.col("change_type") == "delete"


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the change with the highest `change_id` for each device and timestamp."""
    change_events = changes.select(
        "device_id", "changed_at", "change_id", "change_type", *TRACKED_COLUMNS
    )
    return get_latest_rows(change_events, ["device_id", "changed_at"], ["change_id"])
