"""Sessionize streaming motion readings into room occupancy sessions.

Motion events are pre-aggregated into bursts, one per device and time slot. Slots are as long as the
session gap, so a burst never spans two sessions and sessions can be built from bursts alone. Each
device's contribution to a session is stored as one long burst, so batches never reread earlier events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    add_seconds,
)
from meterhouse.model.cleaning import clean
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_metric_readings
from meterhouse.operators.joins import skew_join
from meterhouse.operators.runs import with_period_start
from meterhouse.schemas import MOTION, READINGS
from meterhouse.sources.periods import build_partition_filter
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.tables import Table
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import start_stream
from meterhouse.streaming.tables import StreamTable

SESSIONS = "live.occupancy_sessions"
# Maximum gap (inclusive) between consecutive motion events in the same session.
SESSION_GAP_SECONDS = 15 * MINUTE


def aggregate_motion_bursts(motion_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the `first` and `last` timestamps and `triggers` count per device and slot, with the device's room."""
    return (
        motion_events.groupBy(
            "device_id", period_number("timestamp", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count("*").alias("triggers"),
        )
        .join(devices.dropna(subset="room_id"), "device_id")
        .drop("slot")
    )


def sessionize_bursts(bursts: DataFrame) -> DataFrame:
    """Return the `triggers` count per device and room session, with the session's `first` and `last` timestamps.

    Pre-aggregation limits the sort to one row per room and slot, regardless of the number of devices.
    """
    slotted_bursts = bursts.withColumn(
        "slot", period_number("first", SESSION_GAP_SECONDS)
    )
    room_slots = slotted_bursts.groupBy("room_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    sessionized = with_period_start(
        room_slots,
        ["room_id"],
        "first",
        "last",
        SESSION_GAP_SECONDS,
        slice_seconds=None,
    )
    session_end = F.max("last").over(Window.partitionBy("room_id", "period_start"))
    sessions = sessionized.select(
        "room_id",
        "slot",
        F.col("period_start").alias("first"),
        session_end.alias("last"),
    )
    session_bursts = skew_join(
        slotted_bursts.drop("first", "last"), sessions, ["room_id", "slot"]
    )
    return session_bursts.groupBy("room_id", "device_id", "first", "last").agg(
        F.sum("triggers").alias("triggers")
    )


def aggregate_sessions(device_sessions: DataFrame) -> DataFrame:
    """Aggregate the output of `sessionize_bursts` to one row per session."""
    sessions = device_sessions.groupBy(
        "room_id",
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
    )
    return sessions.agg(
        F.sum("triggers").alias("trigger_count"), F.count("*").alias("device_count")
    )


def start_occupancy_sessions(
    staged_readings: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `SESSIONS`; `devices` maps each device to one room. A late motion event can merge two sessions."""
    device_rooms = materialize(devices.select("device_id", "room_id"))
    state_table = StreamTable(
        warehouse,
        "live.session_shares",
        ["room_id", "device_id", "filed_at"],
        "filed_at",
    )
    sessions_table = StreamTable(
        warehouse, SESSIONS, ["room_id", "session_end"], "session_end"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_bursts = materialize(aggregate_motion_bursts(batch_df, device_rooms))
        old_state = (
            materialize(_find_affected_sessions(new_bursts, state_table))
            if state_table.exists()
            else new_bursts.limit(0)
        )
        new_state = materialize(sessionize_bursts(new_bursts.unionByName(old_state)))
        # The state table is committed last, so a replay sees either a completed batch or the previous state.
        sessions_table.upsert(
            aggregate_sessions(new_state),
            label,
            instead_of=aggregate_sessions(old_state),
        )
        state_table.upsert(
            _explode_session_days(new_state),
            label,
            instead_of=_explode_session_days(old_state),
        )

    motion_events = (
        filter_metric_readings(clean(staged_readings, READINGS), MOTION)
        .where("metric_value > 0")
        .select("device_id", "timestamp")
    )
    return start_stream(
        motion_events, warehouse, "occupancy_sessions", process_batch, trigger_interval
    )


@releasing_scratch
def stream_occupancy_sessions(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Sessionize the stream of motion readings and return the room occupancy sessions."""
    fleet = open_fleet(spark, source, warehouse)
    devices = fleet.unique("devices", "room_id")
    start_occupancy_sessions(
        fleet.arriving(READINGS), devices, fleet.warehouse
    ).awaitTermination()
    return fleet.warehouse.read(SESSIONS)


def _explode_session_days(device_sessions: DataFrame) -> DataFrame:
    """Explode each device session into one row per day it spans.

    `filed_at` is the session's last instant on that day, so a lookup for an event only scans the rest of its day.
    """
    day = F.explode(F.sequence(period_number("first", DAY), period_number("last", DAY)))
    day_end = F.timestamp_micros((F.col("day") + 1) * DAY * MICROS_PER_SECOND - 1)
    return (
        device_sessions.withColumn("day", day)
        .withColumn("filed_at", F.least("last", day_end))
        .drop("day")
    )


def _find_affected_sessions(new_bursts: DataFrame, state_table: Table) -> DataFrame:
    """Return all per-device rows of the existing sessions that the new bursts may affect."""
    range_start = add_seconds("first", -SESSION_GAP_SECONDS)
    range_end = add_seconds("last", SESSION_GAP_SECONDS)
    burst_days = new_bursts.withColumn(
        "day",
        F.explode(
            F.sequence(period_number(range_start, DAY), period_number(range_end, DAY))
        ),
    )
    search_ranges = burst_days.groupBy("room_id", "day").agg(
        F.min(range_start).alias("since"), F.max(range_end).alias("until")
    )

    slots_per_day = DAY // SESSION_GAP_SECONDS
    slots = F.sequence(
        period_number(F.min("since"), SESSION_GAP_SECONDS),
        (F.col("day") + 1) * slots_per_day - 1,
    )
    slots_to_scan = (
        search_ranges.groupBy("day")
        .agg(slots.alias("slots"))
        .select(F.explode("slots").alias("slot"))
    )
    slot_start = F.timestamp_seconds(F.col("slot") * SESSION_GAP_SECONDS)
    partition_filter = build_partition_filter(
        slots_to_scan, slot_start, seconds=SESSION_GAP_SECONDS
    )
    candidates = state_table.read(
        partition_filter, keys=new_bursts.select("room_id")
    ).withColumn("day", period_number("filed_at", DAY))
    overlapping = skew_join(candidates, search_ranges, ["room_id", "day"]).where(
        "last >= since AND first <= until"
    )
    return overlapping.select(*new_bursts.columns).distinct()
