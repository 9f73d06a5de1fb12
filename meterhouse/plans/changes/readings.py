"""Merge the live feed into the core readings and propagate the changes to the fact table.

Each step is idempotent: the hours affected by a merge are logged first, each stored reading
records its source message, the ledger is written last, and the fact table's label tracks
how much of the log has been processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import HOUR, hour_start
from meterhouse.model.feed import decode_feed
from meterhouse.model.fleet import Fleet, open_fleet
from meterhouse.model.progress import TOUCHED_HOURS_TABLE, Progress
from meterhouse.model.star import hourly_facts, overwrite_facts
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import spread, union_all
from meterhouse.operators.sieve import semi_join_keys, anti_join_keys
from meterhouse.operators.upserts import (
    get_latest_unapplied_changes,
    with_missing_columns,
)
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import TABLE_COLUMNS, READINGS
from meterhouse.sources.inputs import read_input
from meterhouse.sources.periods import build_partition_filter
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.sizing import bounded_tasks
from meterhouse.sources.tables import Table
from meterhouse.sources.warehouse import Warehouse

# The ledger of applied messages. Rebuilding the readings invalidates entries from earlier loads.
APPLIED_MESSAGES = "live.applied_messages"
INVALID_MESSAGES = "quality.unusable_messages"

_ARRIVAL_ORDER = ("received_at", "message_id")
_DEVICE_HOUR_KEY = ("device_id", "event_hour")


def merge_feed(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert readings from all unapplied messages, keeping the latest arrival per `reading_id`."""
    readings = warehouse.core(READINGS)
    ledger = warehouse.table(APPLIED_MESSAGES)
    load_version = readings.load().version
    if ledger.exists():
        feed = feed.join(
            ledger.read().where(F.col("load") == load_version),
            "message_id",
            "left_anti",
        )
    rejection_reason = F.when(~F.col("is_readable"), "unreadable").when(
        F.col("reading_id").isNull(), "no_reading_id"
    )
    with bounded_tasks(warehouse.spark):
        messages = materialize(
            decode_feed(feed).withColumns(
                {
                    "reason": rejection_reason,
                    "payload": F.when(rejection_reason.isNotNull(), F.col("payload")),
                }
            )
        )
    if message_count := messages.count():
        with bounded_tasks(warehouse.spark, message_count):
            _apply_messages(messages, warehouse)
        ledger.append(
            messages.select(
                "message_id", F.lit(load_version).cast("long").alias("load")
            )
        )


def refresh_facts_incrementally(
    warehouse: Warehouse, devices: DataFrame, rooms: DataFrame
) -> None:
    """Sync the fact table with the core readings, recomputing only the device hours that changed.

    Falls back to a full rebuild if the table doesn't exist or the readings were replaced since the last refresh.
    """
    readings = warehouse.core(READINGS)
    facts = warehouse.facts()
    change_log = warehouse.table(TOUCHED_HOURS_TABLE)
    readings_progress = Progress.of_readings(warehouse)
    facts_progress = Progress.of_facts(warehouse)
    if not readings_progress.descends_from(facts_progress):
        current_readings = readings.read()
        overwrite_facts(
            facts,
            hourly_facts(current_readings, devices, rooms),
            readings_progress.label,
            current_readings.count(),
        )
    elif pending_writes := [
        write
        for write in change_log.writes()
        if write.kind == "append" and write.version > facts_progress.merge
    ]:
        affected_hours = (
            change_log.read_writes(pending_writes)
            if pending_writes[0] in change_log.live_writes()
            else change_log.read()
        )
        partition_filter = build_partition_filter(
            affected_hours, "event_hour", seconds=HOUR
        )
        current_readings = readings.read(partition_filter).withColumn(
            "event_hour", hour_start("timestamp")
        )
        updated_facts = hourly_facts(
            semi_join_keys(current_readings, affected_hours.select(*_DEVICE_HOUR_KEY)),
            devices,
            rooms,
        )
        facts.upsert(
            updated_facts,
            readings_progress.label,
            instead_of=facts.read(partition_filter, keys=affected_hours),
        )


@releasing_scratch
def merge_feed_readings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected feed readings into the core table, and return all rows with their origin."""
    fleet = open_fleet(spark, source, warehouse)
    readings = _get_or_create_core_readings(fleet)
    merge_feed(spread(read_input(spark, source, "telemetry_feed")), fleet.warehouse)
    origin = F.coalesce("origin", F.lit("staged"))
    return _with_lineage(readings.read()).select(
        *TABLE_COLUMNS[READINGS], origin.alias("origin")
    )


@releasing_scratch
def refresh_fact_incremental(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the feed, then incrementally refresh and return the hourly fact table."""
    fleet = open_fleet(spark, source, warehouse)
    devices = fleet.core("devices", "device_id", "room_id")
    rooms = fleet.core("rooms", "room_id")
    _get_or_create_core_readings(fleet)
    if not fleet.warehouse.facts().exists():
        refresh_facts_incrementally(fleet.warehouse, devices, rooms)
    merge_feed(spread(read_input(spark, source, "telemetry_feed")), fleet.warehouse)
    refresh_facts_incrementally(fleet.warehouse, devices, rooms)
    return fleet.warehouse.facts().read()


def _apply_messages(messages: DataFrame, warehouse: Warehouse) -> None:
    """Log the affected hours, upsert the latest readings and quarantine invalid messages.

    A message whose `reading_id` is new and unique within the batch needs no conflict resolution, so it stays
    in arrival order (roughly event-time order). Full rows are shuffled only for conflicting messages.
    """
    readings = warehouse.core(READINGS)
    valid_messages = messages.where("reason IS NULL").select(
        *TABLE_COLUMNS[READINGS], *_ARRIVAL_ORDER
    )
    existing = _with_lineage(readings.read(keys=valid_messages.select("reading_id")))
    existing = materialize(
        existing.select(
            "reading_id", "device_id", "timestamp", "origin", *_ARRIVAL_ORDER
        )
    )
    id_counts = (
        valid_messages.select("reading_id")
        .union(existing.select("reading_id"))
        .groupBy("reading_id")
        .count()
    )
    conflicting_ids = materialize(id_counts.where("count > 1").drop("count"))
    conflicting = materialize(semi_join_keys(valid_messages, conflicting_ids))
    resolved = materialize(
        get_latest_unapplied_changes(
            conflicting, existing, "reading_id", _ARRIVAL_ORDER, recalled=["origin"]
        )
    )
    non_conflicting = anti_join_keys(valid_messages, conflicting_ids).withColumn(
        "origin", F.lit("inserted")
    )

    replaced = skew_join(
        existing, resolved.select("reading_id"), "reading_id", "left_semi"
    )
    device_hour_columns = ["device_id", hour_start("timestamp").alias("event_hour")]
    affected_hours = union_all(
        df.select(*device_hour_columns) for df in (non_conflicting, resolved, replaced)
    )
    warehouse.table(TOUCHED_HOURS_TABLE).append(affected_hours.distinct())

    origin = F.when(F.col("replaced").isNull(), "inserted").otherwise(
        F.coalesce("replaced.origin", F.lit("updated"))
    )
    upserts = readings.gather(
        resolved.withColumn("origin", origin).drop("replaced")
    ).unionByName(non_conflicting)
    invalid_messages = messages.where("reason IS NOT NULL").select(
        *_ARRIVAL_ORDER, "payload", "reason"
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(readings.upsert, upserts, in_time_order=True),
            partial(
                warehouse.table(INVALID_MESSAGES, key=["message_id"]).upsert,
                invalid_messages,
            ),
        ],
    )


def _get_or_create_core_readings(fleet: Fleet) -> Table:
    """Return the core readings table, initializing it from the fleet's readings on the first run."""
    readings = fleet.warehouse.core(READINGS)
    if not readings.exists():
        readings.replace(
            fleet.core(READINGS), fleet.readings_origin(), in_time_order=True
        )
    return readings


def _with_lineage(readings: DataFrame) -> DataFrame:
    return with_missing_columns(
        readings, received_at="timestamp", message_id="long", origin="string"
    )
