"""Streaming jobs for the live JSON message feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import HOUR, hour_start, add_seconds
from meterhouse.model.feed import decode_feed
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import (
    climate_measures,
    climate_partial_aggregates,
    climate_merge_aggregates,
)
from meterhouse.operators.reshape import spread, union_all
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import TABLE_COLUMNS, READINGS
from meterhouse.sources.inputs import read_input_stream
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import Table
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import start_stream
from meterhouse.streaming.tables import StreamTable

ACCEPTED_READINGS = "live.feed_readings"
REJECTED_MESSAGES = "quality.rejected_messages"

CLOSED_HOURS = "live.closed_hours"
LATE_READINGS = "quality.late_readings"
# Allowed lateness: how long an hourly window still accepts readings after it ends.
GRACE_PERIOD_SECONDS = 2 * HOUR

_OPEN_HOURS = "live.open_hours"
_FEED_WATERMARK = "live.feed_clock"
_MESSAGE_COLUMNS = ("message_id", "received_at")


def start_feed_ingest(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append timestamped readings to `ACCEPTED_READINGS`; quarantine the rest with payloads in `REJECTED_MESSAGES`."""
    rejection_reason = F.when(~F.col("is_readable"), "bad_payload").when(
        F.col("timestamp").isNull(), "bad_time"
    )
    columns = [
        *_MESSAGE_COLUMNS,
        rejection_reason.otherwise("accepted").alias("status"),
        *TABLE_COLUMNS[READINGS],
        F.when(rejection_reason.isNotNull(), F.col("payload")).alias("payload"),
    ]
    readings_table = StreamTable(warehouse, ACCEPTED_READINGS, day_of="received_at")
    quarantine_table = StreamTable(warehouse, REJECTED_MESSAGES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        messages = materialize(decode_feed(spread(batch_df)).select(*columns))
        accepted = messages.where("status = 'accepted'").drop("payload")
        rejected = messages.where("status != 'accepted'")
        run_concurrently(
            warehouse.spark,
            [
                partial(readings_table.append, accepted, label, in_time_order=True),
                partial(quarantine_table.append, rejected, label),
            ],
        )

    return start_stream(feed, warehouse, "feed_ingest", process_batch, trigger_interval)


def start_closed_hours(
    feed: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    grace_seconds: int = GRACE_PERIOD_SECONDS,
) -> StreamingQuery:
    """Append each device's hourly aggregates to `CLOSED_HOURS` once the watermark passes the window's close time.

    The watermark tracks `received_at`: with event time, one device whose clock runs fast could close
    the windows of all devices. Only open windows are kept as state. Readings that are received or
    delivered after their window has closed go to `LATE_READINGS`.
    """
    open_hours_table, watermark_table, late_table = (
        StreamTable(warehouse, name)
        for name in (_OPEN_HOURS, _FEED_WATERMARK, LATE_READINGS)
    )
    closed_hours_table = StreamTable(warehouse, CLOSED_HOURS, day_of="event_hour")
    close_time = F.unix_micros(add_seconds("event_hour", HOUR + grace_seconds))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Open windows are committed last, so a replay sees either a completed batch or the previous state.
        if open_hours_table.latest_label() == label:
            return
        messages = materialize(
            decode_feed(spread(batch_df)).select(
                *_MESSAGE_COLUMNS, *TABLE_COLUMNS[READINGS]
            )
        )
        previous_watermark, watermark = _advance_watermark(
            watermark_table, messages, label
        )
        readings = messages.dropna(subset=["device_id", "timestamp"]).withColumn(
            "event_hour", hour_start("timestamp")
        )
        is_late = close_time <= F.greatest(
            F.unix_micros("received_at"), previous_watermark
        )
        totals = (
            readings.where(~is_late)
            .groupBy("device_id", "event_hour")
            .agg(*climate_partial_aggregates())
        )
        if open_hours_table.exists():
            partial_totals = totals.unionByName(open_hours_table.read())
            totals = partial_totals.groupBy("device_id", "event_hour").agg(
                *climate_merge_aggregates()
            )
        closed_hours = totals.where(close_time <= watermark).select(
            "device_id", "event_hour", *climate_measures()
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    closed_hours_table.append, closed_hours, label, in_time_order=True
                ),
                partial(late_table.append, readings.where(is_late), label),
            ],
        )
        open_hours_table.replace(totals.where(close_time > watermark), label)

    return start_stream(
        feed, warehouse, "closed_hours", process_batch, trigger_interval
    )


def _advance_watermark(
    watermark_table: Table, batch_df: DataFrame, label: str
) -> tuple[Column, Column]:
    """Advance the arrival-time watermark and return its old and new values in microseconds. Idempotent on replay."""
    if watermark_table.latest_label() != label:
        previous_watermark = F.lit(
            watermark_table.read().first().now if watermark_table.exists() else None
        ).cast("long")
        watermark = F.greatest(F.max(F.unix_micros("received_at")), previous_watermark)
        watermark_table.replace(
            batch_df.agg(previous_watermark.alias("earlier"), watermark.alias("now")),
            label,
        )
    row = watermark_table.read().first()
    return F.lit(row.earlier).cast("long"), F.lit(row.now).cast("long")


def stream_ingest_feed(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Parse and validate the feed into readings and quarantine tables, and return their union."""
    target = open_fleet(spark, source, warehouse).warehouse
    start_feed_ingest(
        read_input_stream(spark, source, "telemetry_feed"), target
    ).awaitTermination()
    return union_all(
        [target.read(ACCEPTED_READINGS), target.read(REJECTED_MESSAGES).drop("payload")]
    )


def stream_closed_hours(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Emit each device's final hourly totals exactly once, two hours after the hour ends."""
    target = open_fleet(spark, source, warehouse).warehouse
    start_closed_hours(
        read_input_stream(spark, source, "telemetry_feed"), target
    ).awaitTermination()
    return target.read(CLOSED_HOURS)
