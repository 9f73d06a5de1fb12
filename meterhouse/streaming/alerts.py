"""Streaming jobs for the alert log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    period_number,
    add_seconds,
)
from meterhouse.model.alerts import (
    ALERT_IDENTITY,
    deduplicate_alerts,
    is_critical,
    is_unresolved,
)
from meterhouse.model.cleaning import clean
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_metric_readings
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import filter_not_null, merge_totals, union_all
from meterhouse.operators.trailing import (
    explode_trailing_blocks,
    aggregate_trailing_window,
)
from meterhouse.schemas import ALERTS, POWER, READINGS
from meterhouse.sources.periods import build_partition_filter
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import Table
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import merge_batch_totals, start_stream
from meterhouse.streaming.tables import StreamTable

ALERT_SUMMARY = "live.alert_summary"
ALERT_CONTEXTS = "live.alert_contexts"

# Length of the lookback window for an alert's context.
CONTEXT_SECONDS = 30 * MINUTE

_CONTEXT_KEY = ("alert_id", "device_id", "raised_at")


def start_alert_summary(
    staged_alerts: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain total and open alert counts by severity in `ALERT_SUMMARY`, even if rows arrive out of order.

    Each batch recomputes only the hours in which its alerts were raised; the summary rolls up the hourly counts.
    """
    alerts_table = StreamTable(
        warehouse, "live.alerts", [*ALERT_IDENTITY, "raised_at"], "raised_at"
    )
    hourly_table = StreamTable(
        warehouse, "live.alert_hours", ["security_level", "raised_hour"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updated_alerts = merge_batch_totals(
            alerts_table,
            materialize(deduplicate_alerts(batch_df)),
            {"resolved_at": F.max},
            label,
        )
        hourly_counts = (
            alerts_table.read(
                build_partition_filter(updated_alerts, "raised_at", seconds=HOUR)
            )
            .groupBy("security_level", hour_start("raised_at").alias("raised_hour"))
            .agg(
                F.count("*").alias("alert_count"),
                F.count_if(is_unresolved()).alias("open_count"),
                F.min(F.when(is_unresolved(), F.col("raised_at"))).alias(
                    "oldest_open_at"
                ),
            )
        )
        hourly_table.upsert(hourly_counts, label)
        merge_aggregates = {
            "alert_count": F.sum,
            "open_count": F.sum,
            "oldest_open_at": F.min,
        }
        summary = merge_totals(
            hourly_table.read(), ["security_level"], merge_aggregates
        )
        warehouse.table(ALERT_SUMMARY).replace(summary)

    return start_stream(
        staged_alerts, warehouse, "alert_summary", process_batch, trigger_interval
    )


def alert_contexts(alerts: DataFrame, energy_readings: DataFrame) -> DataFrame:
    """Enrich each alert with the count, sum and maximum of its device's energy readings in the lookback window."""
    events = energy_readings.withColumnRenamed("timestamp", "raised_at")
    totals = aggregate_trailing_window(
        alerts, events, ["device_id"], "raised_at", "metric_value", CONTEXT_SECONDS
    )
    energy_stats = totals.withColumnsRenamed(
        {"count": "reading_count", "total": "total_kwh", "highest": "max_kwh"}
    )
    return skew_join(alerts, energy_stats, ["device_id", "raised_at"], nulls_match=True)


def start_alert_contexts(
    staged_alerts: DataFrame,
    staged_readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each critical alert's context in `ALERT_CONTEXTS`, even if one stream lags the other.

    Each batch computes contexts for its new alerts and recomputes those of existing alerts affected by its readings.
    """
    events_table = StreamTable(warehouse, "live.context_events", day_of="timestamp")
    contexts_table = StreamTable(warehouse, ALERT_CONTEXTS, _CONTEXT_KEY, "raised_at")
    is_reading = F.col("metric_value").isNotNull()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_events = events_table.append(batch_df, label, in_time_order=True)
        alerts = (
            new_events.where(~is_reading)
            .select("alert_id", "device_id", "timestamp")
            .toDF(*_CONTEXT_KEY)
        )
        if contexts_table.exists():
            alerts = alerts.union(
                _find_affected_alerts(new_events.where(is_reading), contexts_table)
            )
        alerts = materialize(alerts.distinct())
        partition_filter = build_partition_filter(
            alerts,
            "raised_at",
            add_seconds("raised_at", -CONTEXT_SECONDS),
            seconds=CONTEXT_SECONDS,
        )
        energy_readings = events_table.read(partition_filter).where(is_reading)
        contexts_table.upsert(alert_contexts(alerts, energy_readings), label)

    critical_alerts = clean(
        staged_alerts.where(is_critical()).select("alert_id", "device_id", "timestamp"),
        ALERTS,
    )
    readings = filter_metric_readings(clean(staged_readings, READINGS), POWER).select(
        "device_id", "timestamp", "metric_value"
    )
    events = union_all([filter_not_null(critical_alerts, "timestamp"), readings])
    return start_stream(
        events, warehouse, "alert_contexts", process_batch, trigger_interval
    )


def stream_open_alerts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Update and return the total and unresolved alert counts by severity."""
    fleet = open_fleet(spark, source, warehouse)
    start_alert_summary(fleet.arriving(ALERTS), fleet.warehouse).awaitTermination()
    return fleet.warehouse.read(ALERT_SUMMARY)


def stream_alert_context(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join the alert and reading streams to get each critical alert's device energy use over the prior 30 minutes."""
    fleet = open_fleet(spark, source, warehouse)
    start_alert_contexts(
        fleet.arriving(ALERTS), fleet.arriving(READINGS), fleet.warehouse
    ).awaitTermination()
    return fleet.warehouse.read(ALERT_CONTEXTS)


def _find_affected_alerts(readings: DataFrame, contexts_table: Table) -> DataFrame:
    """Return the existing alerts whose lookback window may contain any of the given readings."""
    partition_filter = build_partition_filter(
        readings,
        "timestamp",
        add_seconds("timestamp", CONTEXT_SECONDS),
        seconds=CONTEXT_SECONDS,
    )
    reading_blocks = readings.select(
        "device_id", period_number("timestamp", CONTEXT_SECONDS).alias("block")
    ).distinct()
    alert_blocks = explode_trailing_blocks(
        contexts_table.read(partition_filter), "raised_at", CONTEXT_SECONDS
    )
    return skew_join(
        alert_blocks, reading_blocks, ["device_id", "block"], "left_semi"
    ).select(*_CONTEXT_KEY)
