"""Streaming jobs for staged readings: hourly facts, deduplication, device state and city load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import HOUR, MINUTE, period_start
from meterhouse.model import star
from meterhouse.model.cleaning import clean
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import (
    filter_metric_readings,
    filter_timestamped_readings,
)
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import filter_not_null
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import TABLE_COLUMNS, POWER, READINGS
from meterhouse.sources.periods import build_partition_filter
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.sizing import estimate_shuffle_partitions
from meterhouse.sources.warehouse import FACT_KEY, Warehouse
from meterhouse.streaming.runner import (
    merge_batch_totals,
    start_stream,
    parse_staged_readings,
    untimed,
)
from meterhouse.streaming.tables import StreamTable

LIVE_FACTS = "live.fact_telemetry_hourly"
UNIQUE_READINGS = "live.unique_readings"
DEVICE_STATE = "live.device_state"
CITY_LOAD = "live.city_load"

# Quarantine tables for readings without a valid timestamp, one each for the fact and deduplication jobs.
INVALID_TIMESTAMP_FACT_READINGS = "quality.untimed_fact_readings"
INVALID_TIMESTAMP_UNIQUE_READINGS = "quality.untimed_unique_readings"

LOAD_WINDOW_SECONDS = HOUR
LOAD_SLIDE_SECONDS = 15 * MINUTE


def start_hourly_facts(
    staged_readings: DataFrame,
    devices: DataFrame,
    rooms: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the hours affected by each batch into `LIVE_FACTS`, however late the readings arrive.

    Unrounded totals are stored separately so that rounding errors don't accumulate across batches.
    The device and room dimensions are assumed to be static for the lifetime of the table.
    """
    device_room_matches = materialize(star.count_device_room_matches(devices, rooms))
    totals_table = StreamTable(
        warehouse, "live.device_hour_totals", ["device_id", "event_hour"], "event_hour"
    )
    facts_table = StreamTable(warehouse, LIVE_FACTS, FACT_KEY, "event_hour")
    quarantine_table = StreamTable(warehouse, INVALID_TIMESTAMP_FACT_READINGS)

    def upsert_facts(batch_totals: DataFrame, label: str) -> None:
        valid_totals = batch_totals.dropna(subset=totals_table.key).drop(
            "untimed", "copies"
        )
        facts_table.upsert(
            star.finalize_facts(
                merge_batch_totals(
                    totals_table, valid_totals, star.MERGE_AGGREGATES, label
                ),
                device_room_matches,
            ),
            label,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_totals = materialize(
            star.device_hour_totals(
                parse_staged_readings(batch_df), "untimed", copies=F.count("untimed")
            )
        )
        writes = [
            partial(upsert_facts, batch_totals, label),
            partial(quarantine_table.append, untimed(batch_totals), label),
        ]
        run_concurrently(warehouse.spark, writes)

    return start_stream(
        staged_readings, warehouse, "hourly_facts", process_batch, trigger_interval
    )


def start_deduplication(
    staged_readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate parsed readings across batches and append them to `UNIQUE_READINGS`.

    A duplicate shares its original's timestamp, so checking that minute's rows catches it however late it arrives.
    """
    table = StreamTable(warehouse, UNIQUE_READINGS, day_of="timestamp")
    quarantine_table = StreamTable(warehouse, INVALID_TIMESTAMP_UNIQUE_READINGS)

    def append_new_readings(readings: DataFrame, label: str) -> None:
        new_readings = readings.dropna(subset="timestamp").select(
            *TABLE_COLUMNS[READINGS]
        )
        if table.exists():
            existing_readings = table.read(
                build_partition_filter(new_readings, "timestamp", seconds=MINUTE)
            )
            new_readings = skew_join(
                new_readings,
                existing_readings,
                TABLE_COLUMNS[READINGS],
                "left_anti",
                nulls_match=True,
            )
        # A single range shuffle both co-locates duplicates and clusters rows by day for the write.
        repartitioned = new_readings.repartitionByRange(
            estimate_shuffle_partitions(readings.count()),
            "timestamp",
            "device_id",
            "reading_id",
        )
        table.append(
            repartitioned.distinct().sortWithinPartitions("timestamp"),
            label,
            in_time_order=True,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        readings = materialize(parse_staged_readings(batch_df)).withColumn(
            "copies", F.lit(1)
        )
        writes = [
            partial(append_new_readings, readings, label),
            partial(quarantine_table.append, untimed(readings), label),
        ]
        run_concurrently(warehouse.spark, writes)

    return start_stream(
        staged_readings, warehouse, "deduplication", process_batch, trigger_interval
    )


def start_device_state(
    staged_readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest value, count, minimum and maximum per device and metric into `DEVICE_STATE`.

    This state grows with fleet size rather than over time, so it is kept in Spark's state store.
    """
    table = StreamTable(warehouse, DEVICE_STATE, ["device_id", "metric_type"])
    reading = F.struct(
        F.col("timestamp").alias("latest_at"),
        F.col("metric_value").alias("latest_value"),
    )
    device_states = (
        filter_not_null(
            filter_timestamped_readings(
                clean(staged_readings.dropna(subset="metric_type"), READINGS)
            ),
            "metric_value",
        )
        .groupBy(*table.key)
        .agg(
            F.max(reading).alias("latest"),
            F.count("*").alias("reading_count"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
        .select(*table.key, "latest.*", "reading_count", "min_value", "max_value")
    )
    # Omit the label: a replayed batch must be evaluated for Spark to commit its state. The upsert is idempotent.
    return start_stream(
        device_states,
        warehouse,
        "device_state",
        lambda batch_df, _label: table.upsert(batch_df),
        trigger_interval,
    )


def aggregate_sliding_window_load(
    readings: DataFrame, device_cities: DataFrame
) -> DataFrame:
    """Sum energy per city and sliding window, pre-aggregating by slide interval before expanding into windows."""
    aggregates = [
        F.sum("reading_count").alias("reading_count"),
        F.sum("total_kwh").alias("total_kwh"),
    ]
    window = F.window(
        "slide", f"{LOAD_WINDOW_SECONDS} seconds", f"{LOAD_SLIDE_SECONDS} seconds"
    )
    return (
        readings.groupBy(
            "device_id", period_start("timestamp", LOAD_SLIDE_SECONDS).alias("slide")
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("metric_value").alias("total_kwh"),
        )
        .join(device_cities, "device_id")
        .groupBy("city", "slide")
        .agg(*aggregates)
        .groupBy("city", window)
        .agg(*aggregates)
        .select("city", "window.start", "window.end", "reading_count", "total_kwh")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


def start_city_load(
    staged_readings: DataFrame,
    device_locations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add each batch's energy to the sliding windows in `CITY_LOAD`; `device_locations` maps devices to cities."""
    table = StreamTable(
        warehouse, CITY_LOAD, ["city", "window_start", "window_end"], "window_start"
    )
    device_cities = materialize(device_locations.select("device_id", "city"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        window_totals = materialize(
            aggregate_sliding_window_load(batch_df, device_cities)
        )
        merge_batch_totals(
            table, window_totals, {"reading_count": F.sum, "total_kwh": F.sum}, label
        )

    energy_readings = filter_metric_readings(
        clean(staged_readings, READINGS), POWER
    ).select("device_id", "timestamp", "metric_value")
    return start_stream(
        energy_readings, warehouse, "city_load", process_batch, trigger_interval
    )


@releasing_scratch
def stream_fact_hourly(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update the hourly fact table from streaming readings, including late arrivals."""
    fleet = open_fleet(spark, source, warehouse)
    devices = fleet.core("devices", "device_id", "room_id")
    rooms = fleet.core("rooms", "room_id")
    start_hourly_facts(
        fleet.arriving(READINGS), devices, rooms, fleet.warehouse
    ).awaitTermination()
    return fleet.warehouse.read(LIVE_FACTS)


def stream_dedupe_readings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate readings that devices sent more than once to avoid double-counting energy."""
    fleet = open_fleet(spark, source, warehouse)
    start_deduplication(fleet.arriving(READINGS), fleet.warehouse).awaitTermination()
    return fleet.warehouse.read(UNIQUE_READINGS)


def stream_device_state(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a live table with the latest value for each device and metric."""
    fleet = open_fleet(spark, source, warehouse)
    start_device_state(fleet.arriving(READINGS), fleet.warehouse).awaitTermination()
    return fleet.warehouse.read(DEVICE_STATE)


@releasing_scratch
def stream_sliding_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each city's grid load over one-hour windows that slide every 15 minutes."""
    fleet = open_fleet(spark, source, warehouse)
    start_city_load(
        fleet.arriving(READINGS), fleet.homes("city"), fleet.warehouse
    ).awaitTermination()
    return fleet.warehouse.read(CITY_LOAD)
