"""The star schema: two dimensions and the hourly fact table, derived from the core tables.

Join keys must match exactly and nulls never match. Inputs are not deduplicated, so duplicate keys fan out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions import exact
from meterhouse.functions.clock import (
    day_of_week,
    hour_of_day,
    hour_start,
    format_utc_hour,
)
from meterhouse.functions.reuse import built_once
from meterhouse.model.readings import metric_value
from meterhouse.operators.joins import skew_join
from meterhouse.schemas import MOTION, POWER, TEMPERATURE
from meterhouse.sources.scratch import materialize
from meterhouse.sources.sizing import bounded_tasks
from meterhouse.sources.tables import Table

_SUMMED_METRICS = {"temperature": TEMPERATURE, "power": POWER}

# Aggregate functions that merge `device_hour_totals` across disjoint sets of readings.
MERGE_AGGREGATES = {
    "reading_count": F.sum,
    "temperature_count": F.sum,
    **{
        f"{measure}_{part}": F.sum
        for measure in _SUMMED_METRICS
        for part in exact.PARTS
    },
    "motion_peak": F.max,
}


def build_location_dimension(rooms: DataFrame, properties: DataFrame) -> DataFrame:
    """Join rooms to their properties, dropping rooms with no matching property."""
    return rooms.join(properties, "property_id").select(
        "room_id",
        "property_id",
        "property_name",
        "property_type",
        "city",
        "postal_code",
        "room_name",
        "floor_number",
        "square_footage",
    )


def select_firmware_attributes(firmware: DataFrame) -> DataFrame:
    """Select the firmware release attributes used in the device dimension."""
    return firmware.select(
        "firmware_id",
        F.col("version_string").alias("firmware_version"),
        F.col("is_critical_patch").alias("running_critical_patch"),
    )


def build_device_dimension(devices: DataFrame, firmware: DataFrame) -> DataFrame:
    """Left join devices to their firmware attributes, which are null if no release matches."""
    return devices.join(
        select_firmware_attributes(firmware), "firmware_id", "left"
    ).select(
        "device_id",
        "device_model",
        "mac_address",
        "serial_number",
        "firmware_version",
        "running_critical_patch",
    )


def count_device_room_matches(devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return one row per `device_id` and matching `room_id`, with the number of joined row pairs as `matches`.

    Duplicates are counted on each side and the counts multiplied, which avoids join fan-out.
    """
    device_counts = (
        devices.dropna(subset="device_id")
        .groupBy("device_id", "room_id")
        .agg(F.count("*").alias("listings"))
    )
    room_counts = rooms.groupBy("room_id").agg(F.count("*").alias("copies"))
    matches = F.col("listings") * F.col("copies")
    return skew_join(device_counts, room_counts, "room_id").select(
        "device_id", "room_id", matches.alias("matches")
    )


def join_readings_to_rooms(
    readings: DataFrame, devices: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Add the device's `room_id` to each reading, dropping readings with no matching device or room."""
    # The planner overestimates join sizes. Materializing gives it the actual size, so it may avoid shuffling the readings.
    device_rooms = materialize(
        devices.select("device_id", "room_id").join(rooms.select("room_id"), "room_id")
    )
    return skew_join(readings, device_rooms, "device_id").select(
        "reading_id",
        "device_id",
        "room_id",
        "timestamp",
        "metric_type",
        "metric_value",
        "unit_of_measure",
    )


def device_hour_totals(
    readings: DataFrame, *extra_keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute unrounded partial aggregates per `device_id` and `event_hour`, as input to `finalize_facts`.

    Readings are pre-aggregated before any join, so a high-volume device is reduced to
    one row per hour before the shuffle.
    """
    parts, group_keys, aggregates = _aggregation_expressions()
    extra_columns = [
        aggregate.alias(name) for name, aggregate in extra_aggregates.items()
    ]
    return (
        readings.withColumns(parts)
        .groupBy(*group_keys, *extra_keys)
        .agg(*aggregates, *extra_columns)
    )


def fact_key_text(device_id: Column | str, timestamp: Column | str) -> Column:
    """What names a device's hour, like `D1_2024-01-07 10:00:00+00`; null if either is null."""
    return F.concat(device_id, F.lit("_"), format_utc_hour(timestamp))


def fact_key(device_id: Column | str, timestamp: Column | str) -> Column:
    """Build the deterministic surrogate key of a device hour: the MD5 of its `fact_key_text`."""
    return F.md5(fact_key_text(device_id, timestamp))


def finalize_facts(totals: DataFrame, device_rooms: DataFrame) -> DataFrame:
    """Build fact rows from `device_hour_totals`, weighting each reading by its device-room `matches` count."""
    return skew_join(totals, device_rooms, "device_id").select(*_fact_columns())


def hourly_facts(
    readings: DataFrame, devices: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Aggregate readings per device, matching room and UTC hour. Null timestamps are grouped under a null hour.

    Despite its name, `motion_triggered_count` is the hour's maximum motion value.
    """
    # Materializing gives the planner the actual size of the device-room mapping, so it may avoid shuffling the totals.
    return finalize_facts(
        device_hour_totals(readings),
        materialize(count_device_room_matches(devices, rooms)),
    )


def overwrite_facts(
    table: Table, facts: DataFrame, label: str, reading_count: int = 0
) -> DataFrame:
    """Overwrite the table with the given `hourly_facts` and return the stored rows.

    The input `reading_count` determines the number of aggregation tasks, which bounds the data per task.
    Fact keys are larger than all other columns and don't compress, so they are derived after the last shuffle.
    """
    df = table.gather(facts.drop(*_derived_columns())).withColumns(_derived_columns())
    with bounded_tasks(facts.sparkSession, reading_count):
        return table.replace(df.select(*facts.columns), label, in_time_order=True)


@built_once
def _derived_columns() -> dict[str, Column]:
    return {
        "fact_key": fact_key("device_id", "event_hour"),
        "hour_of_day": hour_of_day("event_hour"),
        "day_of_week": day_of_week("event_hour"),
    }


@built_once
def _aggregation_expressions() -> tuple[dict[str, Column], list[Column], list[Column]]:
    parts = exact.parts(F.col("metric_value"))
    aggregates = [
        F.count("reading_id").alias("reading_count"),
        F.count(metric_value(TEMPERATURE)).alias("temperature_count"),
        *(
            F.sum(metric_value(metric, part)).alias(f"{name}_{part}")
            for name, metric in _SUMMED_METRICS.items()
            for part in parts
        ),
        F.max(metric_value(MOTION)).alias("motion_peak"),
    ]
    return (
        parts,
        [F.col("device_id"), hour_start("timestamp").alias("event_hour")],
        aggregates,
    )


@built_once
def _fact_columns() -> list[Column | str]:
    matches = F.col("matches")
    sums = {
        measure: {part: F.col(f"{measure}_{part}") for part in exact.PARTS}
        for measure in _SUMMED_METRICS
    }
    avg_temperature = exact.rounded_mean(
        sums["temperature"], F.col("temperature_count"), 2
    )
    total_power = exact.rounded_sum(sums["power"], 4, times=matches)
    key, *calendar_columns = (
        column.alias(name) for name, column in _derived_columns().items()
    )
    return [
        key,
        "device_id",
        "room_id",
        "event_hour",
        *calendar_columns,
        (F.col("reading_count") * matches).alias("total_readings_sent"),
        avg_temperature.alias("avg_temperature_c"),
        total_power.alias("total_power_kwh"),
        F.col("motion_peak").alias("motion_triggered_count"),
    ]
