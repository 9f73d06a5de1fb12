"""Shared filters and aggregates for typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import hour_start
from meterhouse.operators.reshape import filter_not_null
from meterhouse.schemas import POWER, TEMPERATURE

# Output columns of `climate_partial_aggregates`. All are additive across disjoint sets of readings.
CLIMATE_TOTALS = ("reading_count", "temperature_count", "temperature_sum", "total_kwh")


def metric_value(metric: str, column: str = "metric_value") -> Column:
    """Return a reading's value if its `metric_type` exactly matches `metric`, otherwise null."""
    return F.when(F.col("metric_type") == metric, F.col(column))


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null device ID and timestamp."""
    return filter_not_null(readings.where(F.col("device_id").isNotNull()), "timestamp")


def filter_metric_readings(readings: DataFrame, *metrics: str) -> DataFrame:
    """Keep readings of the given metrics with a non-null device ID, timestamp and value."""
    return filter_not_null(
        filter_timestamped_readings(
            readings.where(F.col("metric_type").isin(*metrics))
        ),
        "metric_value",
    )


def hourly_energy(readings: DataFrame) -> DataFrame:
    """Compute `hour_kwh` per `device_id` and `event_hour`. Hours without an energy reading are omitted."""
    by_hour = filter_metric_readings(readings, POWER).groupBy(
        "device_id", hour_start("timestamp").alias("event_hour")
    )
    return by_hour.agg(F.sum("metric_value").alias("hour_kwh"))


def climate_partial_aggregates() -> list[Column]:
    """Return additive partial aggregates of readings, to be finalized by `climate_measures`."""
    return [
        F.count("*").alias("reading_count"),
        F.count(metric_value(TEMPERATURE)).alias("temperature_count"),
        F.sum(metric_value(TEMPERATURE)).alias("temperature_sum"),
        F.sum(metric_value(POWER)).alias("total_kwh"),
    ]


def climate_merge_aggregates() -> list[Column]:
    """Return aggregates that merge rows of `climate_partial_aggregates`."""
    return [F.sum(column).alias(column) for column in CLIMATE_TOTALS]


def climate_measures() -> list[Column]:
    """Derive `reading_count`, `mean_temperature_c` and `total_kwh` from a row of `climate_partial_aggregates`."""
    mean = F.try_divide("temperature_sum", "temperature_count")
    return [
        F.col("reading_count"),
        mean.alias("mean_temperature_c"),
        F.col("total_kwh"),
    ]
