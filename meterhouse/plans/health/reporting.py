"""Device reporting health: gaps, coverage and stuck sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import DAY, HOUR, elapsed_time, period_number
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import (
    filter_metric_readings,
    filter_timestamped_readings,
)
from meterhouse.operators.joins import skew_join
from meterhouse.operators.runs import find_equal_value_runs
from meterhouse.operators.timeseries import explode_range
from meterhouse.schemas import ALERTS, READINGS, TEMPERATURE
from meterhouse.sources.scratch import materialize
from meterhouse.sources.sizing import bounded_tasks


def find_reporting_gaps(
    readings: DataFrame, threshold_seconds: int = 2 * HOUR
) -> DataFrame:
    """Return `gap_start` and `gap_end` wherever a device's consecutive readings are over `threshold_seconds` apart.

    Readings are grouped into time buckets of that width. A qualifying gap can't fit within one bucket,
    so only each bucket's first and last timestamps need to be sorted.
    """
    bucket_bounds = (
        filter_timestamped_readings(readings)
        .groupBy("device_id", period_number("timestamp", threshold_seconds))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
    )
    previous_timestamp = F.lag("last").over(
        Window.partitionBy("device_id").orderBy("gap_end")
    )
    gaps = bucket_bounds.select(
        "device_id", previous_timestamp.alias("gap_start"), "gap_end"
    )
    return gaps.where(elapsed_time("gap_start", "gap_end") > threshold_seconds)


def with_alerts_during_gaps(gaps: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add each gap's duration and distinct alert count to the output of `find_reporting_gaps`.

    Joining on device and day limits the range join to a few candidate gaps per alert.
    """
    gaps = materialize(gaps)
    gap_days = explode_range(
        gaps, period_number("gap_start", DAY), period_number("gap_end", DAY), "day"
    )
    alert_counts = (
        skew_join(
            filter_timestamped_readings(alerts).withColumn(
                "day", period_number("timestamp", DAY)
            ),
            gap_days,
            ["device_id", "day"],
        )
        .where("timestamp >= gap_start AND timestamp < gap_end")
        .groupBy("device_id", "gap_start")
        .agg(F.count_distinct("alert_id").alias("alert_count"))
    )
    gap_durations = gaps.withColumn(
        "gap_hours", elapsed_time("gap_start", "gap_end", HOUR)
    )
    return gap_durations.join(alert_counts, ["device_id", "gap_start"], "left").fillna(
        {"alert_count": 0}
    )


def coverage(
    devices: DataFrame, readings: DataFrame, inactivity_threshold_seconds: int = DAY
) -> DataFrame:
    """Compute each device's reporting status and the fraction of hours in which it reported.

    `devices` has one row per device. Inactivity is measured against the latest reading across all
    devices, so the status is also meaningful for historical data.
    """
    activity = materialize(
        readings.groupBy("device_id", period_number("timestamp", HOUR).alias("hour"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .groupBy("device_id")
        .agg(
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.count("hour").alias("active_hours"),
        )
    )
    inactive_seconds = elapsed_time(
        "last_seen", activity.agg(F.max("last_seen")).scalar()
    )
    status = F.when(F.col("last_seen").isNull(), "never").when(
        inactive_seconds > inactivity_threshold_seconds, "silent"
    )
    spanned_hours = (
        period_number("last_seen", HOUR) - period_number("first_seen", HOUR) + 1
    )
    return (
        devices.join(activity, "device_id", "left")
        .fillna({"active_hours": 0})
        .withColumns(
            {
                "coverage": F.col("active_hours") / spanned_hours,
                "reporting": status.otherwise("live"),
            }
        )
    )


def find_stuck_value_runs(
    readings: DataFrame, metric: str = TEMPERATURE, min_points: int = 10
) -> DataFrame:
    """Find runs in which a device reported the same metric value for at least `min_points` consecutive timestamps."""
    runs = find_equal_value_runs(
        filter_metric_readings(readings, metric),
        ["device_id"],
        "timestamp",
        "metric_value",
        min_points,
    )
    with bounded_tasks(readings.sparkSession, readings.count()):
        return materialize(runs.withColumnRenamed("metric_value", "stuck_value"))


def reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return each device's reporting gaps longer than two hours, with the number of alerts raised during each."""
    fleet = open_fleet(spark, source)
    gaps = find_reporting_gaps(fleet.core(READINGS, "device_id", "timestamp"))
    return with_alerts_during_gaps(
        gaps, fleet.core(ALERTS, "alert_id", "device_id", "timestamp")
    )


def device_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return reporting coverage for each registered device, flagging those that stopped or never reported."""
    fleet = open_fleet(spark, source)
    return coverage(
        fleet.unique("devices", "hardware_status"),
        fleet.core(READINGS, "device_id", "timestamp"),
    )


def stuck_sensor_runs(spark: SparkSession, source: str) -> DataFrame:
    """Thermometers that keep reporting exactly the same value."""
    return find_stuck_value_runs(open_fleet(spark, source).core(READINGS))
