"""Approximate daily traffic metrics. Tasks shuffle compact sketches instead of raw readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import utc_day
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_timestamped_readings
from meterhouse.operators.reshape import filter_not_null
from meterhouse.schemas import READINGS

DAILY_SKETCHES = "analytics.daily_activity_sketches"

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_LG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# With this many counters, the error in a device's count is below 0.05% of the day's readings.
_MAX_TRACKED_DEVICES = 6000


def build_activity_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and mergeable HLL sketches of reading ids and device ids per UTC day."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that empty ids are counted; the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_LG_K
        )

    return (
        filter_not_null(readings, "timestamp")
        .groupBy(utc_day("timestamp").alias("event_day"))
        .agg(
            F.count("*").alias("reading_rows"),
            build_hll_sketch("reading_id").alias("reading_sketch"),
            build_hll_sketch("device_id").alias("device_sketch"),
        )
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily distinct readings and devices, and trailing 7-day devices, from `build_activity_sketches`."""
    window_end_days = F.explode(
        F.array(*(F.date_add("event_day", offset) for offset in range(7)))
    )
    weekly_devices = (
        sketches.select(window_end_days.alias("event_day"), "device_sketch")
        .groupBy("event_day")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("device_sketch")).alias(
                "devices_week"
            )
        )
    )
    return sketches.join(weekly_devices, "event_day").select(
        "event_day",
        "reading_rows",
        F.hll_sketch_estimate("reading_sketch").alias("reading_ids"),
        F.hll_sketch_estimate("device_sketch").alias("devices_day"),
        "devices_week",
    )


def compute_daily_distributions(readings: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles, per UTC day, metric and unit."""
    estimates = F.percentile_approx(
        "metric_value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_not_null(readings, "timestamp", "metric_value")
        .groupBy(
            utc_day("timestamp").alias("event_day"), "metric_type", "unit_of_measure"
        )
        .agg(
            F.count("*").alias("value_count"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitter_devices(
    readings: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the devices estimated to have sent at least `min_share` of each UTC day's readings.

    The default reports every device with a share of 1% or more, and none below 0.5%.
    """
    # At most 1 / min_share devices can reach the threshold; doubling k allows for the sketch's error.
    top_devices = F.expr(
        f"approx_top_k(device_id, {int(2 / min_share)}, {_MAX_TRACKED_DEVICES})"
    )
    return (
        filter_timestamped_readings(readings)
        .groupBy(utc_day("timestamp").alias("event_day"))
        .agg(top_devices.alias("leaders"), F.count("*").alias("day_readings"))
        .select(
            "event_day",
            F.inline("leaders").alias("device_id", "estimated_readings"),
            "day_readings",
        )
        .where(F.col("estimated_readings") >= F.col("day_readings") * min_share)
    )


def approx_active_devices(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the daily sketches and use them to estimate daily and weekly active devices."""
    fleet = open_fleet(spark, source, warehouse)
    sketches = build_activity_sketches(
        fleet.core(READINGS, "reading_id", "device_id", "timestamp")
    )
    return estimate_active_devices(
        fleet.warehouse.table(DAILY_SKETCHES).replace(sketches)
    )


def approx_metric_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the daily distribution of every metric, for setting alert thresholds and detecting drift."""
    return compute_daily_distributions(open_fleet(spark, source).core(READINGS))


def approx_chatty_devices(spark: SparkSession, source: str) -> DataFrame:
    """Return each day's heavy-hitter devices with their estimated reading counts."""
    return find_heavy_hitter_devices(
        open_fleet(spark, source).core(READINGS, "device_id", "timestamp")
    )
