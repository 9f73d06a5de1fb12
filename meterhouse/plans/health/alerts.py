"""Alert lifecycle analysis: preceding readings, resolution times, fault periods and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import HOUR, MINUTE, elapsed_time, period_number
from meterhouse.model.alerts import deduplicate_alerts, is_unresolved
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_metric_readings
from meterhouse.operators.asof import asof_join, build_event_minute_bitmaps, with_moment
from meterhouse.operators.joins import skew_join
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.operators.reshape import filter_not_null
from meterhouse.operators.runs import with_period_start
from meterhouse.operators.timeseries import explode_range
from meterhouse.schemas import ALERTS, POWER, READINGS, TEMPERATURE
from meterhouse.sources.scratch import materialize
from meterhouse.sources.sizing import bounded_tasks


def compute_resolution_statistics(alerts: DataFrame) -> DataFrame:
    """Compute alert counts, mean duration and exact duration percentiles per error code and severity.

    Expects `deduplicate_alerts` output with a non-null `raised_at`.
    """
    group_keys = ["error_code", "security_level"]
    minutes = F.col("minutes")
    by_duration = alerts.groupBy(
        *group_keys, elapsed_time("raised_at", "resolved_at", MINUTE).alias("minutes")
    )
    duration_counts = materialize(by_duration.agg(F.count("*").alias("alerts")))

    def count_alerts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("alerts")).otherwise(0))

    total_minutes = F.sum(F.when(minutes >= 0, minutes * F.col("alerts")))
    totals = duration_counts.groupBy(*group_keys).agg(
        F.sum("alerts").alias("alert_count"),
        count_alerts_where(minutes.isNull()).alias("open_count"),
        count_alerts_where(minutes < 0).alias("backwards_count"),
        F.try_divide(total_minutes, count_alerts_where(minutes >= 0)).alias(
            "mean_minutes"
        ),
    )
    percentile_levels = {"median_minutes": 50, "p90_minutes": 90}
    percentiles = exact_percentiles(
        duration_counts.where(minutes >= 0),
        group_keys,
        "minutes",
        "alerts",
        percentile_levels,
        bucket_width=1,
    )
    return skew_join(totals, percentiles, group_keys, "left", nulls_match=True)


def compute_hourly_backlog(alerts: DataFrame) -> DataFrame:
    """Count alerts raised, resolved and still open at the end of each hour, by severity.

    Expects `deduplicate_alerts` output with a non-null `raised_at`. All severities share one hourly grid from
    the earliest to the latest `raised_at`. A `resolved_at` earlier than `raised_at` is clamped to `raised_at`.
    """
    resolved_at = F.when(~is_unresolved(), F.greatest("raised_at", "resolved_at"))
    events = alerts.select(
        "security_level",
        F.posexplode(F.array("raised_at", resolved_at)).alias("step", "at"),
    )
    hourly_counts = materialize(
        events.groupBy("security_level", period_number("at", HOUR).alias("hour")).agg(
            F.count_if(F.col("step") == 0).alias("raised_count"),
            F.count_if(F.col("step") == 1).alias("resolved_count"),
        )
    )
    first_hour, last_hour = (
        hourly_counts.where("raised_count > 0")
        .agg(F.min("hour"), F.max("hour"))
        .first()
    )
    severities = hourly_counts.select("security_level").distinct()
    grid = explode_range(
        severities,
        F.lit(first_hour).cast("long"),
        F.lit(last_hour).cast("long"),
        "hour",
    )
    filled_counts = skew_join(
        grid, hourly_counts, ["security_level", "hour"], "left", nulls_match=True
    ).fillna(0)
    cumulative_window = (
        Window.partitionBy("security_level")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return filled_counts.select(
        "security_level",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("event_hour"),
        "raised_count",
        "resolved_count",
        F.sum(F.col("raised_count") - F.col("resolved_count"))
        .over(cumulative_window)
        .alias("open_count"),
    )


def merge_alert_intervals(alerts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert intervals per device, treating unresolved alerts as open-ended.

    Expects `deduplicate_alerts` output with a non-null `raised_at`.
    """
    valid_alerts = alerts.dropna(subset="device_id").where(
        is_unresolved() | (F.col("resolved_at") >= F.col("raised_at"))
    )
    interval_end = F.when(~F.bool_or(is_unresolved()), F.max("resolved_at"))
    intervals = valid_alerts.groupBy("device_id", "raised_at").agg(
        interval_end.alias("resolved_at"), F.count("*").alias("alerts")
    )
    return (
        with_period_start(
            materialize(intervals), ["device_id"], "raised_at", "resolved_at"
        )
        .groupBy("device_id", "period_start")
        .agg(interval_end.alias("period_end"), F.sum("alerts").alias("alert_count"))
        .withColumn("fault_minutes", elapsed_time("period_start", "period_end", MINUTE))
    )


def with_latest_readings(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each distinct typed alert to its device's latest temperature and energy readings as of the alert time."""
    metrics = {"temperature": TEMPERATURE, "power": POWER}
    alert_events = filter_not_null(alerts, "timestamp").select(
        "alert_id", "device_id", F.col("timestamp").alias("moment")
    )
    alert_count = alerts.count()
    with bounded_tasks(alerts.sparkSession, alert_count):
        alert_events = materialize(alert_events.distinct())
        alert_bitmaps = build_event_minute_bitmaps(
            alert_events, "moment", ["device_id"]
        )
        bucketed_readings = with_moment(
            filter_metric_readings(readings, *metrics.values()),
            "timestamp",
            alert_bitmaps,
        )
    reading = F.struct(
        F.col("timestamp").alias("at"), F.col("metric_value").alias("value")
    )
    # In an hour or minute without alerts, only the latest reading per metric can match the as-of join.
    candidates = bucketed_readings.groupBy("moment", "device_id").agg(
        *(
            F.max(F.when(F.col("metric_type") == metric, reading)).alias(name)
            for name, metric in metrics.items()
        )
    )
    with bounded_tasks(readings.sparkSession, readings.count() + alert_count):
        enriched_alerts = materialize(
            asof_join(alert_events, materialize(candidates), ["device_id"], "moment")
        )
    return enriched_alerts.select(
        "alert_id",
        "device_id",
        F.col("moment").alias("raised_at"),
        *(
            F.col(name)[field].alias(f"{name}_{field}")
            for name in metrics
            for field in ("at", "value")
        ),
    )


def alert_resolution_times(spark: SparkSession, source: str) -> DataFrame:
    """Return alert resolution time statistics by error code and severity."""
    return compute_resolution_statistics(_read_timestamped_alerts(spark, source))


def open_alert_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return the hourly backlog of unresolved alerts for each severity."""
    return compute_hourly_backlog(_read_timestamped_alerts(spark, source))


def device_fault_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge each device's overlapping alerts into continuous fault periods."""
    return merge_alert_intervals(_read_timestamped_alerts(spark, source))


def reading_before_alert(spark: SparkSession, source: str) -> DataFrame:
    """Return each alert with its device's last known temperature and energy readings, for diagnosis."""
    fleet = open_fleet(spark, source)
    return with_latest_readings(
        fleet.core(ALERTS, "alert_id", "device_id", "timestamp"), fleet.core(READINGS)
    )


def _read_timestamped_alerts(spark: SparkSession, source: str) -> DataFrame:
    return filter_not_null(
        deduplicate_alerts(open_fleet(spark, source).staged(ALERTS)), "raised_at"
    )
