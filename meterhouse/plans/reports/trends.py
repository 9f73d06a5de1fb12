"""Hourly time series for charts at fleet, room and device level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import hour_start
from meterhouse.model.fleet import Fleet, open_fleet
from meterhouse.model.readings import filter_timestamped_readings
from meterhouse.operators.reshape import union_all
from meterhouse.operators.running import (
    over_preceding_and_current,
    with_running_aggregates,
)
from meterhouse.operators.timeseries import (
    fill_hours,
    interpolate_hourly,
    resample_hourly,
    series_slice_key,
)
from meterhouse.plans.reports.operations import write_reports
from meterhouse.schemas import ALERTS, READINGS
from meterhouse.sources.scratch import materialize, releasing_scratch

TREND_COLUMNS = ("average_temp", "aggregate_power")


def compute_fleet_trend(facts: DataFrame) -> DataFrame:
    """Compute the mean of per-device average temperatures and the total energy for each hour with facts.

    The small result is materialized so that downstream sorting doesn't re-aggregate the facts.
    """
    return materialize(
        facts.groupBy("event_hour").agg(
            F.avg("avg_temperature_c").alias("average_temp"),
            F.sum("total_power_kwh").alias("aggregate_power"),
        )
    )


def with_trend_position(trend: DataFrame) -> DataFrame:
    """Sort the trend by hour, nulls last, and add the row number as `position`."""
    keyed = trend.withColumn("_untimed", F.col("event_hour").isNull())
    slice_key = F.struct("_untimed", series_slice_key("event_hour", []))
    numbered = with_running_aggregates(
        keyed,
        [],
        ["_untimed", "event_hour"],
        slice_key,
        position=over_preceding_and_current(F.sum, F.lit(1)),
    )
    return numbered.select("position", *trend.columns).orderBy("position")


def interpolate_trend(trend: DataFrame) -> DataFrame:
    """Fill in the trend's missing hours, interpolate the gaps and sort by hour."""
    interpolated = interpolate_hourly(trend, "event_hour", TREND_COLUMNS)
    return interpolated.select("event_hour", *TREND_COLUMNS).orderBy("event_hour")


def compute_alert_distribution(alerts: DataFrame) -> DataFrame:
    """Count alert rows per `security_level`."""
    return alerts.groupBy("security_level").agg(F.count("*").alias("total_count"))


def resample_device_metrics(readings: DataFrame) -> DataFrame:
    """Compute the value count and mean per device, metric and hour, adding rows for missing hours."""
    series_keys = ["device_id", "metric_type"]
    hourly = (
        filter_timestamped_readings(readings.dropna(subset="metric_type"))
        .groupBy(*series_keys, hour_start("timestamp").alias("event_hour"))
        .agg(
            F.count("metric_value").alias("value_count"),
            F.avg("metric_value").alias("mean_value"),
        )
    )
    return fill_hours(hourly, "event_hour", series_keys).fillna({"value_count": 0})


def interpolate_fact_series(facts: DataFrame, series_key: str) -> DataFrame:
    """Return gap-filled hourly temperature and energy per `series_key`, flagging interpolated values."""
    hourly = facts.groupBy(series_key, "event_hour").agg(
        F.avg("avg_temperature_c").alias("temperature"),
        F.sum("total_power_kwh").alias("power"),
    )
    interpolated = interpolate_hourly(
        hourly, "event_hour", ["temperature", "power"], [series_key]
    )
    return interpolated.withColumnsRenamed(
        {"temperature": "temperature_c", "power": "power_kwh"}
    )


def store_charts(fleet: Fleet) -> dict[str, DataFrame]:
    """Write the trend and alert chart tables, with the trend sorted by hour."""
    charts = {
        "trend": interpolate_trend(compute_fleet_trend(fleet.facts())),
        "alerts": compute_alert_distribution(fleet.core(ALERTS)),
    }
    return write_reports(fleet, "chart", charts)


@releasing_scratch
def chart_report(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the gap-filled power and temperature trend and the alerts by severity, and return their union."""
    charts = store_charts(open_fleet(spark, source, warehouse))
    combined = union_all(
        df.withColumn("chart", F.lit(name)) for name, df in charts.items()
    )
    return combined.select(
        "chart", "event_hour", "security_level", *TREND_COLUMNS, "total_count"
    )


def hourly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the fleet's hourly mean temperature and total energy in time order, without gap filling."""
    return with_trend_position(compute_fleet_trend(open_fleet(spark, source).facts()))


def hourly_trend_grid(spark: SparkSession, source: str) -> DataFrame:
    """Resample the fleet trend to a complete hourly grid, where outages appear as nulls."""
    return resample_hourly(
        compute_fleet_trend(open_fleet(spark, source).facts()),
        "event_hour",
        TREND_COLUMNS,
    )


def hourly_trend_filled(spark: SparkSession, source: str) -> DataFrame:
    """Return the fleet trend with outages filled by linear interpolation."""
    return interpolate_trend(compute_fleet_trend(open_fleet(spark, source).facts()))


def alert_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count logged alerts per severity."""
    return compute_alert_distribution(open_fleet(spark, source).core(ALERTS))


def resample_device_hours(spark: SparkSession, source: str) -> DataFrame:
    """Resample readings to an hourly grid per device and metric, including hours without data."""
    return resample_device_metrics(open_fleet(spark, source).core(READINGS))


def interpolate_room_series(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled hourly temperature and energy per room, flagging interpolated values."""
    return interpolate_fact_series(open_fleet(spark, source).timed_facts(), "room_id")


def interpolate_device_series(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled hourly temperature and energy per device, flagging interpolated values."""
    return interpolate_fact_series(open_fleet(spark, source).timed_facts(), "device_id")
