"""Preview the effect of individual warehouse transformation rules on a column.

Most previews return each distinct `input` with the rule's `output` and its `row_count`. They are
the quickest way to see why a value was changed, or how a new supplier's formats would be parsed,
without running a load.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions import clock, dates, parsing, text
from meterhouse.functions.exact import round_half_away
from meterhouse.model.alerts import is_unresolved
from meterhouse.model.cleaning import UNRESOLVED_MARKERS
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import metric_value
from meterhouse.model.star import fact_key, fact_key_text, select_firmware_attributes
from meterhouse.schemas import (
    ALERTS,
    JSON_NULL_TEXT,
    MOTION,
    POWER,
    READINGS,
    TEMPERATURE,
)
from meterhouse.sources.exports import cast_columns_to_string


def preview_rule(
    df: DataFrame, column: Column | str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct value of a column with the rule's output and its row count."""
    value_counts = (
        df.select(column)
        .toDF("input")
        .groupBy("input")
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts.select(
        "input", rule(F.col("input")).alias("output"), "row_count"
    )


def preview_stripping(spark: SparkSession, source: str) -> DataFrame:
    """Preview trimming whitespace from metric names."""
    return preview_rule(
        open_fleet(spark, source).staged(READINGS), "metric_type", text.strip
    )


def preview_capitalising(spark: SparkSession, source: str) -> DataFrame:
    """Preview capitalizing customer last names."""
    return preview_rule(
        open_fleet(spark, source).staged("customers"),
        "last_name",
        text.strip_capitalize,
    )


def preview_lower_case(spark: SparkSession, source: str) -> DataFrame:
    """Preview lowercasing email addresses."""
    return preview_rule(
        open_fleet(spark, source).staged("customers"), "email", text.strip_lower
    )


def preview_upper_case(spark: SparkSession, source: str) -> DataFrame:
    """Preview uppercasing postcodes."""
    return preview_rule(
        open_fleet(spark, source).staged("properties"), "postal_code", text.strip_upper
    )


def preview_integers(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing floor areas as integers. Any null output would fail a strict load."""
    return preview_rule(
        open_fleet(spark, source).staged("rooms"),
        "square_footage",
        parsing.read_integer,
    )


def preview_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing reading values as numbers. Invalid values become null."""
    return preview_rule(
        open_fleet(spark, source).staged(READINGS), "metric_value", parsing.read_number
    )


def preview_flags(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing tariff peak-pricing flags as booleans."""
    return preview_rule(
        open_fleet(spark, source).staged("utility_tariffs"),
        "is_peak_pricing",
        parsing.read_flag,
    )


def preview_mixed_dates(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing signup dates in ISO, day-first and month-first formats as timestamps."""
    return preview_rule(
        open_fleet(spark, source).staged("customers"),
        "signup_date",
        parsing.read_mixed_date,
    )


def preview_days(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing billing period starts as dates."""
    return preview_rule(
        open_fleet(spark, source).staged("invoices"),
        "billing_period_start",
        dates.read_day,
    )


def preview_instants(spark: SparkSession, source: str) -> DataFrame:
    """Preview parsing alert times as timestamps."""
    return preview_rule(
        open_fleet(spark, source).staged(ALERTS), "timestamp", parsing.read_instant
    )


def preview_null_markers(spark: SparkSession, source: str) -> DataFrame:
    """Preview replacing the unresolved-alert sentinel values in staged `resolved_at` with null."""
    rule = partial(text.null_if_in, markers=UNRESOLVED_MARKERS)
    return preview_rule(open_fleet(spark, source).staged(ALERTS), "resolved_at", rule)


def preview_unresolved(spark: SparkSession, source: str) -> DataFrame:
    """Preview the `is_unresolved` flag for each alert row."""
    alerts = open_fleet(spark, source).core(
        ALERTS, "alert_id", "security_level", "resolved_at"
    )
    return alerts.withColumn("is_unresolved", is_unresolved())


def preview_hours(spark: SparkSession, source: str) -> DataFrame:
    """Preview truncating alert timestamps to the UTC hour."""
    return preview_rule(
        _read_alert_timestamps(spark, source), "timestamp", clock.hour_start
    )


def preview_hours_of_day(spark: SparkSession, source: str) -> DataFrame:
    """Preview extracting the hour of day from alert timestamps."""
    return preview_rule(
        _read_alert_timestamps(spark, source), "timestamp", clock.hour_of_day
    )


def preview_weekdays(spark: SparkSession, source: str) -> DataFrame:
    """Preview extracting the day of week (Sunday = 0) from alert timestamps."""
    return preview_rule(
        _read_alert_timestamps(spark, source), "timestamp", clock.day_of_week
    )


def preview_rounding(spark: SparkSession, source: str) -> DataFrame:
    """Preview rounding reading values to two decimal places, half away from zero."""
    readings = open_fleet(spark, source).core(READINGS, "metric_value")
    return preview_rule(readings, "metric_value", partial(round_half_away, places=2))


def preview_key_texts(spark: SparkSession, source: str) -> DataFrame:
    """Preview the string used to derive the fact key for each device-hour with readings."""
    return _read_device_hours(spark, source).withColumn(
        "key_text", fact_key_text("device_id", "event_hour")
    )


def preview_fact_keys(spark: SparkSession, source: str) -> DataFrame:
    """Preview the fact key for each device-hour with readings."""
    return _read_device_hours(spark, source).withColumn(
        "fact_key", fact_key("device_id", "event_hour")
    )


def preview_measures(spark: SparkSession, source: str) -> DataFrame:
    """Preview each reading's contribution to the fact table's three measures."""
    measures = {"temperature": TEMPERATURE, "power": POWER, "motion": MOTION}
    readings = open_fleet(spark, source).core(
        READINGS, "reading_id", "metric_type", "metric_value"
    )
    return readings.select(
        "reading_id",
        *(metric_value(metric).alias(name) for name, metric in measures.items())
    )


def preview_firmware_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Preview firmware releases with the device dimension's column names."""
    return select_firmware_attributes(
        open_fleet(spark, source).core("firmware_releases")
    )


def preview_as_text(spark: SparkSession, source: str) -> DataFrame:
    """Preview casting the typed rooms table back to strings, as its JSON export would be staged."""
    return cast_columns_to_string(
        open_fleet(spark, source).core("rooms"), JSON_NULL_TEXT
    )


def _read_alert_timestamps(spark: SparkSession, source: str) -> DataFrame:
    return open_fleet(spark, source).core(ALERTS, "timestamp")


def _read_device_hours(spark: SparkSession, source: str) -> DataFrame:
    readings = open_fleet(spark, source).core(READINGS, "device_id", "timestamp")
    return readings.select(
        "device_id", clock.hour_start("timestamp").alias("event_hour")
    ).distinct()
