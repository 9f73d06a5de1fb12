"""Delivery quality checks: schema drift in landing files and feed message delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import HOUR, elapsed_time, hour_start
from meterhouse.model.feed import decode_feed
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.operators.reshape import filter_not_null, spread
from meterhouse.sources import landing
from meterhouse.sources.inputs import read_input
from meterhouse.sources.scratch import materialize

LATE_AFTER_SECONDS = 2 * HOUR


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return one row for each `extra` or `missing` column in each readable file."""
    # An empty JSON array has no schema information, whereas a header-only CSV does.
    has_columns = F.col("file_name").endswith(".csv") | (F.array_size("records") > 0)
    files_with_header = filter_not_null(
        landing.parse_files(files).withColumn(
            "header", F.when(has_columns, F.col("header"))
        ),
        "header",
    )
    actual = F.col("header")
    expected = landing.expected_columns()
    differences = F.create_map(
        F.lit("extra"),
        F.array_except(actual, expected),
        F.lit("missing"),
        F.array_except(expected, actual),
    )
    file_columns = ["file_id", "folder", "file_name"]
    drift_by_type = files_with_header.select(
        *file_columns, F.explode(differences).alias("drift", "columns")
    )
    return drift_by_type.select(
        *file_columns, F.explode("columns").alias("column_name"), "drift"
    )


def compute_hourly_delays(
    messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count malformed, early and late decoded messages per arrival hour, with exact delay percentiles."""
    delay = F.col("delay")
    is_readable = F.col("is_readable")
    arrivals = messages.select(
        hour_start("received_at").alias("received_hour"),
        is_readable,
        elapsed_time("timestamp", "received_at").alias("delay"),
    )
    counts = materialize(
        arrivals.groupBy(*arrivals.columns).agg(F.count("*").alias("messages"))
    )

    def count_messages_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("messages")).otherwise(0))

    totals = counts.groupBy("received_hour").agg(
        F.sum("messages").alias("message_count"),
        count_messages_where(~is_readable).alias("unreadable_count"),
        count_messages_where(is_readable & delay.isNull()).alias("untimed_count"),
        count_messages_where(delay < 0).alias("early_count"),
        count_messages_where(delay > late_after_seconds).alias("late_count"),
        F.max(delay).alias("max_delay_s"),
    )
    percentile_levels = {"median_delay_s": 50, "p99_delay_s": 99}
    percentiles = exact_percentiles(
        counts,
        ["received_hour"],
        "delay",
        "messages",
        percentile_levels,
        bucket_width=1,
    )
    return totals.join(percentiles, "received_hour", "left").select(
        *totals.columns[:-1], *percentile_levels, "max_delay_s"
    )


def landing_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report landing files whose columns differ from their staging table's schema."""
    return detect_schema_drift(landing.read_landing_files(spark, source))


def feed_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile feed delays and malformed messages by hour, to help decide how long to wait for late data."""
    return compute_hourly_delays(
        decode_feed(spread(read_input(spark, source, "telemetry_feed")))
    )
