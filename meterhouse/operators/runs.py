"""Gaps-and-islands operators: runs of equal values and groups of overlapping intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import MICROS_PER_SECOND, period_number
from meterhouse.operators.running import (
    SLICE_SECONDS,
    over_preceding,
    over_preceding_and_current,
    with_running_aggregates,
)

# Sentinel later than any timestamp, in microseconds, with headroom to add a gap without overflow.
_MAX_TIME = 2**62


def find_equal_value_runs(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_points: int = 1,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Find maximal runs of consecutive equal values per key. Timestamps and values must be non-null.

    Rows sharing a timestamp are deduplicated to their maximum value. Returns the keys, `run_start`,
    `run_end`, `point_count` and the value. Runs are detected within time slices, and only the first
    and last run of each slice are considered for merging across slices.
    """
    partition_cols = ["_slice", *keys]
    slice_window = Window.partitionBy(*partition_cols).orderBy(time_col)
    deduplicated = points.groupBy(*keys, time_col).agg(
        F.max(value_col).alias(value_col)
    )
    slice_runs = (
        deduplicated.withColumn("_slice", period_number(time_col, slice_seconds))
        .withColumn(
            "_differs",
            ~F.lag(value_col).over(slice_window).eqNullSafe(F.col(value_col)),
        )
        .withColumn("_is_last", F.lead(time_col).over(slice_window).isNull())
        .withColumn(
            "_piece",
            F.count_if("_differs").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_cols, "_piece")
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            F.count("*").alias("point_count"),
            F.max(value_col).alias(value_col),
            F.max("_is_last").alias("_is_last"),
        )
    )

    # Interior runs are already complete, so each gets its own window partition. Boundary runs share one per key.
    is_first = F.col("_piece") == 1
    is_boundary = is_first | F.col("_is_last")
    has_min_points = F.col("point_count") >= min_points
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("run_start")
    return (
        slice_runs.where(is_boundary | has_min_points)
        .withColumn("_lane", F.when(~is_boundary, F.col("run_start")))
        .withColumn(
            "_starts",
            ~(
                is_first
                & F.lag(value_col).over(merge_window).eqNullSafe(F.col(value_col))
            ),
        )
        .withColumn(
            "_run",
            F.count_if("_starts").over(
                merge_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("point_count").alias("point_count"),
            F.max(value_col).alias(value_col),
        )
        .where(has_min_points)
        .drop("_lane", "_run")
    )


def with_period_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int = 0,
    slice_seconds: int | None = SLICE_SECONDS,
) -> DataFrame:
    """Sessionize intervals per key, adding a `period_start` shared by those at most `gap_seconds` apart.

    Start times must be unique within a key. A null end means the interval is open-ended. Pass None
    for `slice_seconds` if the date range bounds the number of intervals per key.
    """
    slice_key = period_number(start_col, slice_seconds) if slice_seconds else None
    padded_end = (
        F.coalesce(F.unix_micros(end_col), F.lit(_MAX_TIME))
        + gap_seconds * MICROS_PER_SECOND
    )
    with_max_end = with_running_aggregates(
        intervals,
        keys,
        [start_col],
        slice_key,
        _reach=over_preceding(F.max, padded_end),
    )
    new_period_start = F.when(
        F.col("_reach").isNull() | (F.unix_micros(start_col) > F.col("_reach")),
        F.col(start_col),
    )
    return with_running_aggregates(
        with_max_end,
        keys,
        [start_col],
        slice_key,
        period_start=over_preceding_and_current(F.max, new_period_start),
    ).drop("_reach")
