"""Hourly time series: resampling, interpolation and smoothing.

A series has at most one row per hour, so its size is bounded by its date range rather than the
number of underlying readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import HOUR, hour_start, period_number
from meterhouse.operators.running import (
    RunningAggregate,
    over_following,
    over_preceding_and_current,
    with_running_aggregates,
)

# Long time ranges are processed in blocks of this many hours.
_BLOCK_HOURS = 512


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end`, inclusive.

    A clock reset can make a range span centuries, so it is generated in blocks to limit array size.
    """
    blocks = df.withColumn(
        "_from", F.explode(F.sequence(start, end, F.lit(_BLOCK_HOURS)))
    )
    block_values = F.sequence(
        "_from", F.least(F.col("_from") + (_BLOCK_HOURS - 1), end)
    )
    return blocks.withColumn(output_col, F.explode(block_values)).drop("_from")


def fill_hours(series: DataFrame, time_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add a row with null values for each missing hour between a series' first and last hour."""
    value_cols = [
        column for column in series.columns if column not in (*keys, time_col)
    ]
    grid = _explode_to_hourly_grid(series, time_col, keys)
    return grid.select(
        *keys,
        time_col,
        *(_observed_value(column).alias(column) for column in value_cols),
    )


def resample_hourly(
    df: DataFrame, time_col: str, value_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Resample to hourly means on a complete grid from each series' first hour to its last."""
    hourly = df.groupBy(*keys, hour_start(time_col).alias(time_col)).agg(
        *(F.avg(column).alias(column) for column in value_cols)
    )
    return fill_hours(hourly, time_col, keys)


def interpolate_hourly(
    series: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Expand each series to a complete hourly grid and interpolate each value column independently.

    Missing values are linearly interpolated between the nearest observations. Trailing gaps are
    forward-filled, and leading gaps stay null. A `<column>_filled` flag marks the imputed
    values, which must not be summed as if they were measurements.
    """
    neighbours = {}
    for column in value_cols:
        observation = F.when(
            F.col(column).isNotNull(),
            F.struct(F.col("_hour").alias("hour"), F.col(column).alias("value")),
        )
        neighbours |= {
            f"_left_{column}": over_preceding_and_current(F.max, observation),
            f"_right_{column}": over_following(F.min, observation),
        }
    grid = _explode_to_hourly_grid(series, time_col, keys, **neighbours)

    filled_values, filled_flags = [], []
    for column in value_cols:
        left = F.col(f"_left_{column}")
        right = F.col(f"_right_{column}")
        slope = (right["value"] - left["value"]) / (right["hour"] - left["hour"])
        interpolated = left["value"] + slope * (F.col("_grid_hour") - left["hour"])
        filled_values.append(
            F.coalesce(_observed_value(column), interpolated, left["value"]).alias(
                column
            )
        )
        filled_flags.append(
            (_observed_value(column).isNull() & left.isNotNull()).alias(
                f"{column}_filled"
            )
        )
    return grid.select(*keys, time_col, *filled_values, *filled_flags)


def smooth_hourly(
    series: DataFrame,
    time_col: str,
    value_col: str,
    keys: Sequence[str],
    decay_factor: float,
    output_col: str,
) -> DataFrame:
    """Add an exponentially weighted moving average (EWMA) that retains `decay_factor` of its weight per elapsed hour.

    The recurrence unrolls into a running sum of weighted values. Weights relative to one fixed
    hour would overflow or underflow a double, so they are relative to the end of each block of
    hours, and earlier blocks contribute through their totals.
    """
    if not 0.3 <= decay_factor < 1:
        raise ValueError("the share kept per hour must be at least 0.3 and below 1")
    hour = F.col("_hour")
    block_end = F.col("_block_end")
    block_sum = F.col("_block_sum")
    series_window = Window.partitionBy(*keys).orderBy("_block_end", "_hour")
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    block_window = (
        Window.partitionBy(*keys, "_block_end")
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def decay(hours: Column) -> Column:
        return F.pow(F.lit(decay_factor), hours)

    alpha = 1 - F.coalesce(decay(hour - F.lag(hour).over(series_window)), F.lit(0.0))
    block_total = F.when(F.col("_ends_block"), F.struct(block_end, block_sum))
    weighted_sums = (
        series.withColumn("_hour", period_number(time_col, HOUR))
        .withColumn("_block_end", (F.floor(hour / _BLOCK_HOURS) + 1) * _BLOCK_HOURS)
        .withColumns(
            {
                "_taken": alpha * F.col(value_col),
                "_ends_block": F.lead(block_end).over(series_window) > block_end,
            }
        )
        .withColumn(
            "_block_sum",
            F.sum(F.col("_taken") * decay(block_end - hour)).over(block_window),
        )
        .withColumns(
            {
                "_earlier": F.collect_list(block_total).over(
                    series_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "_lowest": F.min(value_col).over(running_window),
                "_highest": F.max(value_col).over(running_window),
            }
        )
    )
    ewma = F.aggregate(
        "_earlier",
        block_sum / decay(block_end - hour),
        lambda acc, block: acc
        + block["_block_sum"] * decay(hour - block["_block_end"]),
    )
    # The EWMA is a weighted mean, so clamping to the running min and max only removes floating-point error.
    return weighted_sums.select(
        *series.columns,
        F.least(F.greatest(ewma, "_lowest"), "_highest").alias(output_col),
    )


def series_slice_key(time_col: str, keys: Sequence[str]) -> Column | None:
    """Return the slice key for `with_running_aggregates`, or None if `keys` already distribute the work."""
    return None if keys else period_number(time_col, _BLOCK_HOURS * HOUR)


def _explode_to_hourly_grid(
    series: DataFrame,
    time_col: str,
    keys: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Explode each row to cover its own hour and the missing hours after it. Only the input rows are sorted."""
    hour = F.col("_hour")
    indexed = series.where(F.col(time_col).isNotNull()).withColumn(
        "_hour", period_number(time_col, HOUR)
    )
    with_next = with_running_aggregates(
        indexed,
        keys,
        ["_hour"],
        series_slice_key(time_col, keys),
        _next=over_following(F.min, hour),
        **aggregates,
    )
    grid = explode_range(
        with_next, hour, F.coalesce(F.col("_next") - 1, hour), "_grid_hour"
    )
    return grid.withColumn(time_col, F.timestamp_seconds(F.col("_grid_hour") * HOUR))


def _observed_value(value_col: str) -> Column:
    return F.when(F.col("_grid_hour") == F.col("_hour"), F.col(value_col))
