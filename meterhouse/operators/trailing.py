"""Aggregates over fixed-length trailing windows that end at given timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import period_number, add_seconds
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import merge_totals, union_all
from meterhouse.operators.running import (
    SLICE_SECONDS,
    over_following,
    over_preceding,
    with_running_aggregates,
)
from meterhouse.sources.scratch import materialize


def explode_trailing_blocks(
    query_points: DataFrame, time_col: str, window_seconds: int
) -> DataFrame:
    """Explode each row into two, one for each `block` of `window_seconds` that its trailing window overlaps."""
    block = period_number(time_col, window_seconds)
    return query_points.withColumn("block", F.explode(F.array(block - 1, block)))


def aggregate_trailing_window(
    query_points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
) -> DataFrame:
    """Compute `count`, `total` and `highest` of a key's events in each query point's trailing window, bounds inclusive.

    Both inputs must use the same key and time column names. Returns one row per distinct query point.
    Time is split into window-length blocks, so a window is a suffix of one block plus a prefix of the next.
    Forward and backward running aggregates per block cover all its query points, avoiding a range join.
    Blocks are sorted in one-minute slices, so a hot key is distributed across many tasks.
    """
    distinct_points = query_points.select(*keys, time_col).distinct()
    required_blocks = (
        explode_trailing_blocks(distinct_points, time_col, window_seconds)
        .select(*keys, "block")
        .distinct()
    )
    event_totals = (
        skew_join(
            events.withColumn("block", period_number(time_col, window_seconds)),
            required_blocks,
            [*keys, "block"],
            "left_semi",
        )
        .groupBy(*keys, F.col(time_col).alias("_at"))
        .agg(
            F.count(value_col).alias("count"),
            F.sum(value_col).alias("total"),
            F.max(value_col).alias("highest"),
        )
    )
    # Break timestamp ties as window start, events, window end, so that both bounds are inclusive.
    bounds = distinct_points.select(
        "*",
        F.posexplode(F.array(add_seconds(time_col, -window_seconds), time_col)).alias(
            "_is_end", "_at"
        ),
    )
    timeline = union_all([event_totals, bounds]).withColumn(
        "_rank", F.coalesce(2 * F.col("_is_end"), F.lit(1))
    )
    timeline = materialize(
        timeline.withColumn("block", period_number("_at", window_seconds))
    )

    agg_funcs = {"count": F.sum, "total": F.sum, "highest": F.max}
    aggregates = {
        f"before_{name}": over_preceding(agg_func, F.col(name))
        for name, agg_func in agg_funcs.items()
    }
    aggregates |= {
        f"after_{name}": over_following(agg_func, F.col(name))
        for name, agg_func in agg_funcs.items()
    }
    running_totals = with_running_aggregates(
        timeline,
        ["block", *keys],
        ["_at", "_rank"],
        period_number("_at", SLICE_SECONDS),
        **aggregates,
    )
    is_end = F.col("_is_end") == 1
    partial_exprs = {
        name: F.when(is_end, F.col(f"before_{name}")).otherwise(F.col(f"after_{name}"))
        for name in agg_funcs
    }
    partial_totals = running_totals.dropna(subset=time_col).withColumns(partial_exprs)
    return merge_totals(partial_totals, [*keys, time_col], agg_funcs).fillna(
        {"count": 0}
    )
