"""As-of (point-in-time) joins: look up the version of a record in effect at each row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import MINUTE, hour_start, period_number, period_start
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import union_all
from meterhouse.operators.running import (
    SLICE_SECONDS,
    over_preceding_and_current,
    with_running_aggregates,
)
from meterhouse.sources.scratch import materialize

# Keys with more rows than this are split into time slices for sorting.
HOT_KEY_ROWS = 20_000
# Maximum number of eight-byte slots in the event bitmap array.
MAX_SLOTS = 1 << 22
_SLOTS_PER_HOUR = 3


def asof_join(
    left: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each left row to the latest version of its key at or before `time_col`, with no lookback limit.

    Both sides must use the same key and time column names. Every other column of `versions` is looked up
    independently, skipping nulls; to keep several fields together, pack them into a struct. Timestamp
    ties resolve to the greatest value. Null keys never match, and all left rows are preserved.

    The inputs are unioned into one timeline to avoid join fan-out, and hot keys are split into time
    slices. Both inputs are scanned more than once, so materialize expensive ones first.
    """
    value_cols = [
        column for column in versions.columns if column not in (*keys, time_col)
    ]
    timeline = union_all(
        [
            left.withColumn("_is_probe", F.lit(True)),
            versions.dropna(subset=[*keys, time_col]).withColumn(
                "_is_probe", F.lit(False)
            ),
        ]
    )
    hot_key_flags = timeline.groupBy(*keys).agg(
        (F.count("*") > hot_key_rows).alias("_is_hot")
    )
    flagged = skew_join(
        timeline,
        materialize(hot_key_flags.where("_is_hot")),
        keys,
        "left",
        nulls_match=True,
    )
    time_slice = F.when(F.col("_is_hot"), period_number(time_col, SLICE_SECONDS))
    latest_values = {
        f"_latest_{col}": over_preceding_and_current(
            F.max, F.when(F.col(col).isNotNull(), F.struct(time_col, col))
        )
        for col in value_cols
    }
    filled = with_running_aggregates(
        flagged, keys, [time_col, "_is_probe"], time_slice, **latest_values
    )
    return filled.where("_is_probe").select(
        *left.columns, *(f"_latest_{col}.{col}" for col in value_cols)
    )


def build_event_minute_bitmaps(
    events: DataFrame, time_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a bitmap of the minutes that contain events, per key and hour, for use with `with_moment`."""
    minute_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _minute_of_hour(time_col)
    )
    return events.groupBy(*keys, hour_start(time_col).alias("_hour")).agg(
        F.bit_or(minute_bit).alias("_minutes")
    )


def with_moment(
    df: DataFrame, time_col: str, event_bitmaps: DataFrame, max_slots: int = MAX_SLOTS
) -> DataFrame:
    """Add a `moment` time bucket for pre-aggregating rows before comparing them with events.

    `time_col` is truncated to the hour, or failing that the minute, if the key has no event in that period,
    so all rows in a bucket fall on the same side of every event. Otherwise the exact timestamp is used.

    The bitmaps are hashed into an array sent to every task, so rows can be aggregated map-side.
    A hash collision only makes a bucket finer than necessary. If the array would need more than
    `max_slots` slots, the bitmaps are joined instead.
    """
    event_bitmaps = materialize(event_bitmaps)
    hour_keys = event_bitmaps.drop("_minutes").columns
    n_slots = _SLOTS_PER_HOUR * (event_bitmaps.count() + 256)
    df = df.withColumn("_hour", hour_start(time_col))
    if n_slots <= max_slots:
        slot = F.pmod(F.hash(*hour_keys), F.lit(n_slots))
        slot_bitmaps = union_all(
            [
                event_bitmaps.select(slot.alias("id"), "_minutes"),
                df.sparkSession.range(n_slots),
            ]
        )
        slot_bitmaps = slot_bitmaps.groupBy("id").agg(
            F.bit_or("_minutes").alias("bits")
        )
        bitmap_array = slot_bitmaps.agg(
            F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
        ).scalar()
        with_bitmaps = df.withColumn("_minutes", F.get(bitmap_array, slot))
    else:
        with_bitmaps = skew_join(df, event_bitmaps, hour_keys, "left")
    time_bucket = (
        F.when(F.col("_minutes").isNull(), F.col("_hour"))
        .when(
            F.getbit("_minutes", _minute_of_hour(time_col)) == 0,
            period_start(time_col, MINUTE),
        )
        .otherwise(F.col(time_col))
    )
    return with_bitmaps.withColumn("moment", time_bucket).drop("_hour", "_minutes")


def _minute_of_hour(time_col: str) -> Column:
    return F.pmod(period_number(time_col, MINUTE), F.lit(60)).cast("int")
