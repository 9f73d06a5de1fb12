"""Running min, max and sum per key, without sorting all of a key's rows in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import MINUTE
from meterhouse.operators.reshape import Aggregate, union_all

# Default time slice length. It splits even a one-hour burst from a hot key across many tasks,
# while a year of data for that key still produces only about half a million summary rows.
SLICE_SECONDS = MINUTE


class RunningAggregate(NamedTuple):
    """Specification of a running `F.min`, `F.max` or `F.sum` over preceding or following rows."""

    aggregate: Aggregate
    value: Column
    backwards: bool
    inclusive: bool

    def over(
        self,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        leading: Sequence[Column] = (),
    ) -> Column:
        """Build the window expression. `leading` sorts before `order_cols` and is never reversed."""
        # Growing frames take linear time and shrinking frames quadratic, so reverse the sort for following rows.
        window = Window.partitionBy(*partition_cols).orderBy(
            *leading, *map(F.desc if self.backwards else F.asc, order_cols)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def over_preceding(agg_func: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over preceding rows. The max of a struct with the timestamp first gives the previous row."""
    return RunningAggregate(agg_func, value, backwards=False, inclusive=False)


def over_preceding_and_current(agg_func: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over preceding rows and the current row."""
    return RunningAggregate(agg_func, value, backwards=False, inclusive=True)


def over_following(agg_func: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over following rows."""
    return RunningAggregate(agg_func, value, backwards=True, inclusive=False)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_key: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and ordered by `order_cols`.

    `slice_key` must be non-decreasing in that order, e.g. a timestamp truncated to the hour. Each
    slice is sorted independently and seeded from a summary with one row per slice. This reads `rows`
    twice, so materialize it first if it is expensive to compute. A key whose slice is always null
    is sorted in one task; pass None when the date range bounds the row count of every key.
    """
    if slice_key is None:
        return rows.withColumns(
            {name: spec.over(keys, order_cols) for name, spec in aggregates.items()}
        )

    # Put the slice first: sorting is fastest when the first column differs, and ids share a prefix.
    sliced = rows.withColumn("_slice", slice_key)
    partition_cols = ["_slice", *keys]
    carry_cols = {name: f"_carry_{name}" for name in aggregates}
    summaries = sliced.dropna(subset="_slice").groupBy(*partition_cols)
    summaries = summaries.agg(
        (F.count("*") > 0).alias("_is_summary"),
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()),
    )
    # A key has few enough summary rows for one task. If `keys` is empty, the flag is the only partition key.
    summary_keys = [*keys, "_is_summary"]
    seed_rows = summaries.select(
        "_slice",
        *summary_keys,
        *(
            spec._replace(value=F.col(name), inclusive=False)
            .over(summary_keys, ["_slice"])
            .alias(carry_cols[name])
            for name, spec in aggregates.items()
        ),
    )
    # Each slice starts with a seed row holding the aggregate of all preceding (or following) slices.
    is_data_row = F.col("_is_summary").isNull()
    seeded_specs = {
        name: spec._replace(
            value=F.when(is_data_row, spec.value).otherwise(F.col(carry_cols[name]))
        )
        for name, spec in aggregates.items()
    }
    combined = union_all([sliced, seed_rows]).withColumns(
        {
            name: spec.over(partition_cols, order_cols, leading=[F.desc("_is_summary")])
            for name, spec in seeded_specs.items()
        }
    )
    return combined.where(is_data_row).drop(
        "_slice", "_is_summary", *carry_cols.values()
    )
