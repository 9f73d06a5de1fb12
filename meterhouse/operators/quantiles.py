"""Exact percentiles for groups that are too large to process in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_join


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    bucket_width: float,
) -> DataFrame:
    """Compute each named percentile: the smallest value with at least that percentage of its group at or below it.

    `weight_col` holds the frequency of each value in each group; null values are ignored.
    A histogram locates the buckets containing the percentiles, and only those buckets are
    sorted. `counts` is read twice, so materialize it first if it is expensive to compute.
    """
    bucketed = counts.where(F.col(value_col).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(value_col) / bucket_width)
    )
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_size = F.col("_size")
    count_below = F.col("_below")
    total = F.col("_total")
    histogram = bucketed.groupBy(*keys, "_bucket").agg(F.sum(weight_col).alias("_size"))
    histogram = histogram.withColumns(
        {
            "_below": F.sum(bucket_size).over(
                group_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - bucket_size,
            "_total": F.sum(bucket_size).over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    contains_percentile = F.exists(
        F.lit(list(percentiles.values())),
        lambda percent: (total * percent).between(
            count_below * 100, (count_below + bucket_size) * 100
        ),
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    candidates = skew_join(
        bucketed,
        histogram.where(contains_percentile),
        [*keys, "_bucket"],
        nulls_match=True,
    )
    ranked = candidates.withColumn(
        "_rank", count_below + F.sum(weight_col).over(bucket_window)
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(F.col("_rank") * 100 >= total * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
