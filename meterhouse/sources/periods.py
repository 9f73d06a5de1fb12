"""Time-range filters for partition pruning and data skipping on stored tables."""

from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import DAY, MINUTE, period_number

# Timestamped tables are partitioned by the day column and use the minute column for file skipping.
DAY_COLUMN = "utc_day"
MINUTE_COLUMN = "utc_minute"

# Spark's folder name for a null partition value.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EPOCH = date(1970, 1, 1)
_VALID_EPOCH_DAYS = range((date.min - _EPOCH).days, (date.max - _EPOCH).days + 1)
# Maximum ranges per filter. Above this, ranges are merged across the shortest gaps, which are then read too.
_MAX_RANGES = 64


class PartitionFilter(NamedTuple):
    """The partition folders (`days`) to read and the half-open ranges of `minutes` to select from them."""

    days: frozenset[str]
    minutes: list[tuple[int, int]]

    def condition(self) -> Column:
        """Build a predicate that can skip whole files and pages using Parquet statistics."""
        range_predicates = [
            f"{MINUTE_COLUMN} >= {start} AND {MINUTE_COLUMN} < {end}"
            for start, end in self.minutes
        ]
        null_predicate = (
            f"{MINUTE_COLUMN} IS NULL"
            if f"{DAY_COLUMN}={_NULL_DAY_PARTITION}" in self.days
            else "false"
        )
        return F.expr(" OR ".join([*range_predicates, null_predicate]))


def build_partition_filter(
    df: DataFrame, *timestamps: Column | str, seconds: int = DAY
) -> PartitionFilter:
    """Build a `Table.read` filter for the periods containing `timestamps`. Its size is bounded by time span, not row count.

    The period length, `seconds`, must be whole minutes and divide a day evenly. Extra whole periods may be read.
    """
    period_col = F.explode(
        F.array(*(period_number(timestamp, seconds) for timestamp in timestamps))
    )
    periods = [period for (period,) in df.select(period_col).distinct().collect()]
    period_minutes = seconds // MINUTE
    starts = sorted(period * period_minutes for period in periods if period is not None)
    gap_indices = [
        i for i in range(1, len(starts)) if starts[i] > starts[i - 1] + period_minutes
    ]
    split_indices = sorted(
        sorted(gap_indices, key=lambda i: starts[i - 1] - starts[i])[: _MAX_RANGES - 1]
    )
    ranges = [
        (starts[first], starts[end - 1] + period_minutes)
        for first, end in pairwise([0, *split_indices, len(starts)])
        if starts
    ]
    days = [
        _EPOCH + timedelta(epoch_day)
        for epoch_day in {start * MINUTE // DAY for start in starts}
        if epoch_day in _VALID_EPOCH_DAYS
    ]
    return PartitionFilter(
        frozenset(
            f"{DAY_COLUMN}={day}"
            for day in days + [_NULL_DAY_PARTITION] * (None in periods)
        ),
        ranges,
    )
