"""Equi-joins that distribute skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns that may be skewed on the left.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on their partitioning. A plain join with a table just
    grouped by the join key doesn't qualify, so one task gets the hot key. Null-safe equality shuffles
    on expressions derived from the keys, so it always qualifies. Small sides are still auto-broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_right_{key}" for key in keys}
    aliased_right = (
        right if nulls_match else right.dropna(subset=keys)
    ).withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(aliased_right, join_conditions, how).drop(*key_aliases.values())


def left_join_skewed_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a left join on a key that may be skewed on the right.

    AQE can split the right side of an inner join but not of a left join, so this runs an inner
    join and adds the unmatched left rows separately.
    """
    unmatched = skew_join(left, right.select(key).distinct(), key, "left_anti")
    return skew_join(left, right, key).unionByName(unmatched, allowMissingColumns=True)
