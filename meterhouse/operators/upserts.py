"""Upsert helpers for late, out-of-order and duplicate change records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import get_latest_rows


def get_latest_unapplied_changes(
    changes: DataFrame,
    target: DataFrame,
    key: str,
    order_cols: Sequence[str],
    recalled: Sequence[str] = (),
) -> DataFrame:
    """Return the latest change per key by `order_cols`, unless the target row is at least as recent.

    Target rows store the `order_cols` of the change that wrote them; rows where these are null are
    treated as older than any change. The `replaced` struct holds the target row's `order_cols` and
    `recalled` columns, and is null for a new key.
    """
    matched = skew_join(
        target.select(key, *order_cols, *recalled),
        changes.select(key).distinct(),
        key,
        "left_semi",
    )
    existing = matched.groupBy(key).agg(
        F.max(F.struct(*order_cols, *recalled)).alias("replaced")
    )
    target_version = F.struct(
        *(F.col("replaced")[column].alias(column) for column in order_cols)
    )
    return (
        get_latest_rows(changes, [key], order_cols)
        .join(existing, key, "left")
        .where(F.struct(*order_cols) > target_version)
    )


def with_missing_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add any missing columns from `column_types` as typed nulls."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in existing_cols
        }
    )
