"""DataFrame helpers for filtering, unioning, deduplicating and counting rows."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Aggregate = Callable[[Column], Column]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition newly read input across all cores if it has too few partitions to keep most of them busy.

    This is worthwhile when parsing costs far more than shuffling. Large inputs aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given columns so that each is evaluated only once.

    Spark pushes a filter below a projection by inlining the column's expression, which would
    parse every value twice. Filters can't be pushed past the row-preserving generator added here.
    """
    for column in columns:
        df = df.withColumn(column, F.explode(F.array(column)))
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given computed columns, evaluating each only once."""
    return with_pushdown_barrier(df, *columns).dropna(subset=list(columns))


def deduplicate_by_first_column(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, dropping null keys and keeping the row that sorts first (nulls last).

    The result is independent of row order, and partial aggregation removes duplicates before the shuffle.
    """
    key, *value_cols = df.columns
    keyed = df.where(F.col(key).isNotNull())
    if not value_cols:
        return keyed.distinct()
    sort_exprs = [
        expr
        for column in value_cols
        for expr in (F.col(column).isNull(), F.col(column))
    ]
    deduplicated = keyed.groupBy(key).agg(F.min(F.struct(*sort_exprs)).alias("_least"))
    return deduplicated.select(key, *(f"_least.{column}" for column in value_cols))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Partial aggregation drops older rows before the shuffle."""
    value_cols = [column for column in df.columns if column not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def merge_totals(
    df: DataFrame, keys: Sequence[str], agg_funcs: Mapping[str, Aggregate]
) -> DataFrame:
    """Merge partial aggregates into one row per key, using each column's aggregate function."""
    return df.groupBy(*keys).agg(
        *(
            agg_func(F.col(column)).alias(column)
            for column, agg_func in agg_funcs.items()
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with one row-count column per table."""
    counts = union_all(df.agg(F.count("*").alias(name)) for name, df in tables.items())
    return counts.agg(*(F.max(name).alias(name) for name in tables))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings or numbers. Unlike `createDataFrame`, this starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
