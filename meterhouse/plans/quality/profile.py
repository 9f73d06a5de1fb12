"""Column profiling for staging tables, before cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.text import strip
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.reshape import create_literal_df, union_all
from meterhouse.schemas import TABLE_COLUMNS, JSON_NULL_TEXT, staged_name
from meterhouse.sources.scratch import materialize
from meterhouse.sources.sizing import bounded_tasks


def profile_string_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank and padded counts, maximum length and mode for each column of all-string tables.

    Each table is scanned once. Frequencies are computed first, so each distinct value is inspected once.
    """
    unpivoted_dfs, column_metadata = [], []
    for table, df in tables.items():
        # Encode each (table, column) pair as an integer to keep the shuffled rows narrow.
        exploded = df.select(F.posexplode(F.array(*df.columns)).alias("place", "value"))
        unpivoted_dfs.append(
            exploded.select(
                (F.col("place") + len(column_metadata)).alias("column_no"), "value"
            )
        )
        column_metadata += [
            (index, table, column)
            for index, column in enumerate(df.columns, len(column_metadata))
        ]
    value = F.col("value")
    stripped = F.col("stripped")
    frequency = F.col("frequency")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency))

    profiles = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("frequency"))
        .withColumn("stripped", strip(value))
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == JSON_NULL_TEXT).alias("none_count"),
            count_rows_where(stripped == "").alias("blank_count"),
            count_rows_where((stripped != "") & (stripped != value)).alias(
                "padded_count"
            ),
            F.max(F.length(value)).cast("long").alias("max_length"),
            F.min(
                F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
            ).alias("top"),
        )
    )
    with bounded_tasks(
        profiles.sparkSession, union_all(df.select() for df in tables.values()).count()
    ):
        profiles = materialize(profiles)
    metadata_df = create_literal_df(
        profiles.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string",
    )
    count_columns = [
        "row_count",
        "null_count",
        "none_count",
        "blank_count",
        "padded_count",
    ]
    return (
        metadata_df.join(profiles, "column_no", "left")
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.rarity")}
        )
        .fillna(0, [*count_columns, "top_count"])
        .drop("column_no", "top")
    )


def profile_staging(spark: SparkSession, source: str) -> DataFrame:
    """Profile every staging column for missing, blank and padded values, maximum length and mode."""
    fleet = open_fleet(spark, source)
    return profile_string_columns(
        {staged_name(table): fleet.staged(table) for table in TABLE_COLUMNS}
    )
