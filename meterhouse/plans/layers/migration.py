"""Load data with schema drift (extra columns) or legacy date formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import DateFormat, detect_date_format
from meterhouse.model.cleaning import cleaned, typed_columns
from meterhouse.operators.reshape import create_literal_df, union_all
from meterhouse.plans.layers.refresh import run_layers
from meterhouse.plans.layers.staging import load_exports
from meterhouse.schemas import TABLE_COLUMNS
from meterhouse.sources.exports import open_exports
from meterhouse.sources.landing import to_source_column_name
from meterhouse.sources.scratch import releasing_scratch
from meterhouse.sources.warehouse import Warehouse

# Date formats used by legacy systems.
LEGACY_DATE_FORMATS = (
    DateFormat("year_first", "yyyy/M/d"),
    DateFormat("day_name", "d MMM yyyy"),
    DateFormat("name_day", "MMM d, yyyy"),
    DateFormat("dotted", "d.M.yyyy"),
)

_EXTRA_VALUES_SCHEMA = (
    "table_name string, column_name string, record_id string, extra_value string"
)


def unpivot_extra_columns(core_df: DataFrame, table: str) -> DataFrame:
    """Return one row per value in a core table's extra columns, labelled with the source column name."""
    extra_columns = [
        column for column in core_df.columns if column not in TABLE_COLUMNS[table]
    ]
    if not extra_columns:
        return create_literal_df(core_df.sparkSession, [], _EXTRA_VALUES_SCHEMA)
    entries = F.map_from_arrays(
        F.lit([to_source_column_name(name) for name in extra_columns]),
        F.array(*extra_columns),
    )
    record_id = F.col(TABLE_COLUMNS[table][0]).alias("record_id")
    entry = F.explode(entries).alias("column_name", "extra_value")
    return core_df.select(F.lit(table).alias("table_name"), entry, record_id)


def profile_date_parsing(
    staged: DataFrame, table: str, column: str, spellings: tuple[DateFormat, ...]
) -> DataFrame:
    """Return each distinct string in a staged date column with its detected format, parsed value and row count."""
    return (
        staged.groupBy(column)
        .count()
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("staged_text"),
            detect_date_format(F.col(column), spellings).alias("spelling"),
            cleaned(table, column, spellings=spellings)
            .cast("timestamp_ntz")
            .alias("core_value"),
            F.col("count").alias("row_count"),
        )
    )


@releasing_scratch
def carry_extra_columns(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load a delivery into staging and core, preserving extra columns, and return the values in those columns."""
    target = Warehouse(spark, warehouse)
    run_layers(target, source, ["staging", "core"], extra_columns=True)
    values = union_all(
        unpivot_extra_columns(target.core(table).read(), table)
        for table in TABLE_COLUMNS
    )
    return values.groupBy("table_name", "column_name", "record_id", "extra_value").agg(
        F.count("*").alias("row_count")
    )


@releasing_scratch
def migrate_legacy_exports(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    spellings: Sequence[DateFormat] = LEGACY_DATE_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite staging and core with legacy exports, and report how each date was parsed.

    Rejected records and parse errors are reported as in any load. With `strict`, a date that matches
    no format, like any other blocking error, aborts the load before any core table is overwritten.
    """
    target, spellings = Warehouse(spark, warehouse), tuple(spellings)
    load_exports(open_exports(spark, source), target, replace_all=True)
    run_layers(target, layers=["core"], spellings=spellings, strict=strict)
    return union_all(
        profile_date_parsing(target.staged(table).read(), table, column, spellings)
        for table in TABLE_COLUMNS
        for column, rule in typed_columns(table).items()
        if rule.form == "date"
    )
