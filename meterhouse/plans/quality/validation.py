"""Detect staged values that fail type conversion, before a core load turns them into nulls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import RejectedDataError
from meterhouse.functions.dates import DateFormat
from meterhouse.model.cleaning import cleaned, typed_columns
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.reshape import create_literal_df, union_all
from meterhouse.schemas import TABLE_COLUMNS, staged_name
from meterhouse.sources.warehouse import Warehouse

QUARANTINE = "quality.quarantined_rows"
VALIDATION_RESULTS = "quality.staging_verdicts"


def faulty_rows(
    staged: DataFrame, table: str, spellings: Sequence[DateFormat] = ()
) -> DataFrame:
    """Return rows that violate a cleaning rule, each as a JSON `record` with its violations in `faults`."""
    rules = typed_columns(table)
    parsed_columns = {
        column: cleaned(table, column, spellings=tuple(spellings)) for column in rules
    }
    is_invalid = {
        column: rule.is_fault(F.col(column), parsed_columns[column])
        for column, rule in rules.items()
    }
    violations = [
        F.when(
            is_invalid[column],
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).alias("bad_value"),
                F.lit(rule.blocking).alias("blocking"),
                F.lit(f"no readable {rule.form}").alias("reason"),
            ),
        )
        for column, rule in rules.items()
    ]
    return staged.where(F.array_contains(F.array(*is_invalid.values()), True)).select(
        F.lit(staged_name(table)).alias("table_name"),
        F.to_json(F.struct(*staged.columns), {"ignoreNullFields": "false"}).alias(
            "record"
        ),
        F.array_compact(F.array(*violations)).alias("faults"),
    )


def count_invalid_values(quarantine: DataFrame) -> DataFrame:
    """Count the output of `faulty_rows` by table, column and invalid value."""
    violations = quarantine.select("table_name", F.inline("faults"))
    return violations.groupBy("table_name", "column_name", "bad_value", "blocking").agg(
        F.count("*").alias("row_count")
    )


def compute_validation_results(
    quarantine: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return one result per table: `fail` if any row has a blocking violation, otherwise `pass`."""
    counts = quarantine.groupBy("table_name").agg(
        F.count("*").alias("faulty_rows"),
        F.count_if(F.array_contains("faults.blocking", True)).alias("blocking_rows"),
    )
    table_names = create_literal_df(
        quarantine.sparkSession,
        [(staged_name(table),) for table in tables],
        "table_name string",
    )
    status = F.when(F.col("blocking_rows") > 0, "fail").otherwise("pass")
    return (
        table_names.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn("verdict", status)
    )


def write_validation_results(
    staged_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    spellings: Sequence[DateFormat] = (),
) -> DataFrame:
    """Overwrite `QUARANTINE` and `VALIDATION_RESULTS` for tables with typed columns; return the quarantined rows."""
    invalid_rows = union_all(
        faulty_rows(df, table, spellings) for table, df in staged_tables.items()
    )
    quarantine = warehouse.table(QUARANTINE).replace(invalid_rows)
    warehouse.table(VALIDATION_RESULTS).replace(
        compute_validation_results(quarantine, list(staged_tables))
    )
    return quarantine


def require_valid(
    staged_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    spellings: Sequence[DateFormat],
) -> None:
    """Validate the tables and raise `RejectedDataError` if any of them fails."""
    tables_to_validate = {
        table: df for table, df in staged_tables.items() if typed_columns(table)
    }
    if not tables_to_validate:
        return
    write_validation_results(tables_to_validate, warehouse, spellings)
    failed_tables = sorted(
        row.table_name
        for row in warehouse.read(VALIDATION_RESULTS)
        .where("verdict = 'fail'")
        .collect()
    )
    if failed_tables:
        raise RejectedDataError(
            f"blocking values in {', '.join(failed_tables)}; {QUARANTINE} has the rows"
        )


def validate_staging(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report staged values that fail type conversion, quarantine their rows and record pass/fail per table."""
    fleet = open_fleet(spark, source, warehouse)
    staged_tables = fleet.staged_for_load(
        [table for table in TABLE_COLUMNS if typed_columns(table)]
    )
    return count_invalid_values(
        write_validation_results(staged_tables, fleet.warehouse)
    )
