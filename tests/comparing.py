"""Test helpers for comparing Spark results with reference SQL and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(source: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `source`."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(source: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `source`."""
    return pa.table(connect(source).sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns, types and rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} instead of {_columns(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def at(iso_string: str) -> datetime:
    """Parse an ISO timestamp for comparison with the naive UTC datetimes from `collect_rows`."""
    return datetime.fromisoformat(iso_string)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return str(data_type).partition("[")[0].removeprefix("large_")


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error can't change how rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]
