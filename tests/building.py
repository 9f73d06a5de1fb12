"""Test helpers for building small inputs and injecting failures."""

import random
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.schemas import INPUT_SCHEMAS
from meterhouse.sources.folders import Folder


def create_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, treating naive datetimes as UTC."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def append_source_file(
    source: Path | str, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(
        _to_arrow_table(INPUT_SCHEMAS[table_name], rows), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_source(source: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to `source` and return its path. Unspecified tables are empty."""
    for table_name in INPUT_SCHEMAS:
        append_source_file(source, table_name, tables.get(table_name, []))
    return str(source)


def write_files(base_dir: Path, files: dict[str, bytes]) -> str:
    """Write the given files under `base_dir` and return its path."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


def generate_rounding_ties() -> list[list[Decimal]]:
    """Generate groups of decimals (scale 10 to 15) whose sum or mean is a rounding tie or off by one in the last digit."""
    rng = random.Random(4)
    groups = [
        list(
            map(
                Decimal,
                ["0.0169632780", "0.1591543771", "0.0151443405", "0.6201880044"],
            )
        )
    ]
    for scale in list(range(10, 16)) * 60:
        values = [
            Decimal(rng.randrange(-(10**scale), 10**scale) // 8).scaleb(-scale)
            for _ in range(3)
        ]
        total = rng.choice([Decimal("0.00005"), Decimal("0.02")]) * rng.randrange(
            -15, 16, 2
        )
        groups.append(
            [
                *values,
                total - sum(values) + Decimal(rng.choice([-1, 0, 0, 1])).scaleb(-scale),
            ]
        )
    return groups


def reading(
    device_id, timestamp, metric="Power_Usage", value="1", reading_id="r", unit=None
) -> tuple:
    """Build a staged reading row."""
    return reading_id, device_id, timestamp, metric, value, unit


def device(device_id, room_id, model="plug") -> tuple:
    """Build a staged device row."""
    return device_id, room_id, None, model, None, None, "Online"


def room(room_id, property_id="P1", area="100") -> tuple:
    """Build a staged room row."""
    return room_id, property_id, "Hall", "0", area, "Z1"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_read_and_shuffle_row_counts(spark: SparkSession) -> tuple[int, int]:
    """Return the session's cumulative counts of rows read from files and rows written to shuffles."""
    counters = _get_task_counters(spark)
    return (
        counters["recordsRead"].getCount(),
        counters["shuffleRecordsWritten"].getCount(),
    )


def get_shuffle_bytes_written(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle bytes written."""
    return _get_task_counters(spark)["shuffleBytesWritten"].getCount()


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Make the enclosed job fail after writing the table's data files but before committing them."""
    original_write_note = Folder.write_note

    def failing_write_note(folder: Folder, name: str, content: dict) -> None:
        if f"/{table.replace('.', '/')}/" in folder.path:
            raise OSError("stopped for the test")
        original_write_note(folder, name, content)

    with mock.patch.object(Folder, "write_note", failing_write_note), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def _get_task_counters(spark: SparkSession) -> Mapping:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return (
        context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
        .getCounters()
    )


def _to_arrow_table(schema: StructType, rows: Sequence[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
