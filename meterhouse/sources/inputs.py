"""Read input tables from a source folder, where each is a file or folder named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MissingInputError
from meterhouse.schemas import INPUT_SCHEMAS
from meterhouse.sources.folders import Folder


def read_input(
    spark: SparkSession, source: str, name: str, *, checked: bool = False
) -> DataFrame:
    """Read an input table's declared columns, raising `MissingInputError` if the table is missing.

    Missing columns are read as null. With `checked` they raise instead, at the cost of a small Spark job.
    """
    schema = INPUT_SCHEMAS[name]
    path = _require_input_path(spark, source, name).path
    if checked:
        return require_columns(spark.read.parquet(path), schema.names, name)
    return spark.read.schema(schema).parquet(path)


def read_input_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    _require_input_path(spark, source, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{Folder(spark, source).path}/{{{name}.parquet}}")


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Select `columns`, or raise a `MissingInputError` listing those that are missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingInputError(f"table {table} lacks the columns {', '.join(missing)}")
    return df.select(*columns)


def _require_input_path(spark: SparkSession, source: str, name: str) -> Folder:
    location = Folder(spark, source) / f"{name}.parquet"
    if not location.exists():
        raise MissingInputError(f"table {name} is missing: there is no {location.path}")
    return location
