"""Read CSV and JSON landing files as one row per file, then validate and parse them on the executors.

A delivery consists of many small files, each accepted or rejected as a whole. For bulk exports that
are too large for one task, use `meterhouse.sources.exports` instead.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import MissingInputError, RejectedDataError
from meterhouse.functions.csv_text import (
    MISSING_VALUE_TOKENS,
    has_unclosed_quote,
    split_fields,
    split_records,
)
from meterhouse.functions.json_text import (
    keys_of_objects,
    member_value,
    extract_object_members,
    parse_json_objects,
)
from meterhouse.functions.reuse import built_once
from meterhouse.functions.text import null_if_in
from meterhouse.operators.reshape import spread, union_all
from meterhouse.schemas import (
    ALERTS,
    TABLE_COLUMNS,
    INPUT_SCHEMAS,
    JSON_NULL_TEXT,
    LINEAGE_COLUMNS,
    READINGS,
    staged_name,
)
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import read_input, require_columns
from meterhouse.sources.listing import read_files_recursively
from meterhouse.sources.tables import RESERVED_COLUMNS

JSON_TABLES = (READINGS, ALERTS)
CSV_TABLES = tuple(table for table in TABLE_COLUMNS if table not in JSON_TABLES)

# Expected file name for each table. Names must match exactly; other files are ignored.
MANIFEST = {
    table: f"{table}.json" if table in JSON_TABLES else f"{table}.csv"
    for table in TABLE_COLUMNS
}

# Exceeding this many extra columns is treated as an upstream error, such as values used as keys.
MAX_EXTRA_COLUMNS = 2000

_FILE_COLUMNS = ("file_id", "folder", "file_name")
_NOT_UTF8_ERROR = "not UTF-8 text"


def read_landing_files(spark: SparkSession, source: str) -> DataFrame:
    """Read landing files as `file_id, folder, file_name, content`.

    `source` is a Parquet table with that schema, a folder containing it as `landing_files.parquet`, or
    a folder of raw files, which is read recursively.
    """
    location = Folder(spark, source)
    if not location.exists():
        raise MissingInputError(f"the source {location.path} is missing")
    if location.path.endswith(".parquet"):
        return spread(
            require_columns(
                spark.read.parquet(source), INPUT_SCHEMAS["landing_files"].names, source
            )
        )
    if (location / "landing_files.parquet").exists():
        return spread(read_input(spark, source, "landing_files"))
    return read_files_recursively(location, MANIFEST.values()).select(
        F.xxhash64("folder", "file_name").alias("file_id"), "*"
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse the manifest's CSV files into `table_name, problem, header, records`.

    `records` holds an array of fields per record, in the file's header order, with missing-value
    tokens converted to null. Invalid files have a `problem` and null `header` and `records`.
    """
    lines = F.col("lines")
    header = F.col("header")
    records = F.col("records")
    parsed = (
        _filter_files_by_table(files, CSV_TABLES)
        .withColumn("lines", split_records(F.col("content")))
        .withColumn("header", split_fields(F.get(lines, 0)))
        .withColumn(
            "records", F.transform(F.slice(lines, 2, F.size(lines)), split_fields)
        )
    )
    parse_error = (
        F.when(~F.is_valid_utf8("content"), _NOT_UTF8_ERROR)
        .when(header.isNull(), "no header")
        .when(has_unclosed_quote(F.try_element_at(lines, F.lit(-1))), "unclosed quote")
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated header name")
        .when(
            F.exists(records, lambda fields: F.size(fields) > F.size(header)),
            "record longer than the header",
        )
    )
    normalized_records = F.transform(
        records,
        lambda fields: F.transform(
            fields, lambda field: null_if_in(field, MISSING_VALUE_TOKENS)
        ),
    )
    return _select_parsed_columns(
        parsed.withColumn("problem", parse_error), header, normalized_records
    )


def parse_json_files(
    files: DataFrame, table: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse a table's JSON files into the same schema as `parse_csv_files`.

    Each entry of `records` has the table's columns followed by `extra_columns`. An extra column is
    null if its key never occurs in the file. `header` lists the keys that do occur.
    """
    content = F.col("content")
    objects = F.col("objects")
    header = F.col("header")
    parse_error = F.when(~F.is_valid_utf8(content), _NOT_UTF8_ERROR).when(
        objects.isNull(), "not one valid JSON array of objects"
    )
    records = F.transform(
        objects,
        lambda item: F.array(
            *(
                F.coalesce(item[column], F.lit(JSON_NULL_TEXT))
                for column in TABLE_COLUMNS[table]
            )
        ),
    )

    def append_extra_fields(fields: Column, members: Column) -> Column:
        def get_value(key: Column) -> Column:
            return F.when(
                F.array_contains(header, key),
                F.coalesce(member_value(members, key), F.lit(JSON_NULL_TEXT)),
            )

        return F.concat(fields, F.transform(F.lit(list(extra_columns)), get_value))

    if extra_columns:
        has_extra_columns = F.arrays_overlap(header, F.lit(list(extra_columns)))
        members = F.when(has_extra_columns, extract_object_members(content)).otherwise(
            F.array()
        )
        records = F.zip_with(records, members, append_extra_fields)
    parsed = _filter_files_by_table(files, [table]).withColumns(_json_columns(table))
    return _select_parsed_columns(
        parsed.withColumn("problem", parse_error), header, records
    )


def parse_files(
    files: DataFrame, columns_by_table: Mapping[str, Sequence[str]] = TABLE_COLUMNS
) -> DataFrame:
    """Parse the given tables' files, aligning `records` to `columns_by_table` (declared columns, then extras)."""
    positions = F.transform(
        expected_columns(columns_by_table),
        lambda column: F.array_position("header", column).cast("int") - 1,
    )
    aligned_records = F.transform(
        "records",
        lambda fields: F.transform("places", lambda position: F.get(fields, position)),
    )
    extra_columns = {
        table: columns_by_table[table][len(TABLE_COLUMNS[table]) :]
        for table in JSON_TABLES
        if table in columns_by_table
    }
    parsed_dfs = [
        parse_json_files(files, table, keys) for table, keys in extra_columns.items()
    ]
    if set(columns_by_table) & set(CSV_TABLES):
        csv_files = parse_csv_files(_filter_files_by_table(files, columns_by_table))
        parsed_dfs.append(
            csv_files.withColumn("places", positions)
            .withColumn("records", aligned_records)
            .drop("places")
        )
    return union_all(parsed_dfs)


def discover_columns(
    files: DataFrame, tables: Collection[str]
) -> dict[str, tuple[str, ...]]:
    """Return each table's declared columns, followed by the sorted extra columns found in its valid files."""
    parsed = parse_files(files, {table: TABLE_COLUMNS[table] for table in tables})
    extra_columns_df = parsed.select(
        "file_name", F.explode_outer(F.array_except("header", expected_columns()))
    ).dropna()
    extra_columns = sorted(
        extra_columns_df.distinct().limit(MAX_EXTRA_COLUMNS + 1).collect()
    )
    if len(extra_columns) > MAX_EXTRA_COLUMNS:
        raise RejectedDataError(
            f"the delivery has more than {MAX_EXTRA_COLUMNS} extra columns"
        )
    return {
        table: (
            *TABLE_COLUMNS[table],
            *(
                column
                for file_name, column in extra_columns
                if file_name == MANIFEST[table]
            ),
        )
        for table in tables
    }


def stored_name(column: str) -> str:
    """Encode a source column name for storage.

    Spark is case-insensitive and treats dots as field access, so everything except lowercase letters,
    digits and non-leading underscores is percent-encoded. Reserved or empty names get a `%` suffix.
    """
    if column in ("", *RESERVED_COLUMNS, *LINEAGE_COLUMNS):
        return f"{column}%"
    return re.sub(
        r"\A_|[^a-z0-9_]+",
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        column,
    )


def to_source_column_name(column: str) -> str:
    """Decode a column name produced by `stored_name`."""
    return unquote(column.removesuffix("%"))


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record, with a 1-based `record_no` and its `fields`.

    A file with no records produces one row in which both are null.
    """
    records = parsed.select(
        "*", F.posexplode_outer("records").alias("record_no", "fields")
    ).drop("records")
    return records.withColumn("record_no", (F.col("record_no") + 1).cast("long"))


def expected_columns(
    columns_by_table: Mapping[str, Sequence[str]] = TABLE_COLUMNS,
) -> Column:
    """Look up a manifest file's expected columns by `file_name`."""
    columns_by_file = json.dumps(
        {MANIFEST[table]: names for table, names in columns_by_table.items()}
    )
    return F.from_json(F.lit(columns_by_file), "map<string, array<string>>")[
        F.col("file_name")
    ]


@built_once
def _json_columns(table: str) -> dict[str, Column]:
    return {
        "objects": parse_json_objects(F.col("content"), TABLE_COLUMNS[table]),
        "header": keys_of_objects(F.col("content")),
    }


def _filter_files_by_table(files: DataFrame, tables: Collection[str]) -> DataFrame:
    return files.where(F.col("file_name").isin([MANIFEST[table] for table in tables]))


def _select_parsed_columns(
    files: DataFrame, header: Column, records: Column
) -> DataFrame:
    is_valid = F.col("problem").isNull()
    return files.select(
        *_FILE_COLUMNS,
        F.concat(F.lit(staged_name("")), F.substring_index("file_name", ".", 1)).alias(
            "table_name"
        ),
        "problem",
        F.when(is_valid, header).alias("header"),
        F.when(is_valid, records).alias("records"),
    )
