"""Read bulk CSV and JSON exports as strings.

CSV and JSON Lines files of any size are split across tasks, unless their compression codec is not splittable.
"""

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import MissingInputError, RejectedDataError
from meterhouse.functions.json_text import UNLIMITED_PARSER_OPTIONS
from meterhouse.operators.reshape import create_literal_df, spread, union_all
from meterhouse.schemas import TABLE_COLUMNS, JSON_NULL_TEXT, build_string_schema
from meterhouse.sources.export_records import parse_csv_records, parse_json_records
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import read_input
from meterhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Matches export file names, with an optional extension for the compression codecs Spark supports.
_EXPORT_NAME_PATTERN = re.compile(
    rf"({'|'.join(TABLE_COLUMNS)})\.(csv|jsonl|json)(\.(gz|bz2|deflate|lz4|snappy|zst))?"
)


class Exports(NamedTuple):
    """Export inputs: `lines` from all CSV and JSON Lines files, and (table, path) pairs for JSON `arrays`."""

    lines: DataFrame
    arrays: Sequence[tuple[str, str]] = ()

    def records(self) -> DataFrame:
        """Return each record with its `table`, source file, `line_id`, and `fields` in table column order.

        Malformed records have the error in `problem` and their raw text in `record`.
        """
        export_names = [
            f"{table}.{extension}"
            for table in TABLE_COLUMNS
            for extension in ("csv", "jsonl")
        ]
        file_name = F.col("file_name")
        table = F.substring_index("file_name", ".", 1)
        found_names = dict(
            self.lines.groupBy(F.when(file_name.isin(export_names), file_name))
            .agg(F.min(file_name))
            .collect()
        )
        if None in found_names:
            log.warning(
                "skipped the files that are no export, such as %s", found_names[None]
            )

        columns_by_table = F.create_map(
            *(
                F.lit(item)
                for table_name, columns in TABLE_COLUMNS.items()
                for item in (table_name, ",".join(columns))
            )
        )
        aligned_fields = F.transform(
            F.split(columns_by_table[table], ","), _get_csv_field
        )
        csv_lines = self.lines.where(
            file_name.isin(export_names) & file_name.endswith(".csv")
        )
        record_dfs = [
            parse_csv_records(csv_lines)
            .withColumn("fields", aligned_fields)
            .drop("header")
        ]
        for table_name in (
            table_name
            for table_name in TABLE_COLUMNS
            if f"{table_name}.jsonl" in found_names
        ):
            record_dfs.append(
                parse_json_records(
                    self.lines.where(file_name == f"{table_name}.jsonl"),
                    TABLE_COLUMNS[table_name],
                )
            )
        for table_name, path in self.arrays:
            df = cast_columns_to_string(
                read_json_export(
                    self.lines.sparkSession,
                    path,
                    TABLE_COLUMNS[table_name],
                    arrays=True,
                ),
                JSON_NULL_TEXT,
            )
            record_dfs.append(
                df.select(
                    F.lit(f"{table_name}.json").alias("file_name"),
                    F.array(*df.columns).alias("fields"),
                )
            )
        return union_all(record_dfs).withColumns(
            {"table": table, "record": F.when(F.isnotnull("problem"), F.col("record"))}
        )


def open_exports(spark: SparkSession, source: str) -> Exports:
    """The exports in a folder, as `<table>.csv`, `.jsonl` (lines) or `.json` (arrays), or as `export_lines.parquet`.

    Each may be a single file or a folder of parts, and be compressed. Other entries are reported and skipped.
    """
    folder = Folder(spark, source)
    if not folder.exists():
        raise MissingInputError(f"the source {folder.path} is missing")
    if (folder / "export_lines.parquet").exists():
        return Exports(spread(read_input(spark, source, "export_lines")))
    line_dfs = [
        create_literal_df(
            spark, [], "folder string, file_name string, line_id long, line string"
        )
    ]
    arrays = []
    for name in folder.names():
        match = _EXPORT_NAME_PATTERN.fullmatch(name)
        path = (folder / name).path
        if not match:
            log.warning("skipped %s, which is no export", path)
        elif match[2] == "json":
            arrays.append((match[1], path))
        else:
            line_dfs.append(read_lines(spark, path, f"{match[1]}.{match[2]}"))
    return Exports(union_all(line_dfs), arrays)


def read_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read numbered lines from a text file or folder of parts, tagged with `file_name` and each part's path as `folder`."""
    # Order by the split's byte offset in the file, then by row number within the task.
    offset = F.col("_metadata.file_block_start").cast("decimal(19,0)")
    line_id = offset * 2**33 + F.monotonically_increasing_id() % 2**33
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("folder"),
        F.lit(file_name).alias("file_name"),
        line_id.alias("line_id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return materialize(lines)


def read_csv_export(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV with a header as strings, preserving whitespace and converting missing-value tokens to null.

    Fields are matched by name to `columns`, which defaults to the first file's header. Raises
    `RejectedDataError` if a record is truncated or has more fields than its header.
    """
    records = materialize(parse_csv_records(read_lines(spark, path, "")))
    if malformed := records.dropna(subset="problem").first():
        raise RejectedDataError(
            f"{malformed.folder}: {malformed.problem}: {malformed.record[:200]}"
        )
    columns = columns or records.agg(F.min_by("header", "folder")).first()[0] or []
    return records.select(
        *(_get_csv_field(F.lit(column)).alias(column) for column in columns)
    )


def read_json_export(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    arrays: bool = False,
) -> DataFrame:
    """Read flat JSON objects with all values as strings, failing fast on malformed JSON.

    Files contain one object per line or, with `arrays`, one array of objects that is read by a single
    task. If `columns` is omitted, schema inference takes an extra pass to find the union of all keys.
    """
    schema = build_string_schema(columns) if columns else None
    reader = spark.read.options(**UNLIMITED_PARSER_OPTIONS)
    return reader.json(
        path, schema=schema, multiLine=arrays, primitivesAsString=True, mode="FAILFAST"
    )


def cast_columns_to_string(df: DataFrame, null_text: str | None = None) -> DataFrame:
    """Cast every column to string, replacing nulls with `null_text` if given."""
    return df.select(
        *(
            F.coalesce(_quoted_col(name).cast("string"), F.lit(null_text)).alias(name)
            for name in df.columns
        )
    )


def _get_csv_field(name: Column) -> Column:
    """Look up a CSV record's field by header name."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
