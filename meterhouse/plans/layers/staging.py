"""Ingest landing files into the staging layer, where every column is a string."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import RejectedDataError
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.reshape import create_literal_df, count_table_rows, union_all
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import TABLE_COLUMNS, READINGS, staged_name, build_string_schema
from meterhouse.sources import landing
from meterhouse.sources.exports import Exports, cast_columns_to_string, open_exports
from meterhouse.sources.folders import Folder, TemporaryFolder
from meterhouse.sources.inputs import require_columns
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The status of each expected file in the latest load, with rejection reasons for unreadable files.
DELIVERY_LOG = "quality.delivered_files"
# The records rejected by the latest bulk load, with the reasons.
REJECTED_RECORDS = "quality.refused_export_records"

_FILE_METADATA_COLUMNS = ("folder", "file_name", "table_name", "problem", "row_count")


def load_staging(
    files: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(TABLE_COLUMNS),
    *,
    strict: bool = False,
    extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite staging tables from the readable files, and return their records with `_file_id` and `_record_no`.

    A table with no delivered files keeps its existing rows. With `strict`, an unreadable file aborts
    the load before any table is overwritten. Either way, `DELIVERY_LOG` records the reasons. With
    `extra_columns`, columns outside the schema are kept as strings, named by `landing.stored_name`.
    """
    spark = warehouse.spark
    columns = (
        landing.discover_columns(files, tables)
        if extra_columns
        else {table: TABLE_COLUMNS[table] for table in tables}
    )
    formats = [landing.CSV_TABLES, *([table] for table in landing.JSON_TABLES)]
    groups = [
        group
        for names in formats
        if (group := {table: columns[table] for table in names if table in tables})
    ]
    temp_dir = TemporaryFolder(warehouse.root / "_incoming")
    try:
        writes = [
            partial(_write_records, files, group, temp_dir / str(index))
            for index, group in enumerate(groups)
        ]
        parsed = union_all(run_concurrently(spark, writes))
        rejected_per_table = dict(
            parsed.groupBy("table_name").agg(F.count("problem")).collect()
        )
        warehouse.table(DELIVERY_LOG).replace(
            _build_delivery_log(files, parsed, tables)
        )
        rejected_count = sum(rejected_per_table.values())
        if rejected_count and strict:
            raise RejectedDataError(
                f"{rejected_count} delivered files are unreadable; {DELIVERY_LOG} has the reasons"
            )
        if rejected_count:
            log.warning(
                "skipped %d unreadable files; %s has the reasons",
                rejected_count,
                DELIVERY_LOG,
            )

        warehouse.create_layer("staging")
        records = {}
        for index, table in (
            (index, table) for index, group in enumerate(groups) for table in group
        ):
            schema, paths = (
                build_string_schema(map(landing.stored_name, columns[table])),
                [],
            )
            if (
                staged_name(table) in rejected_per_table
                or not warehouse.staged(table).exists()
            ):
                paths = [
                    warehouse.staged(table).adopt(
                        temp_dir, f"{index}/_part={staged_name(table)}", schema
                    )
                ]
            else:
                log.warning(
                    "no %s was delivered, so %s keeps its rows",
                    landing.MANIFEST[table],
                    staged_name(table),
                )
            schema_with_lineage = schema.add("_file_id", "long").add(
                "_record_no", "integer"
            )
            records[table] = spark.read.schema(schema_with_lineage).parquet(*paths)
        return records
    finally:
        temp_dir.discard()


def _write_records(
    files: DataFrame, columns: Mapping[str, Sequence[str]], folder: Folder
) -> DataFrame:
    """Parse the given tables' files once, write their records in the final staging format, and return file metadata."""
    parsed = landing.parse_files(files, columns).withColumn(
        "row_count", F.array_size("records")
    )
    # Record 0 is a placeholder for the file's metadata row.
    records = F.concat(F.array(F.array()), F.coalesce("records", F.array()))
    exploded = F.posexplode(records).alias("_record_no", "fields")
    is_metadata = F.col("_record_no") == 0
    table_name = F.col("table_name")
    positions = defaultdict(list)
    for table, names in columns.items():
        for index, name in enumerate(names):
            positions[name].append(F.when(table_name == staged_name(table), index))
    df = parsed.select("file_id", *_FILE_METADATA_COLUMNS, exploded).select(
        F.when(is_metadata, "files").otherwise(table_name).alias("_part"),
        F.when(is_metadata, F.struct(*_FILE_METADATA_COLUMNS)).alias("_file"),
        F.col("file_id").alias("_file_id"),
        "_record_no",
        *(
            F.get("fields", F.coalesce(*cases)).alias(landing.stored_name(name))
            for name, cases in positions.items()
        ),
    )
    df.write.parquet(folder.path, partitionBy="_part")
    return (
        folder.spark.read.schema(df.schema)
        .parquet(folder.path)
        .where("_part = 'files'")
        .select("_file.*")
    )


def _build_delivery_log(
    files: DataFrame, parsed: DataFrame, tables: Sequence[str]
) -> DataFrame:
    folders = files.select("folder").distinct()
    expected = folders.withColumn(
        "table_name", F.explode(F.lit([staged_name(table) for table in tables]))
    )
    status = F.when(F.col("file_name").isNull(), "missing").when(
        F.col("problem").isNull(), "loaded"
    )
    return expected.join(parsed, ["folder", "table_name"], "left").select(
        "folder",
        "table_name",
        status.otherwise("unreadable").alias("status"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.col("problem").alias("reason"),
    )


def stage_tables(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite staging tables with DataFrames (e.g. bulk exports) cast to strings, and return the stored tables."""
    warehouse.create_layer("staging")
    string_dfs = {
        table: cast_columns_to_string(require_columns(df, TABLE_COLUMNS[table], table))
        for table, df in tables.items()
    }
    writes = [
        partial(warehouse.staged(table).replace, df) for table, df in string_dfs.items()
    ]
    return dict(
        zip(
            map(staged_name, tables),
            run_concurrently(warehouse.spark, writes),
            strict=True,
        )
    )


def load_exports(
    exports: Exports,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    replace_all: bool = False,
) -> DataFrame:
    """Overwrite staging tables with the exported records, and return staged and rejected counts per table.

    Rejected records go to `REJECTED_RECORDS`, and with `strict` they abort the load before any table is
    overwritten. A table with no exported records keeps its rows, or is truncated if `replace_all` is set.
    """
    records = materialize(exports.records(), partition_by="table")
    counts = sorted(
        records.groupBy("table")
        .agg(F.count_if(F.isnull("problem")), F.count("problem"))
        .collect()
    )
    warehouse.table(REJECTED_RECORDS).replace(
        records.dropna(subset="problem").drop("fields")
    )
    rejected_count = sum(count for *_, count in counts)
    if rejected_count and strict:
        raise RejectedDataError(
            f"{rejected_count} exported records are unreadable; {REJECTED_RECORDS} has them"
        )
    if rejected_count:
        log.warning(
            "refused %d exported records; %s has them", rejected_count, REJECTED_RECORDS
        )

    def select_valid_records(table: str) -> DataFrame:
        valid_df = records.where((F.col("table") == table) & F.isnull("problem"))
        return valid_df.select(
            *(
                F.get("fields", i).alias(column)
                for i, column in enumerate(TABLE_COLUMNS[table])
            )
        )

    tables_to_load = TABLE_COLUMNS if replace_all else [row.table for row in counts]
    stage_tables(
        {table: select_valid_records(table) for table in tables_to_load}, warehouse
    )
    rows = [(staged_name(table), *table_counts) for table, *table_counts in counts]
    return create_literal_df(
        warehouse.spark,
        rows,
        "table_name string, row_count bigint, refused_count bigint",
    )


def explode_csv_fields(files: DataFrame) -> DataFrame:
    """Return one row per readable CSV file, record and column in that file's header."""
    records = landing.explode_records(landing.parse_csv_files(files)).dropna(
        subset="record_no"
    )
    fields = F.inline(F.arrays_zip("header", "fields")).alias(
        "column_name", "field_value"
    )
    return records.select("file_id", "table_name", "record_no", fields)


@releasing_scratch
def ingest_raw_files(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest landing files into the nine staging tables, and report each as loaded, missing or unreadable.

    `source` is a folder of raw files or a table of their contents.
    """
    target = Warehouse(spark, warehouse)
    load_staging(landing.read_landing_files(spark, source), target, strict=strict)
    return target.read(DELIVERY_LOG).drop("reason")


def stage_csv_records(spark: SparkSession, source: str) -> DataFrame:
    """Return every field of the landing CSV files as an untrimmed string, with missing-value tokens as null."""
    return explode_csv_fields(landing.read_landing_files(spark, source))


@releasing_scratch
def stage_json_readings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the staged readings from the delivered JSON arrays, and return them with file id and record number."""
    records = load_staging(
        landing.read_landing_files(spark, source),
        Warehouse(spark, warehouse),
        [READINGS],
    )
    lineage_columns = [
        F.col("_file_id").alias("file_id"),
        F.col("_record_no").cast("long").alias("record_no"),
    ]
    return records[READINGS].select(*lineage_columns, *TABLE_COLUMNS[READINGS])


def import_staging(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the staging layer with externally staged tables, and return their stored row counts."""
    fleet = open_fleet(spark, source, warehouse)
    return count_table_rows(stage_tables(fleet.staged_for_load(), fleet.warehouse))


@releasing_scratch
def ingest_exports(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite staging tables with bulk exports of any size, and return staged and rejected record counts.

    Tables without an export keep their rows.
    """
    return load_exports(
        open_exports(spark, source), Warehouse(spark, warehouse), strict=strict
    )
