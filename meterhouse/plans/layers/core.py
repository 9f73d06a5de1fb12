"""Rebuild the typed core layer from staging."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import DateFormat
from meterhouse.model.cleaning import clean, typed_columns
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.reshape import create_literal_df, union_all
from meterhouse.parallel import run_concurrently
from meterhouse.plans.quality.validation import require_valid
from meterhouse.schemas import ALERTS, TABLE_COLUMNS, READINGS
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Parse error count per typed column from its latest load. `validate_staging` lists the individual values.
PARSE_ERROR_COUNTS = "quality.unreadable_values"

# The typed fields that values are unpivoted into for profiling, and the lossless conversion for each data type.
_SLOT_TYPES = {"text": "string", "whole": "bigint", "real": "double"}
_SLOTS = {
    "bigint": ("whole", "{}"),
    "date": ("whole", "unix_date({})"),
    "timestamp": ("whole", "unix_micros({})"),
    "double": ("real", "{}"),
}


def load_core(
    staged: Mapping[str, DataFrame],
    warehouse: Warehouse,
    *,
    strict: bool = False,
    spellings: Sequence[DateFormat] = (),
    origin: str = "",
    in_time_order: bool = True,
) -> None:
    """Replace the core form of each staged table, and report unreadable values in `FAULT_COUNTS`.

    Unreadable values become null. With `strict`, a blocking one stops the load before any table
    is replaced. `spellings` are further spellings of dates, and `origin` is `Fleet.readings_origin`.
    Readings are staged as they arrive and so `in_time_order`, roughly. If they are not, say so: they
    are then gathered by day, where otherwise every task would write a file for every day.
    """
    if strict:
        require_valid(staged, warehouse, spellings)
    warehouse.create_layer("core")
    options = {"label": origin, "in_time_order": in_time_order}
    writers = {
        table: partial(warehouse.core(table).replace, **options) for table in staged
    }
    loads = [
        partial(_load_table, df, table, writers[table], spellings)
        for table, df in staged.items()
    ]
    reports = [
        report
        for table_reports in run_concurrently(warehouse.spark, loads)
        for report in table_reports
    ]
    for table, column, count, _ in reports:
        if count:
            log.warning(
                "%s.%s: %d values couldn't be read and are null", table, column, count
            )
    if reports:
        schema = (
            "table_name string, column_name string, fault_count bigint, example string"
        )
        error_counts = create_literal_df(warehouse.spark, reports, schema)
        warehouse.table(PARSE_ERROR_COUNTS, key=["table_name", "column_name"]).upsert(
            error_counts
        )


def _load_table(
    staged: DataFrame,
    table: str,
    store: Callable[[DataFrame], object],
    spellings: Sequence[DateFormat],
) -> list[tuple[str, str, int, str | None]]:
    """Write one core table, collecting a parse error count and example per typed column in the same pass."""
    rules, obs = typed_columns(table), Observation()
    df = clean(
        staged.withColumn("_staged", F.struct(*rules)), table, spellings=spellings
    )
    if rules:
        error_columns, metrics = {}, []
        for column, rule in rules.items():
            raw = F.col("_staged")[column]
            error = f"_fault_{column}"
            error_columns[error] = F.when(
                rule.is_fault(raw, F.col(column)), F.struct(raw.alias("text"))
            )
            metrics += [
                F.count(error).alias(f"{column}_count"),
                F.max(f"{error}.text").alias(f"{column}_example"),
            ]
        df = df.withColumns(error_columns).drop("_staged").observe(obs, *metrics)
    store(df.select(*staged.columns))
    return [
        (table, column, obs.get[f"{column}_count"], obs.get[f"{column}_example"])
        for column in rules
    ]


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its data type and exact row, null and distinct counts.

    Each value is unpivoted into a narrow row holding its column index and one typed field, so all
    tables share the same two aggregations. The readings table is scanned one column at a time.
    """
    specs = [
        (table, column, dtype)
        for table, df in tables.items()
        for column, dtype in df.dtypes
    ]
    scans = defaultdict(list)
    for index, (table, column, dtype) in enumerate(specs):
        slot, template = _SLOTS.get(dtype, ("text", "string({})"))
        values = {
            name: template.format(f"`{column}`") if name == slot else "NULL"
            for name in _SLOT_TYPES
        }
        fields = ", ".join(
            f"CAST({values[name]} AS {slot_type}) AS {name}"
            for name, slot_type in _SLOT_TYPES.items()
        )
        scans[table, column if table == READINGS else None].append(
            f"struct({index} AS number, {fields})"
        )
    unpivoted = union_all(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for (table, _), structs in scans.items()
    )
    is_null = F.expr(" AND ".join(f"{name} IS NULL" for name in _SLOT_TYPES))
    counts = (
        unpivoted.groupBy("number", *_SLOT_TYPES)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    schema = "number int, table_name string, column_name string, data_type string"
    columns = create_literal_df(
        unpivoted.sparkSession,
        [(index, *spec) for index, spec in enumerate(specs)],
        schema,
    )
    return columns.join(counts, "number", "left").drop("number").fillna(0)


def build_core(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
    spellings: Sequence[DateFormat] = (),
) -> DataFrame:
    """Rebuild all nine core tables from staging, and return a profile of each stored column."""
    fleet = open_fleet(spark, source, warehouse)
    staged = fleet.staged_for_load()
    load_core(
        staged,
        fleet.warehouse,
        strict=strict,
        spellings=spellings,
        origin=fleet.readings_origin(),
    )
    return describe_columns(
        {table: fleet.warehouse.core(table).read() for table in TABLE_COLUMNS}
    )


def clean_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.customers`: capitalised names, lower-case emails and typed signup times."""
    return _rebuild_core_table(spark, source, warehouse, "customers")


def clean_properties(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.properties`: trimmed names and upper-case postcodes."""
    return _rebuild_core_table(spark, source, warehouse, "properties")


def clean_rooms(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.rooms`: floor numbers and areas as integers."""
    return _rebuild_core_table(spark, source, warehouse, "rooms")


def clean_devices(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.devices`: unpadded, upper-case hardware addresses and serial numbers."""
    return _rebuild_core_table(spark, source, warehouse, "devices")


def clean_firmware(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.firmware_releases`: typed release dates and critical-patch flags."""
    return _rebuild_core_table(spark, source, warehouse, "firmware_releases")


def clean_invoices(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.invoices`: typed billing periods and amounts."""
    return _rebuild_core_table(spark, source, warehouse, "invoices")


def clean_tariffs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.utility_tariffs`: upper-case postcodes and typed rates, peak flags and start times."""
    return _rebuild_core_table(spark, source, warehouse, "utility_tariffs")


def clean_telemetry(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.telemetry_readings`: instants, numeric values and unpadded metric names."""
    return _rebuild_core_table(spark, source, warehouse, READINGS)


def clean_alerts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild `core.device_alert_logs`: typed timestamps, with a null resolution time for open alerts."""
    return _rebuild_core_table(spark, source, warehouse, ALERTS)


def _rebuild_core_table(
    spark: SparkSession, source: str, warehouse: str | None, table: str
) -> DataFrame:
    fleet = open_fleet(spark, source, warehouse)
    staged = fleet.staged_for_load([table])
    load_core(
        staged,
        fleet.warehouse,
        origin=fleet.readings_origin() if table == READINGS else "",
    )
    return fleet.warehouse.core(table).read()
