"""Erase customers from a stored warehouse, cascading to their properties, devices, invoices, readings and alerts.

All ids to erase are resolved and persisted before any row is deleted, so an interrupted erasure can
still find the children of deleted parents. Tables are rewritten as new versions. The files of
older versions still contain the rows: `FOLDERS_TO_PURGE` lists them, and an erasure is complete only
when the owner's retention job has removed them. Source folders and streaming checkpoints aren't
modified, and reloading an erased customer's rows stores them again.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.model.fleet import StoredFleet, open_fleet
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import create_literal_df, union_all
from meterhouse.operators.sieve import anti_join_keys
from meterhouse.parallel import run_concurrently
from meterhouse.plans.layers.refresh import run_layers
from meterhouse.plans.layers.staging import stage_tables
from meterhouse.plans.layers.star import store_devices
from meterhouse.plans.quality.validation import QUARANTINE
from meterhouse.schemas import TABLE_COLUMNS, staged_name
from meterhouse.sources.scratch import materialize, scratch_scope
from meterhouse.sources.warehouse import Warehouse

# The `kind` and `id` of every entity in an unfinished erasure. Empty between erasures.
PENDING_IDS = "live.pending_erasure"
# The row count of each main table before and after the latest erasure.
ERASURE_COUNTS = "quality.erasure_counts"
# The `table_name` and `folder` of each older version that may still contain erased rows.
FOLDERS_TO_PURGE = "quality.folders_to_purge"

# Ordered from parent to child: each table has a foreign key to the one before it.
_OWNERSHIP_HIERARCHY = ("customers", "properties", "rooms", "devices")
_ID_COLUMNS = tuple(TABLE_COLUMNS[table][0] for table in _OWNERSHIP_HIERARCHY)
# The columns in which the quality layer stores whole records as strings.
_RECORD_COLUMNS = ("record", "payload")

_SOURCE_TABLES = {
    name: table
    for table in TABLE_COLUMNS
    for name in (f"staging.{staged_name(table)}", f"core.{table}")
}
_COUNTED_TABLES = (
    *_SOURCE_TABLES,
    "analytics.dim_locations",
    "analytics.dim_devices",
    "analytics.fact_telemetry_hourly",
)


def find_closed_accounts(customers: DataFrame) -> DataFrame:
    """Return each non-null `customer_id` whose rows all have the status `Closed`."""
    is_closed = F.bool_and(F.col("account_status").eqNullSafe("Closed")).alias(
        "is_closed"
    )
    accounts = (
        customers.dropna(subset="customer_id").groupBy("customer_id").agg(is_closed)
    )
    return accounts.where("is_closed").select("customer_id")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Delete every row that references a given `customer_id` or an entity it owns, and return `ERASURE_COUNTS`.

    A property, room or device is owned if any of its staged or core rows references an erased parent.
    Ids match exactly, and nulls never match. All layers are covered, including quarantine tables;
    aggregates that reference no id are kept. Tables with no matching rows aren't rewritten. If
    interrupted, the next call resumes and returns the same counts. No other job may write concurrently.
    """
    pending = warehouse.table(PENDING_IDS)
    counts = warehouse.table(ERASURE_COUNTS)
    with scratch_scope(warehouse.spark):
        ids = _find_owned_ids(warehouse, customers)
        if pending.exists() and not pending.read().isEmpty():
            ids = ids.union(pending.read()).distinct()
        else:
            counts.replace(_count_warehouse_rows(warehouse, "rows_before"))
        ids = pending.replace(ids)

        names = [
            name
            for name in warehouse.table_names()
            if _get_reference_columns(name, warehouse.read(name))
        ]
        run_concurrently(
            warehouse.spark,
            [partial(_erase_rows, warehouse, name, ids) for name in names],
        )
        # Rebuild the device dimension: it has no room column to match devices with a null id on.
        if not ids.where(F.col("kind") == "room_id").isEmpty():
            store_devices(StoredFleet(warehouse.spark, warehouse.root.path))

        folders = [
            (name, folder)
            for name in names
            for folder in warehouse.open(name).former_folders()
        ]
        folders_df = create_literal_df(
            warehouse.spark, folders, "table_name string, folder string"
        )
        warehouse.table(FOLDERS_TO_PURGE).replace(folders_df)
        counts_after = _count_warehouse_rows(warehouse, "rows_after")
        report = counts.replace(
            counts.read().drop("rows_after").join(counts_after, ["layer", "table_name"])
        )
        pending.replace(ids.limit(0))
    return report


def erase_closed_accounts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Erase closed accounts from every layer, and return each main table's row count before and after.

    Unless the source is the warehouse itself, the layers are first built from it.
    """
    fleet = open_fleet(spark, source, warehouse)
    target = fleet.warehouse
    if target.root.uri() != Warehouse(spark, source).root.uri():
        stage_tables(fleet.staged_for_load(), target)
        run_layers(target, layers=["core", "analytics"])
    return erase_customers(
        target, find_closed_accounts(target.staged("customers").read())
    )


def _find_owned_ids(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    parent = _ID_COLUMNS[0]
    owned = {
        parent: materialize(
            customers.select(F.col(parent).cast("string")).dropna().distinct()
        )
    }
    for table, key in zip(_OWNERSHIP_HIERARCHY[1:], _ID_COLUMNS[1:], strict=True):
        layer_tables = warehouse.staged(table), warehouse.core(table)
        df = union_all(
            layer_table.read().select(key, parent) for layer_table in layer_tables
        )
        owned[key] = materialize(
            skew_join(df, owned[parent], parent, "left_semi")
            .select(key)
            .dropna()
            .distinct()
        )
        parent = key
    return union_all(
        ids.select(F.lit(kind).alias("kind"), F.col(kind).alias("id"))
        for kind, ids in owned.items()
    )


def _get_reference_columns(name: str, df: DataFrame) -> list[str]:
    """Return the table's columns that can reference an erased id. Extra columns in source tables are ignored."""
    declared = (
        TABLE_COLUMNS[_SOURCE_TABLES[name]] if name in _SOURCE_TABLES else df.columns
    )
    candidates = (
        (*_ID_COLUMNS, *_RECORD_COLUMNS) if name.startswith("quality.") else _ID_COLUMNS
    )
    return [column for column in declared if column in candidates]


def _erase_rows(warehouse: Warehouse, name: str, ids: DataFrame) -> None:
    table = warehouse.open(name)
    retained = stored = table.read(with_deleted=True)
    for column in _get_reference_columns(name, stored):
        if column in _ID_COLUMNS:
            retained = anti_join_keys(
                retained,
                ids.where(F.col("kind") == column).select(F.col("id").alias(column)),
            )
        else:
            matched = _find_records_referencing_ids(
                stored.select(F.col(column).alias("text")),
                ids,
                are_json=name == QUARANTINE,
            )
            retained = skew_join(retained, matched.toDF(column), column, "left_anti")
    if retained.count() < stored.count():
        # Nearly all rows are rewritten without a shuffle, so their order is preserved.
        table.retain(retained, in_time_order=True)


def _find_records_referencing_ids(
    records: DataFrame, ids: DataFrame, *, are_json: bool
) -> DataFrame:
    """Return each `text` that references one of the ids. In a malformed record, any field equal to an id matches."""
    if are_json:
        fields = F.explode(F.from_json("text", "map<string, string>")).alias(
            "kind", "id"
        )
    else:
        fields = F.explode(F.split("text", "[\"',\r\n]")).alias("id")
    exploded = records.select("text", fields)
    return skew_join(exploded, ids, exploded.columns[1:], "left_semi").select("text")


def _count_warehouse_rows(warehouse: Warehouse, column: str) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        layer, table = map(F.lit, name.split("."))
        return warehouse.read(name).agg(
            layer.alias("layer"), table.alias("table_name"), F.count("*").alias(column)
        )

    return union_all(map(count_rows, _COUNTED_TABLES))
