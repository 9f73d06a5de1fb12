"""Warehouse layout: a root directory with one subdirectory of tables per layer."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import WarehouseError
from meterhouse.schemas import TABLE_COLUMNS, READINGS, staged_name
from meterhouse.sources.catalog import create_or_replace_view
from meterhouse.sources.folders import Folder
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.tables import Table

MAIN_LAYERS = ("staging", "core", "analytics")
TABLE_LAYERS = (*MAIN_LAYERS, "reports", "quality", "live", "models")

FACT_KEY = ("device_id", "room_id", "event_hour")

# Holds a marker file for each prefix under which the main layers are registered in the catalog.
_CATALOG = "_catalog"


class Warehouse:
    """A collection of tables under one root directory, addressed as `<layer>.<table>`.

    If no root is given, the warehouse uses the shared scratch directory and lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root) if root else create_scratch_folder(spark)

    def create_layer(self, layer: str) -> None:
        """Create the layer's directory if it doesn't exist."""
        (self.root / layer).create()

    def table(
        self, name: str, key: Sequence[str] = (), day_of: str | None = None
    ) -> Table:
        """Return a writable handle to a table, which may not exist yet."""
        return Table(
            self.root / name.replace(".", "/"),
            key,
            day_of,
            partial(self._renew_views, name),
        )

    def staged(self, table_name: str) -> Table:
        """Return the staging table (all string columns) for a source table."""
        return self.table(f"staging.{staged_name(table_name)}")

    def core(self, table_name: str) -> Table:
        """Return the typed core table for a source table. Readings are partitioned by day."""
        return self.table(
            f"core.{table_name}",
            TABLE_COLUMNS[table_name][:1],
            "timestamp" if table_name == READINGS else None,
        )

    def facts(self) -> Table:
        """Return the hourly fact table, partitioned by day."""
        return self.table("analytics.fact_telemetry_hourly", FACT_KEY, "event_hour")

    def open(self, name: str) -> Table:
        """Open an existing table with its stored key and partitioning."""
        return self.table(name).as_written()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of an existing table."""
        return self.open(name).read()

    def table_names(self, layers: Sequence[str] = TABLE_LAYERS) -> list[str]:
        """List the names of existing tables in the given layers."""
        names = (
            f"{layer}.{table}"
            for layer in layers
            for table in (self.root / layer).names()
        )
        return [name for name in names if self.table(name).exists()]

    def register_in_catalog(self, prefix: str = "") -> list[str]:
        """Let SQL users query the main layers by name, for example as `core.devices`, and return the names.

        Each layer becomes a database and each table a view. The warehouse remembers this, and every
        later write of any job renews its table's view. Call it again to give the names to a session
        with another catalog; no rows are read or written for that.
        """
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise WarehouseError(
                "a catalog prefix consists of letters, digits and underscores"
            )
        if not (self.root / _CATALOG / f"prefix={prefix}").exists():
            (self.root / _CATALOG).write_note(f"prefix={prefix}", {})
        for layer in MAIN_LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer}")
        names = self.table_names(MAIN_LAYERS)
        for name in names:
            create_or_replace_view(self.open(name), prefix + name)
        return [prefix + name for name in names]

    def _renew_views(self, name: str, table: Table) -> None:
        markers = (
            (self.root / _CATALOG).names()
            if name.partition(".")[0] in MAIN_LAYERS
            else []
        )
        for prefix in (
            marker.removeprefix("prefix=")
            for marker in markers
            if marker.startswith("prefix=")
        ):
            create_or_replace_view(table, prefix + name)


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains any of the main layers."""
    return any((Folder(spark, path) / layer).exists() for layer in MAIN_LAYERS)
