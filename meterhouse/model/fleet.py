"""Access to a fleet's staging, core and analytics tables, from a source folder or a warehouse."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.cleaning import clean
from meterhouse.model.progress import Progress
from meterhouse.model.readings import filter_timestamped_readings
from meterhouse.model.star import (
    build_device_dimension,
    hourly_facts,
    build_location_dimension,
)
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import deduplicate_by_first_column
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import TABLE_COLUMNS, READINGS, staged_name
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import read_input, require_columns, read_input_stream
from meterhouse.sources.tables import DELETED_COLUMN
from meterhouse.sources.warehouse import Warehouse, is_warehouse


class Fleet:
    """Fleet tables backed by a source folder. All layers downstream of staging are computed on the fly."""

    def __init__(self, spark: SparkSession, source: str, warehouse: str | None = None):
        self.spark = spark
        self.source = source
        self._warehouse_root = warehouse

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse for jobs on this fleet."""
        return Warehouse(self.spark, self._warehouse_root)

    def staged(self, table: str) -> DataFrame:
        """Read a source table as raw strings."""
        return read_input(self.spark, self.source, staged_name(table))

    def staged_for_load(
        self, tables: Sequence[str] = tuple(TABLE_COLUMNS)
    ) -> dict[str, DataFrame]:
        """Read source tables as raw strings, validating that each exists and has all required columns."""
        read_tasks = [
            partial(
                read_input, self.spark, self.source, staged_name(table), checked=True
            )
            for table in tables
        ]
        return dict(zip(tables, run_concurrently(self.spark, read_tasks), strict=True))

    def arriving(self, table: str) -> DataFrame:
        """Stream a source table as raw strings from files arriving in the source folder."""
        return read_input_stream(self.spark, self.source, staged_name(table))

    def core(self, table: str, *columns: str) -> DataFrame:
        """Return a cleaned, typed table, optionally limited to `columns`. Duplicate rows and keys are kept."""
        return clean(
            self.staged(table).select(*(columns or TABLE_COLUMNS[table])), table
        )

    def unique(self, table: str, *columns: str) -> DataFrame:
        """Return a table's ID and the given typed columns, deduplicated to one row per non-null ID."""
        return self.unique_as_staged(table, *columns)

    def unique_as_staged(self, table: str, *columns: str) -> DataFrame:
        """Return the `unique` rows from staging, ignoring any changes merged later.

        For duplicate IDs, keep the row whose raw staged values sort first.
        """
        key, *_ = schema_columns = TABLE_COLUMNS[table]
        # Prune columns after the last requested one; as tiebreakers they can't affect the result.
        sort_columns = schema_columns[
            : 1 + max(schema_columns.index(column) for column in (key, *columns))
        ]
        return clean(
            deduplicate_by_first_column(
                self.staged(table).select(*sort_columns)
            ).select(key, *columns),
            table,
        )

    def homes(self, *columns: str) -> DataFrame:
        """Return one row per `device_id` with a known room and property, with `property_id` and the property `columns`."""
        device_rooms = skew_join(
            self.unique("devices", "room_id"),
            self.unique("rooms", "property_id"),
            "room_id",
        )
        return skew_join(
            device_rooms, self.unique("properties", *columns), "property_id"
        ).drop("room_id")

    def locations(self) -> DataFrame:
        """Return the location dimension."""
        return build_location_dimension(self.core("rooms"), self.core("properties"))

    def equipment(self) -> DataFrame:
        """Return the device dimension."""
        return build_device_dimension(
            self.core("devices"), self.core("firmware_releases")
        )

    def facts(self) -> DataFrame:
        """Return the hourly fact table."""
        return hourly_facts(
            self.core(READINGS), self.core("devices"), self.core("rooms")
        )

    def timed_facts(self) -> DataFrame:
        """Return the hourly fact table, excluding rows with a null `event_hour`."""
        return hourly_facts(
            filter_timestamped_readings(self.core(READINGS)),
            self.core("devices"),
            self.core("rooms"),
        )

    def readings_origin(self) -> str:
        """Return a fingerprint of the staged readings, or an empty string if `core` may return different rows."""
        return (
            Folder(self.spark, self.source) / f"{staged_name(READINGS)}.parquet"
        ).fingerprint()

    def progress(self) -> Progress:
        """Return the version of the readings returned by `core`, as tracked by the fleet's warehouse."""
        return Progress(self.readings_origin())


class StoredFleet(Fleet):
    """Fleet tables backed by a warehouse. Each is read from its own layer rather than recomputed."""

    def __init__(self, spark: SparkSession, source: str, warehouse: str | None = None):
        super().__init__(spark, source, warehouse or source)
        self._stored = Warehouse(spark, source)

    def staged(self, table: str) -> DataFrame:
        return require_columns(
            self._stored.staged(table).read(), TABLE_COLUMNS[table], staged_name(table)
        )

    def staged_for_load(
        self, tables: Sequence[str] = tuple(TABLE_COLUMNS)
    ) -> dict[str, DataFrame]:
        def read_with_extra_columns(table: str) -> DataFrame:
            df = self._stored.staged(table).read()
            return require_columns(
                df,
                list(dict.fromkeys([*TABLE_COLUMNS[table], *df.columns])),
                staged_name(table),
            )

        return {table: read_with_extra_columns(table) for table in tables}

    def unique(self, table: str, *columns: str) -> DataFrame:
        staged = self.unique_as_staged(table, *columns)
        core = self._stored.core(table)
        if not core.exists() or core.writes()[-1].kind == "replace":
            return staged
        # The deletion flag is non-null only on rows written by a merge.
        merged = core.read(with_deleted=True).dropna(subset=[DELETED_COLUMN, *core.key])
        return staged.join(merged, core.key, "left_anti").union(
            merged.where(f"NOT {DELETED_COLUMN}").select(*staged.columns)
        )

    def core(self, table: str, *columns: str) -> DataFrame:
        return require_columns(
            self._stored.core(table).read(), columns or TABLE_COLUMNS[table], table
        )

    def locations(self) -> DataFrame:
        return self._stored.read("analytics.dim_locations")

    def equipment(self) -> DataFrame:
        return self._stored.read("analytics.dim_devices")

    def facts(self) -> DataFrame:
        return self._stored.facts().read()

    def timed_facts(self) -> DataFrame:
        return self.facts().dropna(subset="event_hour")

    def readings_origin(self) -> str:
        return ""

    def progress(self) -> Progress:
        return (
            Progress.of_readings(self._stored)
            if self._stored.root.path == self.warehouse.root.path
            else Progress()
        )


def open_fleet(spark: SparkSession, source: str, warehouse: str | None = None) -> Fleet:
    """Open the fleet at `source`, which is a warehouse or a folder of staged Parquet tables.

    Results are written to `warehouse`. It defaults to the source if that is a warehouse,
    and otherwise to the shared scratch folder.
    """
    return (StoredFleet if is_warehouse(spark, source) else Fleet)(
        spark, source, warehouse
    )
