"""Register warehouse tables in the catalog so that SQL users can query them by name across refreshes."""

import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.fleet import Fleet, open_fleet
from meterhouse.operators.reshape import create_literal_df, spread
from meterhouse.parallel import run_concurrently
from meterhouse.plans.changes.devices import merge_changes
from meterhouse.plans.changes.readings import merge_feed
from meterhouse.plans.layers.refresh import run_layers
from meterhouse.plans.layers.staging import stage_tables
from meterhouse.sources.inputs import read_input
from meterhouse.sources.scratch import releasing_scratch
from meterhouse.sources.warehouse import MAIN_LAYERS

# All threads of an application share its catalog, and two warehouses can't register the same names at once.
_catalog_lock = threading.Lock()


@releasing_scratch
def publish_catalog(
    spark: SparkSession, source: str, warehouse: str | None = None, *, prefix: str = ""
) -> DataFrame:
    """Register the main layers in the catalog, then refresh them from the telemetry feed and device changes.

    Returns each table's row count before and after the refresh, queried through the catalog. If the
    fact table doesn't exist yet, the layers are first built from the source's staged tables.
    """
    with _catalog_lock:
        return _refresh_by_name(open_fleet(spark, source, warehouse), prefix)


def _refresh_by_name(fleet: Fleet, prefix: str) -> DataFrame:
    spark, target = fleet.spark, fleet.warehouse
    target.register_in_catalog(prefix)
    if not target.facts().exists():
        stage_tables(fleet.staged_for_load(), target)
        run_layers(target, layers=["core", "analytics"])
    names = target.table_names(MAIN_LAYERS)
    count_query = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {prefix}{name}" for name in names
    )
    before = dict(spark.sql(count_query).collect())

    feed, changes = (
        read_input(spark, fleet.source, name)
        for name in ("telemetry_feed", "device_changes")
    )
    merges = [
        partial(merge_feed, spread(feed), target),
        partial(merge_changes, changes, target.core("devices")),
    ]
    run_concurrently(spark, merges)
    run_layers(target, layers=["analytics"])
    after = dict(spark.sql(count_query).collect())
    rows = [
        (
            *name.split("."),
            spark.table(prefix + name).columns,
            before[name],
            after[name],
        )
        for name in names
    ]
    schema = "layer string, table_name string, column_names array<string>, rows_before bigint, rows_after bigint"
    return create_literal_df(spark, rows, schema)
