"""Run a full warehouse refresh, from landing files through staging, core, the star schema and reports."""

import logging
import re
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import MissingInputError, WarehouseError
from meterhouse.functions.dates import DateFormat
from meterhouse.model.fleet import StoredFleet, open_fleet
from meterhouse.operators.reshape import union_all
from meterhouse.parallel import run_concurrently
from meterhouse.plans.layers.core import load_core
from meterhouse.plans.layers.staging import load_staging, stage_tables
from meterhouse.plans.layers.star import load_star_schema
from meterhouse.plans.reports.operations import store_metrics
from meterhouse.plans.reports.trends import store_charts
from meterhouse.sources.landing import read_landing_files
from meterhouse.sources.scratch import scratch_scope
from meterhouse.sources.warehouse import MAIN_LAYERS, Warehouse

log = logging.getLogger(__name__)

LAYERS = ("staging", "core", "analytics", "reports")


def run_layers(
    warehouse: Warehouse,
    source: str | None = None,
    layers: Collection[str] = LAYERS,
    *,
    run_id: str | None = None,
    strict: bool = False,
    extra_columns: bool = False,
    spellings: Sequence[DateFormat] = (),
) -> list[str]:
    """Rebuild the selected layers in order, and return those that ran. A failing layer aborts the run.

    Only staging reads the landing files in `source`; each downstream layer reads the stored upstream
    tables. Every table is overwritten atomically, so an interrupted run is always safe to retry.
    A retry with the same `run_id` also skips the layers that already completed. The remaining
    options are passed to `load_staging` and `load_core`.
    """
    if not set(layers) <= set(LAYERS):
        raise ValueError(f"the layers are {', '.join(LAYERS)}")
    if "staging" in layers and source is None:
        raise MissingInputError("the staging layer needs a source")
    if run_id and not re.fullmatch(r"\w[\w.-]*", run_id):
        raise WarehouseError(
            "a run id consists of letters, digits, dots, hyphens and underscores"
        )

    spark = warehouse.spark
    fleet = StoredFleet(spark, warehouse.root.path)
    steps = {
        "staging": lambda: load_staging(
            read_landing_files(spark, source),
            warehouse,
            strict=strict,
            extra_columns=extra_columns,
        ),
        "core": lambda: load_core(
            fleet.staged_for_load(), warehouse, strict=strict, spellings=spellings
        ),
        "analytics": lambda: load_star_schema(fleet),
        "reports": lambda: run_concurrently(
            spark, [partial(store_metrics, fleet), partial(store_charts, fleet)]
        ),
    }
    checkpoint_dir = warehouse.root / "_runs" / run_id if run_id else None
    completed_layers = checkpoint_dir.names() if checkpoint_dir else []
    pending_layers = [
        layer for layer in LAYERS if layer in layers and layer not in completed_layers
    ]
    for layer in pending_layers:
        with scratch_scope(spark):
            steps[layer]()
        log.info("rebuilt the %s layer of %s", layer, warehouse.root.path)
        if checkpoint_dir:
            checkpoint_dir.write_note(layer, {"source": source})
    return pending_layers


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all layers from the landing files to the reports, and return the stored hourly fact table."""
    target = Warehouse(spark, warehouse)
    run_layers(target, source, run_id=run_id, strict=strict)
    return target.facts().read()


def build_layers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build staging, core and the star schema from externally staged tables, and return row counts per table."""
    fleet = open_fleet(spark, source, warehouse)
    stage_tables(fleet.staged_for_load(), fleet.warehouse)
    run_layers(fleet.warehouse, layers=["core", "analytics"], strict=strict)
    return union_all(
        fleet.warehouse.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in fleet.warehouse.table_names(MAIN_LAYERS)
    )
