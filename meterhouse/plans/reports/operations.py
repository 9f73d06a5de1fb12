"""Operations report: asset inventory, distribution by postcode and unresolved alerts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.model.alerts import is_unresolved
from meterhouse.model.fleet import Fleet, open_fleet
from meterhouse.operators.joins import skew_join, left_join_skewed_right
from meterhouse.operators.reshape import count_table_rows, union_all
from meterhouse.operators.running import (
    over_preceding_and_current,
    with_running_aggregates,
)
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import ALERTS, READINGS

TOP_POSTCODE_COUNT = 5

# Maps each inventory label, in report order, to the table it counts.
INVENTORY_TABLES = {
    "total_customers": "customers",
    "total_properties": "properties",
    "total_devices": "devices",
    "total_logs": READINGS,
}


def join_installed_assets(
    properties: DataFrame, rooms: DataFrame, devices: DataFrame
) -> DataFrame:
    """Left join properties to their rooms and devices, keeping unmatched properties and rooms."""
    room_devices = left_join_skewed_right(rooms, devices, "room_id")
    assets = left_join_skewed_right(properties, room_devices, "property_id")
    return assets.select(
        "property_id",
        "postal_code",
        "room_id",
        "room_name",
        "device_id",
        "device_model",
    )


def count_assets_by_postcode(
    properties: DataFrame, rooms: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count distinct properties and the devices from `join_installed_assets` per full postcode.

    Counts are rolled up from room to property to postcode, which avoids a device-level join.
    """
    per_room = devices.groupBy("room_id").agg(F.count("device_id").alias("devices"))
    per_property = (
        skew_join(rooms, per_room, "room_id")
        .groupBy("property_id")
        .agg(F.sum("devices").alias("devices"))
    )
    return (
        skew_join(properties, per_property, "property_id", "left")
        .groupBy("postal_code")
        .agg(
            F.count_distinct("property_id").alias("property_count"),
            F.sum("devices").alias("device_count"),
        )
        .fillna({"device_count": 0})
    )


def rank_postcodes_by_devices(
    postcodes: DataFrame, top_n: int = TOP_POSTCODE_COUNT
) -> DataFrame:
    """Return the top rows of `count_assets_by_postcode` by descending device count, with their `position`."""
    sort_keys = _ranking_columns("device_count", "postal_code")
    top_rows = postcodes.withColumns(sort_keys).orderBy(*sort_keys).limit(top_n)
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*sort_keys, *postcodes.columns))).alias(
            "rows"
        )
    )
    ranked = sorted_rows.select(F.posexplode("rows").alias("place", "row"))
    return ranked.select((F.col("place") + 1).alias("position"), "row.*").drop(
        *sort_keys
    )


def count_alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Count total and unresolved alert rows per `security_level`."""
    return alerts.groupBy("security_level").agg(
        F.count("*").alias("alert_count"),
        F.count_if(is_unresolved()).alias("active_unresolved"),
    )


def rank_severities(severity_counts: DataFrame) -> DataFrame:
    """Sort the output of `count_alerts_by_severity` by descending alert count and add `position`."""
    sort_keys = _ranking_columns("alert_count", "security_level")
    keyed = severity_counts.withColumns(sort_keys)
    ranked = with_running_aggregates(
        keyed,
        [],
        list(sort_keys),
        F.col("_rarity"),
        position=over_preceding_and_current(F.sum, F.lit(1)),
    )
    return ranked.select(
        F.col("position").cast("int"), *severity_counts.columns
    ).orderBy("position")


def build_metrics_sections(fleet: Fleet) -> dict[str, DataFrame]:
    """Build the report's three sections, each sorted and with columns `position, label, total, detail`."""
    inventory_structs = [
        F.struct(F.lit(label).alias("label"), F.col(label).alias("total"))
        for label in INVENTORY_TABLES
    ]
    inventory = _count_inventory(fleet).select(
        F.posexplode(F.array(*inventory_structs)).alias("place", "line")
    )
    postcodes = rank_postcodes_by_devices(_count_postcode_assets(fleet))
    sections = {
        "inventory": inventory.select(
            F.col("place") + 1, "line.*", F.lit(None).cast("long")
        ),
        "postcodes": postcodes.select(
            "position", "postal_code", "device_count", "property_count"
        ),
        "alerts": rank_severities(count_alerts_by_severity(fleet.core(ALERTS))),
    }
    return {
        name: df.toDF("position", "label", "total", "detail")
        for name, df in sections.items()
    }


def write_reports(
    fleet: Fleet, prefix: str, sections: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite `reports.<prefix>_<name>` for each section and return the stored DataFrames by name."""
    write_tasks = [
        partial(fleet.warehouse.table(f"reports.{prefix}_{name}").replace, df)
        for name, df in sections.items()
    ]
    return dict(zip(sections, run_concurrently(fleet.spark, write_tasks), strict=True))


def store_metrics(fleet: Fleet) -> dict[str, DataFrame]:
    """Write each report section to its own table."""
    return write_reports(fleet, "metrics", build_metrics_sections(fleet))


def metrics_report(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the asset inventory, top postcodes and alerts by severity, and return their union."""
    sections = store_metrics(open_fleet(spark, source, warehouse))
    return union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )


def asset_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return customer, property, device and reading counts in a single row."""
    return _count_inventory(open_fleet(spark, source))


def property_devices(spark: SparkSession, source: str) -> DataFrame:
    """Return every property with its rooms and devices, including properties and rooms without devices."""
    fleet = open_fleet(spark, source)
    return join_installed_assets(
        fleet.core("properties"), fleet.core("rooms"), fleet.core("devices")
    )


def postcode_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count properties and installed devices per postcode."""
    return _count_postcode_assets(open_fleet(spark, source))


def top_postcodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five postcodes by device count."""
    return rank_postcodes_by_devices(postcode_distribution(spark, source))


def alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count total and unresolved alerts per severity."""
    return count_alerts_by_severity(open_fleet(spark, source).core(ALERTS))


def alerts_by_volume(spark: SparkSession, source: str) -> DataFrame:
    """Rank severities by descending alert count."""
    return rank_severities(alert_summary(spark, source))


def _ranking_columns(count_column: str, label_column: str) -> dict[str, Column]:
    """Build sort keys that order by count descending, then by label with nulls last."""
    return {
        "_rarity": -F.col(count_column),
        "_unnamed": F.col(label_column).isNull(),
        "_label": F.col(label_column),
    }


def _count_inventory(fleet: Fleet) -> DataFrame:
    return count_table_rows(
        {label: fleet.core(table) for label, table in INVENTORY_TABLES.items()}
    )


def _count_postcode_assets(fleet: Fleet) -> DataFrame:
    return count_assets_by_postcode(
        fleet.core("properties"), fleet.core("rooms"), fleet.core("devices")
    )
