"""Rebuild the star schema in the analytics layer from the core tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model import star
from meterhouse.model.fleet import Fleet, open_fleet
from meterhouse.operators.reshape import count_table_rows
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import READINGS
from meterhouse.sources.warehouse import FACT_KEY


def store_locations(fleet: Fleet) -> DataFrame:
    """Overwrite the location dimension and return the stored table."""
    locations = star.build_location_dimension(
        fleet.core("rooms"), fleet.core("properties")
    )
    return fleet.warehouse.table("analytics.dim_locations").replace(locations)


def store_devices(fleet: Fleet) -> DataFrame:
    """Overwrite the device dimension and return the stored table."""
    devices = star.build_device_dimension(
        fleet.core("devices"), fleet.core("firmware_releases")
    )
    return fleet.warehouse.table("analytics.dim_devices").replace(devices)


def store_facts(fleet: Fleet) -> DataFrame:
    """Overwrite the hourly fact table and return the stored table.

    The write is labelled with the state of the readings, which incremental refreshes use as their checkpoint.
    """
    readings = fleet.core(READINGS)
    facts = star.hourly_facts(readings, fleet.core("devices"), fleet.core("rooms"))
    return star.overwrite_facts(
        fleet.warehouse.facts(), facts, fleet.progress().label, readings.count()
    )


def load_star_schema(fleet: Fleet) -> DataFrame:
    """Overwrite both dimensions and the fact table, and return their stored row counts."""
    fleet.warehouse.create_layer("analytics")
    steps = {
        "locations": store_locations,
        "devices": store_devices,
        "facts": store_facts,
    }
    stored_tables = run_concurrently(
        fleet.spark, [partial(step, fleet) for step in steps.values()]
    )
    return count_table_rows(dict(zip(steps, stored_tables, strict=True)))


def build_star_schema(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the star schema's two dimensions and its hourly fact table, and return their row counts."""
    return load_star_schema(open_fleet(spark, source, warehouse))


def dim_locations(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the location dimension by joining each room to its property."""
    return store_locations(open_fleet(spark, source, warehouse))


def dim_devices(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the device dimension by joining each device to its firmware release."""
    return store_devices(open_fleet(spark, source, warehouse))


def fact_telemetry_hourly(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the fact table by aggregating temperature, energy and motion readings per device, room and hour."""
    return store_facts(open_fleet(spark, source, warehouse))


def enrich_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Join every typed reading to its room, for analysis at a finer grain than hourly."""
    fleet = open_fleet(spark, source)
    return star.join_readings_to_rooms(
        fleet.core(READINGS), fleet.core("devices"), fleet.core("rooms")
    )


def warehouse_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row counts of the star schema's three tables without rebuilding them."""
    fleet = open_fleet(spark, source)
    return count_table_rows(
        {
            "locations": fleet.locations(),
            "devices": fleet.equipment(),
            "facts": fleet.facts(),
        }
    )


def hourly_reading_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of readings with a non-null id per device and hour, across all metrics."""
    return open_fleet(spark, source).facts().select(*FACT_KEY, "total_readings_sent")


def hourly_avg_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean temperature per device and hour, rounded to two decimal places."""
    return open_fleet(spark, source).facts().select(*FACT_KEY, "avg_temperature_c")


def hourly_total_power(spark: SparkSession, source: str) -> DataFrame:
    """Return the total energy per device and hour, rounded to four decimal places."""
    return open_fleet(spark, source).facts().select(*FACT_KEY, "total_power_kwh")


def hourly_motion_max(spark: SparkSession, source: str) -> DataFrame:
    """Return the maximum motion value per device and hour."""
    return open_fleet(spark, source).facts().select(*FACT_KEY, "motion_triggered_count")
