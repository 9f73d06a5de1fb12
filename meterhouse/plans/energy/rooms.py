"""Energy waste analysis: unevenly heated HVAC zones and energy use in vacant rooms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import utc_day
from meterhouse.model.fleet import open_fleet


def compute_zone_temperature_ranges(facts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute min, max and mean room temperature for each HVAC zone and hour with at least two measured rooms.

    `rooms` has one row per room. Zone IDs are unique only within a property.
    """
    zone_keys = ["property_id", "hvac_zone_id"]
    room_hours = facts.groupBy("room_id", "event_hour").agg(
        F.avg("avg_temperature_c").alias("temperature")
    )
    return (
        room_hours.dropna(subset="temperature")
        .join(rooms.dropna(subset=zone_keys), "room_id")
        .groupBy(*zone_keys, "event_hour")
        .agg(
            F.count("*").alias("room_count"),
            F.min("temperature").alias("coldest_c"),
            F.max("temperature").alias("warmest_c"),
            F.avg("temperature").alias("mean_c"),
        )
        .where("room_count >= 2")
    )


def aggregate_energy_by_occupancy(facts: DataFrame) -> DataFrame:
    """Aggregate occupied and vacant hours and energy for each room and UTC day with motion readings.

    Energy used in hours without motion readings is reported as `unknown_kwh`.
    """
    is_occupied = F.col("occupied")

    def sum_kwh_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("kwh"))), F.lit(0.0))

    return (
        facts.groupBy("room_id", "event_hour")
        .agg(
            (F.max("motion_triggered_count") > 0).alias("occupied"),
            F.sum("total_power_kwh").alias("kwh"),
        )
        .groupBy("room_id", utc_day("event_hour").alias("event_day"))
        .agg(
            F.count_if(is_occupied).alias("occupied_hours"),
            F.count_if(~is_occupied).alias("vacant_hours"),
            sum_kwh_where(is_occupied).alias("occupied_kwh"),
            sum_kwh_where(~is_occupied).alias("vacant_kwh"),
            sum_kwh_where(is_occupied.isNull()).alias("unknown_kwh"),
        )
        .where("occupied_hours + vacant_hours > 0")
    )


def hvac_zone_temperatures(spark: SparkSession, source: str) -> DataFrame:
    """Compare hourly room temperatures within each HVAC zone to identify uneven heating."""
    fleet = open_fleet(spark, source)
    return compute_zone_temperature_ranges(
        fleet.timed_facts(), fleet.unique("rooms", "property_id", "hvac_zone_id")
    )


def vacant_room_energy(spark: SparkSession, source: str) -> DataFrame:
    """Return each room's daily energy use by occupancy, treating hours whose readings show no motion as vacant."""
    return aggregate_energy_by_occupancy(open_fleet(spark, source).timed_facts())
