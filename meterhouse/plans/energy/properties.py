"""Property-level energy and temperature metrics from the star schema.

A fact is counted once for each distinct property, type or city that its room maps to in the location dimension.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import day_of_week, hour_of_day, utc_day
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_metric_readings
from meterhouse.operators.joins import skew_join
from meterhouse.schemas import POWER, READINGS

LOCAL_TIMEZONE = "Europe/London"

# Values with a range smaller than this are treated as constant.
_VARIATION_EPSILON = 1e-6


def build_daily_summaries(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute device count, total energy, mean temperature and peak load hour per property and UTC day."""
    group_keys = ["property_id", "event_day"]
    property_facts = _join_locations(facts, locations, "property_id").withColumn(
        "event_day", utc_day("event_hour")
    )
    # Grouping sets produce both per-hour and per-device rows in a single pass over the facts.
    grouped_facts = property_facts.groupingSets(
        [[*group_keys, "event_hour"], [*group_keys, "device_id"]],
        *group_keys,
        "event_hour",
        "device_id",
    )
    is_hourly_row = F.col("event_hour").isNotNull()
    rounded_kwh = F.rint(F.col("kwh") * 1e4) / 1e4
    peak_candidate = F.struct(
        rounded_kwh.alias("kwh"),
        (-hour_of_day("event_hour")).cast("int").alias("earliness"),
    )
    return (
        grouped_facts.agg(*_partial_aggregates())
        .groupBy(*group_keys)
        .agg(
            F.count("device_id").alias("device_count"),
            *_final_aggregates(is_hourly_row),
            F.max(
                F.when(is_hourly_row & rounded_kwh.isNotNull(), peak_candidate)
            ).alias("peak"),
        )
        .withColumns(
            {"peak_kwh": F.col("peak.kwh"), "peak_hour": -F.col("peak.earliness")}
        )
        .drop("peak")
    )


def build_energy_cube(
    facts: DataFrame, locations: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build a cube of energy, temperature and device counts by city, property type and device model.

    Facts are pre-aggregated by device and room before the cube expands each row into eight grouping sets.
    """
    dimensions = {
        "by_city": "city",
        "by_type": "property_type",
        "by_model": "device_model",
    }
    per_device = facts.groupBy("device_id", "room_id").agg(
        F.count("*").alias("entries"), *_partial_aggregates()
    )
    models = devices.select("device_id", "device_model").distinct()
    enriched = skew_join(
        _join_locations(per_device, locations, "city", "property_type"),
        models,
        "device_id",
    )
    totals = enriched.cube(*dimensions.values()).agg(
        *(
            (F.grouping(dimension) == 0).alias(flag)
            for flag, dimension in dimensions.items()
        ),
        F.sum("entries").alias("entry_count"),
        F.count_distinct("device_id").alias("device_count"),
        *_final_aggregates(F.lit(True)),
    )
    return totals.select(
        *dimensions,
        *dimensions.values(),
        "entry_count",
        "device_count",
        "total_kwh",
        "mean_temperature_c",
    )


def build_weekly_profile(
    facts: DataFrame, locations: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute mean energy, temperature and motion per property type, local weekday and local hour."""
    local_time = F.from_utc_timestamp("event_hour", timezone)
    return (
        _join_locations(facts, locations, "property_type")
        .groupBy(
            "property_type",
            day_of_week(local_time).cast("int").alias("local_weekday"),
            hour_of_day(local_time).cast("int").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("fact_count"),
            F.avg("total_power_kwh").alias("mean_kwh"),
            F.avg("avg_temperature_c").alias("mean_temperature_c"),
            F.avg((F.col("motion_triggered_count") > 0).cast("int")).alias(
                "motion_share"
            ),
        )
    )


def fit_energy_temperature_regression(
    facts: DataFrame, locations: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Fit a least-squares linear regression of hourly energy on indoor temperature for each property."""
    property_hours = (
        _join_locations(facts, locations, "property_id")
        .groupBy("property_id", "event_hour")
        .agg(
            F.avg("avg_temperature_c").alias("temperature"),
            F.sum("total_power_kwh").alias("energy"),
        )
        .dropna(subset=["temperature", "energy"])
    )

    def has_variation(column: str) -> Column:
        return F.max(column) - F.min(column) >= _VARIATION_EPSILON

    covariance = F.when(
        has_variation("temperature"), F.covar_pop("energy", "temperature")
    )
    slope = F.try_divide(covariance, F.var_pop("temperature"))
    correlation = F.try_divide(
        covariance, F.stddev_pop("temperature") * F.stddev_pop("energy")
    )
    regressions = property_hours.groupBy("property_id").agg(
        F.count("*").alias("hour_count"),
        slope.alias("slope"),
        (F.avg("energy") - slope * F.avg("temperature")).alias("intercept"),
        F.when(has_variation("energy"), correlation).alias("correlation"),
    )
    return regressions.where(F.col("hour_count") >= min_hours)


def rank_by_energy_intensity(
    readings: DataFrame, device_locations: DataFrame, rooms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` properties per city by metered energy per square foot, with their rank in `position`.

    `device_locations` maps each device to its property and city, and `rooms` has one row per room.
    """
    per_device = (
        filter_metric_readings(readings, POWER)
        .groupBy("device_id")
        .agg(F.sum("metric_value").alias("kwh"))
    )
    property_energy = (
        per_device.join(device_locations, "device_id")
        .groupBy("property_id", "city")
        .agg(F.sum("kwh").alias("total_kwh"))
    )
    rooms_with_area = rooms.where("square_footage > 0")
    floor_areas = rooms_with_area.groupBy("property_id").agg(
        F.try_sum("square_footage").alias("floor_area")
    )
    # Spark pushes the row_number limit down to each task, so a large city isn't sorted in a single task.
    rank_window = Window.partitionBy("city").orderBy(
        F.round("kwh_per_sqft", 9).desc(), "property_id"
    )
    return (
        property_energy.join(floor_areas, "property_id")
        .withColumn("kwh_per_sqft", F.col("total_kwh") / F.col("floor_area"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            "city", "position", "property_id", "total_kwh", "floor_area", "kwh_per_sqft"
        )
    )


def property_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return daily energy, temperature and peak hour for each property."""
    fleet = open_fleet(spark, source)
    return build_daily_summaries(fleet.timed_facts(), fleet.locations())


def energy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return energy and temperature by city, property type and device model, with all subtotals."""
    fleet = open_fleet(spark, source)
    return build_energy_cube(
        fleet.facts(),
        fleet.locations(),
        fleet.core("devices", "device_id", "device_model"),
    )


def weekly_load_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the average weekly load profile for each property type in UK local time."""
    fleet = open_fleet(spark, source)
    return build_weekly_profile(fleet.timed_facts(), fleet.locations())


def power_temperature_fit(spark: SparkSession, source: str) -> DataFrame:
    """Regress each property's hourly energy use on its indoor temperature."""
    fleet = open_fleet(spark, source)
    return fit_energy_temperature_regression(fleet.timed_facts(), fleet.locations())


def top_energy_intensity(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten properties in each city by energy use per square foot."""
    fleet = open_fleet(spark, source)
    rooms = fleet.unique("rooms", "property_id", "square_footage")
    return rank_by_energy_intensity(fleet.core(READINGS), fleet.homes("city"), rooms)


def _join_locations(facts: DataFrame, locations: DataFrame, *columns: str) -> DataFrame:
    return skew_join(facts, locations.select("room_id", *columns).distinct(), "room_id")


def _partial_aggregates() -> list[Column]:
    return [
        F.sum("total_power_kwh").alias("kwh"),
        F.sum("avg_temperature_c").alias("degrees"),
        F.count("avg_temperature_c").alias("temperatures"),
    ]


def _final_aggregates(condition: Column) -> list[Column]:
    """Return total energy and mean temperature expressions over the `_partial_aggregates` rows matching `condition`."""
    kwh, temperature_sum, temperature_count = (
        F.sum(F.when(condition, F.col(column)))
        for column in ("kwh", "degrees", "temperatures")
    )
    return [
        kwh.alias("total_kwh"),
        F.try_divide(temperature_sum, temperature_count).alias("mean_temperature_c"),
    ]
