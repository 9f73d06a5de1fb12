"""Tariff-based pricing of metered energy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import hour_start, utc_day, from_utc_timestamp_ntz
from meterhouse.functions.postcodes import normalize_postcode
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_metric_readings
from meterhouse.operators.asof import asof_join, build_event_minute_bitmaps, with_moment
from meterhouse.operators.joins import skew_join
from meterhouse.schemas import POWER, READINGS
from meterhouse.sources.scratch import materialize


def get_tariff_rates(tariffs: DataFrame) -> DataFrame:
    """Return the highest `rate` per normalized `postcode` and effective timestamp (`moment`)."""
    rates = tariffs.select(
        normalize_postcode(F.col("postal_code")).alias("postcode"),
        from_utc_timestamp_ntz("effective_from").alias("moment"),
        "rate_per_kwh",
    )
    return (
        rates.dropna()
        .where("postcode != ''")
        .groupBy("postcode", "moment")
        .agg(F.max("rate_per_kwh").alias("rate"))
    )


def compute_daily_costs(
    readings: DataFrame, device_properties: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compute total energy, energy with no applicable tariff, and cost per property and UTC day.

    `device_properties` maps each device to its property and postcode. Readings are pre-aggregated by
    hour before pricing, except where a tariff for their postcode takes effect mid-hour.
    """
    rates = materialize(get_tariff_rates(tariffs))
    postcode = normalize_postcode(F.col("postal_code")).alias("postcode")
    device_locations = materialize(
        device_properties.select("device_id", "property_id", postcode)
    )
    rate_change_bitmaps = build_event_minute_bitmaps(
        rates.where(F.col("moment") != hour_start("moment")), "moment", ["postcode"]
    )
    device_bitmaps = skew_join(device_locations, rate_change_bitmaps, "postcode").drop(
        "property_id", "postcode"
    )
    usage = (
        with_moment(
            filter_metric_readings(readings, POWER), "timestamp", device_bitmaps
        )
        .groupBy("device_id", "moment")
        .agg(F.sum("metric_value").alias("kwh"))
    )
    usage_with_location = materialize(
        skew_join(usage, device_locations, "device_id").drop("device_id")
    )
    kwh, rate = F.col("kwh"), F.col("rate")
    return (
        asof_join(usage_with_location, rates, ["postcode"], "moment")
        .groupBy("property_id", utc_day("moment").alias("event_day"))
        .agg(
            F.sum(kwh).alias("total_kwh"),
            F.sum(F.when(rate.isNull(), kwh).otherwise(0.0)).alias("unpriced_kwh"),
            F.sum(kwh * rate).alias("cost"),
        )
    )


def energy_cost_by_tariff(spark: SparkSession, source: str) -> DataFrame:
    """Price every energy reading at the tariff in effect for its postcode, totalled per property and day."""
    fleet = open_fleet(spark, source)
    return compute_daily_costs(
        fleet.core(READINGS), fleet.homes("postal_code"), fleet.core("utility_tariffs")
    )
