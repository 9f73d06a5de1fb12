"""Standardization beyond basic cleaning: postcode parsing and unit conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.postcodes import normalize_postcode, postcode_parts
from meterhouse.model.fleet import open_fleet
from meterhouse.model.units import with_standard_values
from meterhouse.schemas import POWER, READINGS, TEMPERATURE


def with_postcode_parts(df: DataFrame, column: str = "postal_code") -> DataFrame:
    """Add a format validity flag and the canonical postcode, area, district and sector."""
    normalized = df.withColumn("_compact", normalize_postcode(F.col(column)))
    return normalized.withColumns(postcode_parts(F.col("_compact"))).drop("_compact")


def parse_postcodes(spark: SparkSession, source: str) -> DataFrame:
    """Validate the format of each property's postcode and split it into area, district and sector."""
    return with_postcode_parts(
        open_fleet(spark, source).core("properties", "property_id", "postal_code")
    )


def normalize_units(spark: SparkSession, source: str) -> DataFrame:
    """Convert temperature and energy readings to Celsius and kWh so they can be aggregated across devices."""
    readings = (
        open_fleet(spark, source)
        .core(READINGS)
        .where(F.col("metric_type").isin(TEMPERATURE, POWER))
    )
    return with_standard_values(readings).drop("metric_value", "unit_of_measure")
