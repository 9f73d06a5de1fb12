"""Unit conversion for temperature and energy readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import equals_normalized
from meterhouse.schemas import POWER, TEMPERATURE


def with_standard_values(readings: DataFrame) -> DataFrame:
    """Add `standard_value`, `standard_unit` (Celsius or kWh) and `unit_status` to typed readings.

    The status is `standard`, `converted` (from Fahrenheit or Wh) or `unknown` (`standard_value` is null).
    """
    metric, unit, value, status = map(
        F.col, ("metric_type", "unit_of_measure", "metric_value", "_status")
    )
    is_temperature = metric == TEMPERATURE
    is_energy = metric == POWER
    is_standard = F.when(is_temperature, equals_normalized(unit, "Celsius")).when(
        is_energy, equals_normalized(unit, "kWh")
    )
    is_convertible = F.when(is_temperature, equals_normalized(unit, "Fahrenheit")).when(
        is_energy, equals_normalized(unit, "Wh")
    )
    converted = F.when(is_temperature, (value - 32) / 1.8).otherwise(value / 1000)
    return readings.withColumn(
        "_status", F.when(is_standard, "standard").when(is_convertible, "converted")
    ).select(
        *readings.columns,
        F.when(status == "standard", value)
        .when(status == "converted", converted)
        .alias("standard_value"),
        F.when(is_temperature, "Celsius").when(is_energy, "kWh").alias("standard_unit"),
        F.coalesce(status, F.lit("unknown")).alias("unit_status"),
    )
