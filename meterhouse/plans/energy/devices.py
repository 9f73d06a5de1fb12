"""Per-device energy anomaly detection and smoothing. Windows run over hourly aggregates, never raw readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import HOUR, period_number
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import hourly_energy
from meterhouse.operators.timeseries import smooth_hourly
from meterhouse.schemas import READINGS

# Fraction of the smoothed value retained after each elapsed hour.
HOURLY_DECAY_FACTOR = 0.8

# A baseline with a standard deviation at or below this is treated as constant and has no meaningful z-score.
_VARIATION_EPSILON = 1e-6


def find_anomalous_hours(
    energy: DataFrame,
    lookback_hours: int = 24,
    min_hours: int = 12,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return `hourly_energy` rows whose absolute z-score against the preceding `lookback_hours` exceeds `z_threshold`."""
    baseline_window = (
        Window.partitionBy("device_id")
        .orderBy("_hour")
        .rangeBetween(-lookback_hours, -1)
    )
    baseline_columns = {
        "baseline_hours": F.count("*").over(baseline_window),
        "baseline_mean": F.avg("hour_kwh").over(baseline_window),
        "baseline_stddev": F.stddev_samp("hour_kwh").over(baseline_window),
    }
    has_valid_baseline = (F.col("baseline_hours") >= min_hours) & (
        F.col("baseline_stddev") > _VARIATION_EPSILON
    )
    stddev = F.when(has_valid_baseline, F.col("baseline_stddev"))
    return (
        energy.withColumn("_hour", period_number("event_hour", HOUR))
        .withColumns(baseline_columns)
        .withColumn("z_score", (F.col("hour_kwh") - F.col("baseline_mean")) / stddev)
        .where(F.abs("z_score") > z_threshold)
        .drop("_hour")
    )


def rolling_power_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Return hours in which a device's energy use is an outlier against its trailing 24-hour baseline."""
    return find_anomalous_hours(hourly_energy(open_fleet(spark, source).core(READINGS)))


def smooth_device_load(spark: SparkSession, source: str) -> DataFrame:
    """Apply exponential smoothing to each device's hourly energy. Decay continues through reporting gaps."""
    energy = hourly_energy(open_fleet(spark, source).core(READINGS))
    return smooth_hourly(
        energy,
        "event_hour",
        "hour_kwh",
        ["device_id"],
        HOURLY_DECAY_FACTOR,
        "smoothed_kwh",
    )
