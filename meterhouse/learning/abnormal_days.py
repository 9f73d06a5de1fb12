"""Anomaly detection for device-days that deviate from the device model's baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import utc_day
from meterhouse.model.alerts import is_critical
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_timestamped_readings, metric_value
from meterhouse.model.units import with_standard_values
from meterhouse.operators.joins import skew_join
from meterhouse.operators.running import over_preceding, with_running_aggregates
from meterhouse.schemas import ALERTS, POWER, READINGS, TEMPERATURE
from meterhouse.sources.scratch import materialize

BASELINES_TABLE = "models.normal_device_days"

# Features used to score a device-day, each mapped to its minimum spread. Without this
# floor, a low-variance feature would make the smallest change look extreme.
FEATURES = {
    "log_readings": 0.3,
    "unreadable_share": 0.05,
    "mean_temperature_c": 1.0,
    "log_temperature_range": 0.3,
    "log_energy": 0.3,
    "negative_energy_share": 0.02,
    "log_alerts": 0.5,
    "log_critical_alerts": 0.4,
}

# A day is anomalous if any feature's robust z-score (distance from the device model's median,
# divided by the spread) reaches this threshold.
ANOMALY_THRESHOLD = 4.0

# Minimum daily readings for a narrow temperature range to indicate a stuck sensor.
_MIN_RANGE_READINGS = 12
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def build_device_day_features(
    readings: DataFrame, alerts: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute `FEATURES` per device and UTC day, null where not applicable. `devices` must be deduplicated.

    A device-day is included if it has readings, or if it has alerts and falls within the date range of the
    fleet's readings. Alert-only days get a reading count of zero, which can itself indicate an anomaly.
    """
    group_keys = ["device_id", utc_day("timestamp").alias("event_day")]
    degrees = metric_value(TEMPERATURE, "standard_value")
    kwh = metric_value(POWER, "standard_value")
    # The log scale exposes stuck sensors as well as erratic ones.
    log_temperature_range = F.log(F.max(degrees) - F.min(degrees) + 0.05)
    daily_readings = with_standard_values(
        filter_timestamped_readings(readings)
    ).groupBy(*group_keys)
    daily_readings = daily_readings.agg(
        F.log1p(F.count("*")).alias("log_readings"),
        F.count(degrees).alias("temperatures"),
        F.avg(F.col("metric_value").isNull().cast("int")).alias("unreadable_share"),
        F.avg(degrees).alias("mean_temperature_c"),
        log_temperature_range.alias("log_temperature_range"),
        F.asinh(F.sum(kwh)).alias("log_energy"),
        F.avg((kwh < 0).cast("int")).alias("negative_energy_share"),
    )
    daily_alerts = (
        filter_timestamped_readings(alerts)
        .groupBy(*group_keys, "alert_id")
        .agg(F.bool_or(is_critical()).alias("critical"))
        .groupBy("device_id", "event_day")
        .agg(
            F.log1p(F.count("*")).alias("log_alerts"),
            F.log1p(F.count_if("critical")).alias("log_critical_alerts"),
        )
    )
    daily_readings = materialize(daily_readings)
    bounds = (
        daily_readings.agg(agg_func("event_day")).scalar()
        for agg_func in (F.min, F.max)
    )
    days = daily_readings.join(
        daily_alerts.where(F.col("event_day").between(*bounds)),
        ["device_id", "event_day"],
        "full",
    )
    return days.fillna(0, ["log_readings", "log_alerts", "log_critical_alerts"]).join(
        devices, "device_id"
    )


def fit_baselines(days: DataFrame) -> DataFrame:
    """Compute each feature's median and spread per device model. Quartiles keep faults from skewing the baseline."""
    days = days.withColumn(
        "log_temperature_range",
        F.when(F.col("temperatures") > 1, F.col("log_temperature_range")),
    )
    quartiles = days.groupBy("device_model").agg(
        *(
            F.percentile_approx(feature, [0.25, 0.5, 0.75]).alias(feature)
            for feature in FEATURES
        )
    )
    baseline_columns = (
        F.struct(
            F.get(feature, 1).alias("median"),
            F.greatest(
                (F.get(feature, 2) - F.get(feature, 0)) / _IQR_PER_STDDEV,
                F.lit(min_spread),
            ).alias("spread"),
        ).alias(f"normal_{feature}")
        for feature, min_spread in FEATURES.items()
    )
    return quartiles.select("device_model", *baseline_columns)


def rank_abnormal_days(
    days: DataFrame, baselines: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return anomalous days with their top-scoring feature, ranked from 1 by descending `score`. Ties share a rank."""
    feature_scores = (
        F.struct(
            (_anomaly_score(feature) / F.col(f"normal_{feature}.spread")).alias(
                "score"
            ),
            F.lit(feature).alias("sign"),
            F.col(feature).alias("observed"),
            F.col(f"normal_{feature}.median").alias("normal"),
        )
        for feature in FEATURES
    )
    scored = skew_join(days, baselines, "device_model", nulls_match=True).withColumn(
        "worst", F.greatest(*feature_scores)
    )
    anomalies = scored.select(
        "device_id", "event_day", "device_model", "worst.*"
    ).where(F.col("score") >= min_score)
    anomalies = materialize(anomalies)

    score_counts = (
        anomalies.groupBy("score")
        .agg(F.count("*").alias("days"))
        .withColumn("mildness", -F.col("score"))
    )
    bucket = F.floor(F.asinh("mildness") * 1000)
    ranks = with_running_aggregates(
        score_counts,
        [],
        ["mildness"],
        bucket,
        worse=over_preceding(F.sum, F.col("days")),
    )
    ranks = ranks.select("score", (F.coalesce("worse", F.lit(0)) + 1).alias("rank"))
    return skew_join(anomalies, ranks, "score").select("rank", *anomalies.columns)


def detect_abnormal_device_days(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Fit and store a daily baseline per device model, and rank the device-days that deviate from it."""
    fleet = open_fleet(spark, source, warehouse)
    alerts = fleet.core(ALERTS, "alert_id", "device_id", "timestamp", "security_level")
    days = materialize(
        build_device_day_features(
            fleet.core(READINGS), alerts, fleet.unique("devices", "device_model")
        )
    )
    return rank_abnormal_days(
        days, fleet.warehouse.table(BASELINES_TABLE).replace(fit_baselines(days))
    )


def _anomaly_score(feature: str) -> Column:
    deviation = F.col(feature) - F.col(f"normal_{feature}.median")
    if feature != "log_temperature_range":
        return F.abs(deviation)
    return F.when(
        (deviation > 0) | (F.col("temperatures") >= _MIN_RANGE_READINGS),
        F.abs(deviation),
    )
