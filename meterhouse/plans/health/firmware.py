"""Firmware patch exposure and alert rates. Device and release inputs must be typed, with one row per ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.model.alerts import is_critical
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import filter_not_null
from meterhouse.operators.running import over_following, with_running_aggregates
from meterhouse.schemas import ALERTS


def missed_patches(devices: DataFrame, releases: DataFrame) -> DataFrame:
    """Count the critical patches released after each device's firmware release date and derive its exposure status."""
    release_date = F.col("release_date")
    missed_count = F.col("missed_patches")
    # Explode each critical patch into two rows: a patch row, and a release row that sorts after all same-day patches.
    release_flags = F.when(F.col("is_critical_patch"), F.lit([False, True])).otherwise(
        F.lit([True])
    )
    timeline = filter_not_null(releases, "release_date").withColumn(
        "is_release", F.explode(release_flags)
    )
    is_patch = ~F.col("is_release")
    exposures = with_running_aggregates(
        timeline,
        [],
        ["release_date", "is_release"],
        F.year(release_date),
        missed_patches=over_following(F.sum, is_patch.cast("long")),
        exposed_since=over_following(F.min, F.when(is_patch, release_date)),
    )
    release_exposures = exposures.where("is_release").fillna({"missed_patches": 0})
    status = (
        F.when(release_date.isNull(), "unknown")
        .when(missed_count > 0, "exposed")
        .otherwise("current")
    )
    return skew_join(devices, release_exposures, "firmware_id", "left").select(
        "device_id",
        "firmware_id",
        release_date,
        missed_count,
        "exposed_since",
        status.alias("status"),
    )


def compute_alert_rates(
    devices: DataFrame, releases: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute distinct alert counts and rates per device model and release, including devices with no alerts."""
    per_device = (
        alerts.dropna(subset=["device_id", "alert_id"])
        .groupBy("device_id", "alert_id")
        .agg(F.bool_or(is_critical()).alias("critical"))
        .groupBy("device_id")
        .agg(F.count("*").alias("alerts"), F.count_if("critical").alias("critical"))
    )
    count_columns = [
        "device_count",
        "alerting_devices",
        "alert_count",
        "critical_count",
    ]
    return (
        devices.join(per_device, "device_id", "left")
        .groupBy("device_model", "firmware_id")
        .agg(F.count("*"), F.count("alerts"), F.sum("alerts"), F.sum("critical"))
        .toDF("device_model", "firmware_id", *count_columns)
        .fillna(0)
        .join(releases, "firmware_id", "left")
        .select(
            "device_model",
            "firmware_id",
            F.col("version_string").alias("firmware_version"),
            *count_columns
        )
        .withColumn("alerts_per_device", F.col("alert_count") / F.col("device_count"))
    )


def firmware_patch_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of critical patches released since each device's installed firmware."""
    fleet = open_fleet(spark, source)
    releases = fleet.unique("firmware_releases", "release_date", "is_critical_patch")
    return missed_patches(fleet.unique("devices", "firmware_id"), releases)


def alert_rate_by_firmware(spark: SparkSession, source: str) -> DataFrame:
    """Return alert rates by device model and firmware release, including devices with no alerts."""
    fleet = open_fleet(spark, source)
    return compute_alert_rates(
        fleet.unique("devices", "firmware_id", "device_model"),
        fleet.unique("firmware_releases", "version_string"),
        fleet.core(ALERTS, "alert_id", "device_id", "security_level"),
    )
