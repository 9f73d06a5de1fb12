"""Entity resolution for physical devices registered under multiple IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.text import null_if_in
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.components import find_connected_components
from meterhouse.operators.joins import skew_join

# Default MAC address that devices report before they are assigned their own.
PLACEHOLDER_MAC_ADDRESS = "02:00:00:00:00:00"


def resolve_device_identities(devices: DataFrame) -> DataFrame:
    """Label each ID in the typed `devices` with the minimum ID and size of its connected component.

    Each ID is linked only to the minimum ID with the same MAC address or serial number, so the
    edge count for a widely shared identifier is linear rather than quadratic.
    """
    devices_with_id = devices.dropna(subset="device_id")
    mac_address = null_if_in(
        F.replace("mac_address", F.lit("-"), F.lit(":")), [PLACEHOLDER_MAC_ADDRESS]
    )
    identifiers = devices_with_id.select(
        "device_id",
        F.posexplode(F.array(mac_address, "serial_number")).alias("kind", "mark"),
    )
    identifiers = identifiers.where("mark != ''")
    min_ids = identifiers.groupBy("kind", "mark").agg(
        F.min("device_id").alias("first_id")
    )
    components = find_connected_components(
        skew_join(identifiers, min_ids, ["kind", "mark"]).select(
            "device_id", "first_id"
        )
    )

    group_sizes = components.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        devices_with_id.select("device_id")
        .distinct()
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .select("device_id", F.coalesce("root", "device_id").alias("group_id"))
    )
    return skew_join(members, group_sizes, "group_id", "left").fillna({"group_size": 1})


def device_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group device IDs linked directly or transitively by a shared MAC address or serial number."""
    return resolve_device_identities(open_fleet(spark, source).core("devices"))
