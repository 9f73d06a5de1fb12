"""Cluster daily load profiles with k-means.

MLlib's k-means can't be initialised with given clusters. This implementation starts by grouping
devices by the quarter of the day in which they peak, so it is deterministic and never does worse
than that heuristic. Each iteration is one aggregation that collects only the centroids to the driver.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import hour_of_day
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import hourly_energy
from meterhouse.operators.reshape import create_literal_df
from meterhouse.schemas import READINGS
from meterhouse.sources.scratch import materialize

CENTROIDS_TABLE = "models.load_shapes"
NUM_CLUSTERS = 4

Centroids = Mapping[int, list[float]]

_HOURS = 24
# Stop iterating once at most this fraction of devices would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.002
# Squared distances below this are floating-point noise.
_EPSILON = 1e-28


def build_daily_profiles(energy: DataFrame) -> DataFrame:
    """Build each device's `profile` from `hourly_energy` output: each hour's fraction of its mean daily use.

    Devices that are missing an hour of the day or use no energy are excluded.
    """
    hourly_means = energy.groupBy(
        "device_id", hour_of_day("event_hour").alias("hour")
    ).agg(F.avg("hour_kwh").alias("kwh"))
    per_device = hourly_means.groupBy("device_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "kwh"))).alias("day"),
        F.sum("kwh").alias("total"),
    )
    valid_df = per_device.where((F.size("day") == _HOURS) & (F.col("total") > 0))
    return valid_df.select(
        "device_id",
        F.transform("day.kwh", lambda kwh: kwh / F.col("total")).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> tuple[DataFrame, Centroids]:
    """Run k-means and return the assignments (`cluster_id` and `squared_distance` to its centroid) and the centroids."""
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    cluster_id = F.floor(peak_hour * num_clusters / _HOURS).cast("int")
    stats = _summarise_clusters(profiles, cluster_id, cluster_id)
    # Every iteration that reassigns a device lowers the total distance, so the loop terminates.
    while True:
        new_cluster_id = _nearest_centroid(
            _split_widest_cluster(profiles, cluster_id, stats, num_clusters)
        )["cluster_id"]
        new_stats = _summarise_clusters(profiles, new_cluster_id, cluster_id)
        num_reassigned = sum(row.moved for row in new_stats)
        num_devices = sum(row.size for row in new_stats)
        if (
            len(new_stats) == len(stats)
            and num_reassigned <= num_devices * _CONVERGENCE_THRESHOLD
        ):
            break
        cluster_id, stats = new_cluster_id, new_stats

    centroids = _get_centroids(stats)
    assignments = profiles.withColumn("cluster_id", cluster_id)
    distance = _squared_distance(_centroids_literal(centroids)[F.col("cluster_id")])
    return (
        assignments.withColumn("squared_distance", distance).drop("profile"),
        centroids,
    )


def assign_clusters(profiles: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Assign new profiles to the nearest centroid stored in `CENTROIDS_TABLE`."""
    return profiles.withColumn(
        "nearest", _nearest_centroid(dict(centroids_df.collect()))
    ).select("device_id", "nearest.*")


def cluster_load_profiles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Fit and store four typical daily load profiles, and assign every metering device to one."""
    fleet = open_fleet(spark, source, warehouse)
    assignments, centroids = cluster_profiles(
        materialize(build_daily_profiles(hourly_energy(fleet.core(READINGS))))
    )
    centroids_df = create_literal_df(
        spark, sorted(centroids.items()), "cluster_id int, centre array<double>"
    )
    fleet.warehouse.table(CENTROIDS_TABLE).replace(centroids_df)
    return assignments


def _summarise_clusters(
    profiles: DataFrame, cluster_id: Column, prev_cluster_id: Column
) -> list[Row]:
    """Collect one row per cluster with its size, its centroid and the number of members reassigned to it."""
    centroid = F.expr(
        "array(" + ", ".join(f"avg(profile[{hour}])" for hour in range(_HOURS)) + ")"
    )
    assignments = profiles.select(
        "profile", cluster_id.alias("cluster_id"), prev_cluster_id.alias("previous")
    )
    num_reassigned = F.count_if(F.col("cluster_id") != F.col("previous"))
    stats_df = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("size"),
        centroid.alias("mean"),
        num_reassigned.alias("moved"),
    )
    return stats_df.collect()


def _split_widest_cluster(
    profiles: DataFrame, cluster_id: Column, stats: list[Row], num_clusters: int
) -> Centroids:
    """Return the centroids. If a cluster is empty, add one that splits the cluster with the largest squared error."""
    centroids = _get_centroids(stats)
    unused_ids = sorted(set(range(num_clusters)) - set(centroids))
    if not unused_ids:
        return centroids
    distance = _squared_distance(_centroids_literal(centroids)[F.col("cluster_id")])
    spreads = (
        profiles.withColumn("cluster_id", cluster_id)
        .withColumn("distance", distance)
        .groupBy("cluster_id")
        .agg(
            F.sum("distance").alias("spread"),
            F.max(F.struct("distance", "profile")).alias("farthest"),
        )
    )
    widest = (
        spreads.where(F.col("farthest.distance") > _EPSILON)
        .orderBy(F.desc("spread"), "cluster_id")
        .first()
    )
    if widest is None:
        return centroids
    # A small step towards the farthest member splits off about half of the cluster, rather than just that outlier.
    pairs = zip(centroids[widest.cluster_id], widest.farthest.profile, strict=True)
    return {
        **centroids,
        unused_ids[0]: [mean + 0.01 * (farthest - mean) for mean, farthest in pairs],
    }


def _get_centroids(stats: list[Row]) -> Centroids:
    return {row.cluster_id: row.mean for row in stats}


def _centroids_literal(centroids: Centroids) -> Column:
    entries_json = json.dumps(
        [
            {"id": cluster_id, "centre": centroid}
            for cluster_id, centroid in centroids.items()
        ]
    )
    return F.map_from_entries(
        F.from_json(
            F.lit(entries_json), "array<struct<id: int, centre: array<double>>>"
        )
    )


def _squared_distance(centroid: Column) -> Column:
    return F.aggregate(
        F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def to_candidate(entry: Column) -> Column:
        return F.struct(
            _squared_distance(entry["value"]).alias("squared_distance"),
            entry["key"].alias("cluster_id"),
        )

    return F.array_min(
        F.transform(F.map_entries(_centroids_literal(centroids)), to_candidate)
    )
