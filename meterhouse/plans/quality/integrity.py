"""Primary key and referential integrity audits. Neither constraint is enforced upstream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import utc_day
from meterhouse.model.cleaning import clean
from meterhouse.model.fleet import open_fleet
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import union_all
from meterhouse.parallel import run_concurrently
from meterhouse.schemas import ALERTS, TABLE_COLUMNS, READINGS, staged_name
from meterhouse.sources.scratch import materialize

DROPPED_READINGS = "quality.dropped_readings"

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("properties", "customer_id", "customers"),
    ("invoices", "customer_id", "customers"),
    ("rooms", "property_id", "properties"),
    ("devices", "room_id", "rooms"),
    ("devices", "firmware_id", "firmware_releases"),
    (READINGS, "device_id", "devices"),
    (ALERTS, "device_id", "devices"),
    ("properties", "postal_code", "utility_tariffs"),
)


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return row counts for foreign key values, including null, that have no match in `parent_df`."""
    counts = child_df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.join(parent_df.select(column).distinct(), column, "left_anti").toDF(
        "missing_value", "row_count"
    )


def find_null_or_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find null or duplicate keys in the first column, and report whether duplicate rows are identical.

    Key hashes are counted first, so full rows are compared only for the few candidates.
    """
    hashed = df.withColumn("_hash", F.xxhash64(df.columns[0]))
    counts = hashed.groupBy("_hash").agg(
        F.count("*").alias("total"), F.count(df.columns[0]).alias("keyed")
    )
    candidate_hashes = materialize(
        counts.where("total > 1 OR keyed = 0").select("_hash")
    )
    key = F.col("key_value")
    version_count = F.col("version_count")
    problem = (
        F.when(key.isNull(), "null_key")
        .when(version_count == 1, "copies")
        .otherwise("conflict")
    )
    return (
        skew_join(hashed, candidate_hashes, "_hash", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(df.columns[0]).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .where(key.isNull() | (F.col("row_count") > 1))
        .withColumn("problem", problem)
    )


def summarize_join_outcomes(
    readings: DataFrame, devices: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Report whether the fact table's joins drop, load or fan out readings, per device and UTC day."""
    room_counts = rooms.groupBy("room_id").agg(F.count("*").alias("copies"))
    device_matches = skew_join(devices, room_counts, "room_id", "left").groupBy(
        "device_id"
    )
    device_matches = device_matches.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("matches")
    )
    reading_counts = readings.groupBy(
        "device_id", utc_day("timestamp").alias("event_day")
    ).agg(F.count("*").alias("reading_rows"), F.count("reading_id").alias("identified"))
    match_count = F.col("matches")
    outcome = (
        F.when(match_count.isNull(), "unknown_device")
        .when(match_count == 0, "unknown_room")
        .when(match_count == 1, "loaded")
    )
    return reading_counts.join(device_matches, "device_id", "left").select(
        "device_id",
        "event_day",
        outcome.otherwise("multiplied").alias("outcome"),
        "reading_rows",
        F.coalesce(F.col("identified") * match_count, F.lit(0)).alias(
            "counted_in_fact"
        ),
    )


def audit_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Report every orphaned foreign key value with its row count."""
    fleet = open_fleet(spark, source)
    return union_all(
        find_orphan_keys(
            fleet.core(child_table, column), column, fleet.core(parent_table, column)
        ).select(
            F.lit(staged_name(child_table)).alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for child_table, column, parent_table in FOREIGN_KEYS
    )


def audit_repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report null and duplicate keys in all staging tables, distinguishing exact duplicates from conflicts."""
    fleet = open_fleet(spark, source)

    def audit_table(table: str) -> DataFrame:
        return find_null_or_duplicate_keys(fleet.staged(table)).select(
            F.lit(staged_name(table)).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(audit_table, table) for table in TABLE_COLUMNS]
        )
    )


def reconcile_readings(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count readings that the fact table drops, loads or fans out per day, and quarantine the dropped rows."""
    fleet = open_fleet(spark, source, warehouse)
    staged = fleet.staged(READINGS)
    outcomes = materialize(
        summarize_join_outcomes(
            clean(staged, READINGS), fleet.core("devices"), fleet.core("rooms")
        )
    )
    unmatched_devices = outcomes.where(
        F.col("outcome").isin("unknown_device", "unknown_room")
    ).select("device_id", "outcome")
    # Materializing the few unmatched devices tells the planner their size, which avoids shuffling the readings.
    dropped = skew_join(
        staged, materialize(unmatched_devices.distinct()), "device_id", nulls_match=True
    )
    fleet.warehouse.table(DROPPED_READINGS).replace(dropped)
    return outcomes.groupBy("event_day", "outcome").agg(
        F.sum("reading_rows").alias("reading_rows"),
        F.sum("counted_in_fact").alias("counted_in_fact"),
    )
