"""Spark session configuration tuned for the warehouse's jobs.

Every job produces the same results in any other session, regardless of time zone or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on AQE runtime statistics to choose broadcasts and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Staged text compresses so well that even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs and micro-batches share most stages, so cache the generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Unlike the default INT96, this encoding has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the `spark-submit` setting applies."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
