"""Structured Streaming jobs that maintain the tables in the `live` layer.

Each job has a `start_...` function that takes streaming DataFrames and returns the running query,
and a `(spark, source, warehouse)` entry point that processes all available data and returns the
stored result. Both resume where they stopped when rerun against the same warehouse.

Readings can arrive days late and must not be dropped, so no event-time watermark is set. Unbounded
state is instead stored in tables partitioned by day, and each batch reads only the affected partitions.
"""
