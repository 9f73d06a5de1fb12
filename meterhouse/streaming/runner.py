"""Shared streaming helpers for starting queries and merging micro-batches into stored totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.clock import HOUR
from meterhouse.model.cleaning import clean
from meterhouse.operators.reshape import Aggregate, merge_totals
from meterhouse.schemas import TABLE_COLUMNS, READINGS, build_string_schema
from meterhouse.sources.periods import build_partition_filter
from meterhouse.sources.scratch import scratch_scope
from meterhouse.sources.tables import Table
from meterhouse.sources.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `on_batch`, with a label that is stable across replays.

    With a `trigger_interval` such as `"1 minute"`, the query runs until stopped. Otherwise it processes
    all available data and terminates. The checkpoint is stored in the warehouse with the output tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            on_batch(batch_df, f"batch-{batch_id}")

    checkpoint = warehouse.root / "_checkpoints" / name
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def merge_batch_totals(
    table: Table,
    totals_df: DataFrame,
    aggregations: Mapping[str, Aggregate],
    label: str,
) -> DataFrame:
    """Upsert a batch's totals (one row per key) into a time-partitioned table and return the changed rows.

    Reads only the hours in the batch and shuffles only its keys. `totals_df` is evaluated several times.
    """
    if table.exists():
        existing_df = table.read(
            build_partition_filter(totals_df, table.day_of, seconds=HOUR),
            keys=totals_df.select(*table.key),
        )
        totals_df = merge_totals(
            existing_df.unionByName(totals_df), table.key, aggregations
        ).select(*totals_df.columns)
    return table.upsert(totals_df, label)


def parse_staged_readings(staged_df: DataFrame) -> DataFrame:
    """Return typed readings. Rows without a valid timestamp keep their raw values as JSON in `untimed`."""
    typed_df = clean(
        staged_df.withColumn("untimed", F.struct(*TABLE_COLUMNS[READINGS])), READINGS
    )
    return typed_df.withColumn(
        "untimed", F.when(F.col("timestamp").isNull(), F.to_json("untimed"))
    )


def untimed(grouped_df: DataFrame) -> DataFrame:
    """Restore staged readings with no valid timestamp, repeating each `untimed` record `copies` times."""
    exploded_df = grouped_df.dropna(subset="untimed").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select(
        F.from_json("untimed", build_string_schema(TABLE_COLUMNS[READINGS])).alias(
            "staged"
        )
    ).select("staged.*")
