"""Decode live feed messages, each of which contains one reading as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.json_text import parse_json_object
from meterhouse.functions.reuse import built_once
from meterhouse.model.cleaning import clean, typed_columns
from meterhouse.operators.reshape import with_pushdown_barrier
from meterhouse.schemas import TABLE_COLUMNS, READINGS


def decode_feed(feed: DataFrame) -> DataFrame:
    """Add `is_readable` and the typed reading columns to each message.

    `is_readable` is true if the payload is a single valid JSON object. Otherwise the reading columns are null.
    """
    parsed = with_pushdown_barrier(
        feed.withColumn("reading", _parse_reading()), "reading"
    )
    flattened = parsed.select(
        *feed.columns, F.col("reading").isNotNull().alias("is_readable"), "reading.*"
    )
    return clean(flattened, READINGS)


@built_once
def _parse_reading() -> Column:
    string_columns = [
        column
        for column in TABLE_COLUMNS[READINGS]
        if column not in typed_columns(READINGS)
    ]
    return parse_json_object(
        F.col("payload"), TABLE_COLUMNS[READINGS], verbatim=string_columns
    )
