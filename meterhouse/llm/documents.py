"""Shared helpers for reading and identifying documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_join

# Join key for matching results back to documents. Neither column is ever null.
DOC_KEY = ["key_id", "key_text"]

_MAX_ID = (1 << 63) - 1


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def key() -> list[Column]:
    """Return the `DOC_KEY` columns, which sort by ID with nulls last and distinguish texts that share an ID."""
    return [
        F.coalesce(doc_id(), F.lit(_MAX_ID)).alias("key_id"),
        F.hash(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("key_text"),
    ]


def wrap_in_struct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct alongside `extra_cols`, to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def join_doc_results(
    texts: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join full texts to small per-document result rows on `DOC_KEY`.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join with the results
    as the build side avoids sorting the texts.
    """
    return skew_join(texts, results.hint("shuffle_hash"), DOC_KEY, how)
