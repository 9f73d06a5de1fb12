"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the labels
and benchmark tables. Every stage but the last preserves its input columns, and empty input produces
empty output. The first stage drops null and empty texts and the third drops duplicate rows; if other
stages receive such rows, the underlying operator determines how they are handled.

Each stage caps the session's batch sizes to suit full-text rows. The caps stay in effect after the call
because results are evaluated lazily on write. `run` and `restoring_batches` restore the original settings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.decontamination import remove_contaminated
from meterhouse.llm.jaccard import without_near_duplicates
from meterhouse.llm.line_dedup import without_repeated_lines
from meterhouse.llm.packing import pack
from meterhouse.llm.quality import filter_by_quality
from meterhouse.llm.queries import PACKED_END_ID, default_tokenizer, read_table
from meterhouse.sources.scratch import create_scratch_folder, scratch_scope
from meterhouse.sources.sizing import limit_text_batch_sizes, restoring_batches


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    limit_text_batch_sizes(spark)
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, drop documents left empty, and recompute `n_chars` if present."""
    limit_text_batch_sizes(spark)
    deduplicated = without_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    limit_text_batch_sizes(spark)
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    limit_text_batch_sizes(spark)
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their IDs, into 4096-token sequences."""
    limit_text_batch_sizes(spark)
    return pack(docs, default_tokenizer(), PACKED_END_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back. Once it
    is written, the stage's temporary files and the previous stage's output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    with restoring_batches(spark):
        for name, stage in STAGES:
            folder = create_scratch_folder(spark)
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet((folder / name).path)
            if previous_folder:
                previous_folder.discard()
            docs, previous_folder = spark.read.parquet((folder / name).path), folder
    return docs
