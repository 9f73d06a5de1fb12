"""Jobs that run each operator with default settings on the full tables of a corpus folder.

The folder contains `documents`, `pages`, `labels` and `benchmark`, each stored as `<table>.parquet`. For
operators with large outputs, the jobs return counts and checksums instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.decontamination import find_leaks
from meterhouse.llm.html_text import extract_pages
from meterhouse.llm.jaccard import near_duplicate_groups
from meterhouse.llm.language_model import train_language_model
from meterhouse.llm.line_dedup import dedup_lines
from meterhouse.llm.packing import pack
from meterhouse.llm.quality import evaluate_quality
from meterhouse.llm.repeats import remove_repeats
from meterhouse.llm.token_files import read_tokens, write_tokens
from meterhouse.llm.toxicity import fit_toxicity
from meterhouse.sources.folders import Folder
from meterhouse.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
# End-of-document token ids for packed sequences and token files, respectively.
PACKED_END_ID, STORED_END_ID = 2, 1
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet((Folder(spark, source) / f"{name}.parquet").path)


def default_tokenizer() -> str:
    """Return the path to the default tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, source, "documents"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, capping false rejections at 5% per language."""
    return evaluate_quality(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_pages(read_table(spark, source, "pages"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    return dedup_lines(read_table(spark, source, "documents"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 2/3 of the labels."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    scores = fit_toxicity(
        docs, read_table(spark, source, "labels").where(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and return each document's best alignment with an item."""
    return find_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = pack(
        read_table(spark, source, "documents"), default_tokenizer(), PACKED_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def removed_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes, returning per-document counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files (to a scratch folder by default) and read back one row per document."""
    path = output or (create_scratch_folder(spark) / "tokens").path
    write_tokens(
        read_table(spark, source, "documents"), path, default_tokenizer(), STORED_END_ID
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
