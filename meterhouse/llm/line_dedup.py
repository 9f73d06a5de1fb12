"""Deduplicate repeated line spans with a sliding window, using only built-in Spark functions.

A chunk starts at every line, so the overlapping chunks of a repeated passage cover all of it,
regardless of the surrounding text. Chunks are first counted by hash. Only those with a repeated hash
are then compared byte by byte, and the confirmed duplicates are merged into contiguous spans.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.reuse import evaluate_once
from meterhouse.llm.documents import (
    DOC_KEY,
    wrap_in_struct,
    doc_id,
    key,
    join_doc_results,
)
from meterhouse.llm.steps import checkpoint
from meterhouse.operators.joins import skew_join

_BLANKS = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. A chunk is any `min_lines` consecutive non-blank lines; shorter texts have no chunks.

    Blank lines are ignored in comparisons. They attach to the previous non-blank line, or to the first
    one if they are at the start of the text.
    """

    min_lines: int = 2

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("a chunk holds at least one line")

    def chunks(self, lines: Column) -> Column:
        """Return an array of chunks, each with its `first` line number (1-based), `n_lines` and `hash`."""

        def build_chunks(line_nums: Column) -> Column:
            def build_chunk(line_num: Column, index: Column) -> Column:
                first = F.when(index > 0, line_num).otherwise(1)
                n_lines = (
                    F.coalesce(
                        F.get(line_nums, index + self.min_lines), F.size(lines) + 1
                    )
                    - first
                )
                content = (
                    F.get(lines, F.get(line_nums, index + offset) - 1)
                    for offset in range(self.min_lines)
                )
                return F.struct(
                    first.alias("first"),
                    n_lines.alias("n_lines"),
                    F.xxhash64(*content).alias("hash"),
                )

            n_chunks = F.size(line_nums) - self.min_lines + 1
            return F.when(
                n_chunks > 0, F.transform(F.slice(line_nums, 1, n_chunks), build_chunk)
            )

        non_blank_line_nums = F.transform(
            lines, lambda line, index: F.when(_is_non_blank(line), index + 1)
        )
        return evaluate_once(F.array_compact(non_blank_line_nums), build_chunks)


def dedup_lines(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_removed_lines` and `n_removed_chunks` per document.

    Lines are split on `\\n`. A chunk is removed if an identical chunk ends before it, ordered by `doc_id`
    (nulls last) and position, including within the same text. Overlapping or adjacent removed chunks
    count as one. A null text has no lines and stays null. Rows with the same id and text share a
    position, so they get the same result and are not deduplicated against each other.
    """
    return _deduplicate(docs.select(doc_id(), "text"), config).select(
        "row.doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks"
    )


def without_repeated_lines(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Replace each text with its `dedup_lines` result, dropping documents that deduplication left blank."""
    deduped = _deduplicate(docs, config).where(
        (F.col("n_removed_chunks") == 0) | F.col("text").rlike(r"\S")
    )
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    joined = join_doc_results(
        wrap_in_struct(docs, *key()), _find_duplicate_chunks(docs, config)
    )
    text = F.col("row.text").cast("string")
    chunks = F.coalesce("chunks", F.array())
    n_removed_lines = F.aggregate(
        chunks, F.lit(0).cast("long"), lambda total, chunk: total + chunk.n_lines
    )
    result = F.struct(
        F.when(F.size(chunks) > 0, evaluate_once(_split_lines(text), _remaining_text))
        .otherwise(text)
        .alias("text"),
        F.when(text != "", F.size(_split_lines(text)))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        n_removed_lines.alias("n_removed_lines"),
        F.size(chunks).cast("long").alias("n_removed_chunks"),
    )
    return joined.select("row", result.alias("result")).select("row", "result.*")


def _find_duplicate_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each affected document's `chunks` that duplicate an earlier one, sorted and merged into spans."""
    texts = docs.select(*key(), F.col("text").cast("string"))
    chunks = texts.select(
        *DOC_KEY,
        F.inline_outer(evaluate_once(_split_lines(F.col("text")), config.chunks))
    )
    chunks = checkpoint(chunks.dropna(subset="hash"))
    duplicate_hashes = chunks.groupBy("hash").count().where("count > 1").select("hash")
    candidates = checkpoint(
        _group_by_document(skew_join(chunks, duplicate_hashes, "hash", "left_semi"))
    )

    def with_bytes(lines: Column) -> Column:
        def add_bytes(chunk: Column) -> Column:
            content = F.array_join(
                F.filter(F.slice(lines, chunk.first, chunk.n_lines), _is_non_blank),
                "\n",
            )
            return chunk.withField("bytes", content.cast("binary"))

        return evaluate_once(F.transform("chunks", add_bytes), with_overlaps)

    def with_overlaps(chunks: Column) -> Column:
        """Add `firsts`, the start lines of each chunk and of the identical chunks that start inside it.

        Removing those overlapping chunks would delete part of a first occurrence.
        """

        def add_start_lines(chunk: Column, index: Column) -> Column:
            window = F.array(
                *(F.get(chunks, index + offset) for offset in range(config.min_lines))
            )
            matches = F.filter(
                window,
                lambda other: (other.first < _chunk_end(chunk))
                & (other.bytes == chunk.bytes),
            )
            return chunk.withField("firsts", matches.first)

        return F.transform(chunks, add_start_lines)

    contents = join_doc_results(texts, candidates, "inner")
    contents = contents.select(
        *DOC_KEY, F.inline_outer(evaluate_once(_split_lines(F.col("text")), with_bytes))
    )
    # Group by bytes to rule out hash collisions. Each task shuffles only one row per distinct chunk.
    originals = (
        contents.groupBy("bytes")
        .agg(F.min(F.struct(*DOC_KEY, "firsts")).alias("place"))
        .select("place.*")
    )
    originals = originals.select(*DOC_KEY, F.explode("firsts").alias("first"))
    duplicates = candidates.select(*DOC_KEY, F.inline("chunks")).join(
        originals, [*DOC_KEY, "first"], "left_anti"
    )
    return checkpoint(
        _group_by_document(duplicates).withColumn(
            "chunks", evaluate_once(F.col("chunks"), _runs)
        )
    )


def _group_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("first", "n_lines"))).alias("chunks")
    )


def _runs(chunks: Column) -> Column:
    """Merge overlapping or adjacent chunks. The input must be sorted."""

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            _chunk_end(F.get(chunks, index - 1)) < F.get(chunks, index).first,
            F.lit(True),
        )

    def build_span(first_chunk: Column, last_chunk: Column) -> Column:
        return first_chunk.withField(
            "n_lines", _chunk_end(last_chunk) - first_chunk.first
        )

    first_chunks = F.filter(chunks, lambda _chunk, index: has_gap_before(index))
    return F.zip_with(
        first_chunks,
        F.filter(chunks, lambda _chunk, index: has_gap_before(index + 1)),
        build_span,
    )


def _remaining_text(lines: Column) -> Column:
    starts = F.array_prepend(F.transform("chunks", _chunk_end), 1)
    ends = F.array_append(F.col("chunks.first"), F.size(lines) + 1)
    retained_spans = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start, end - start)
    )
    return F.array_join(F.flatten(retained_spans), "\n")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANKS)) != ""


def _chunk_end(chunk: Column) -> Column:
    return chunk.first + chunk.n_lines
