"""Exact substring deduplication with a suffix array that is built bucket by bucket.

Every window of `min_bytes` has a content-defined anchor: the position of its minimum hash (its minimizer).
Equal windows have equal anchors, so bucketing the suffix array by the anchor's bytes keeps long common
prefixes in one bucket. Adjacent windows that share an anchor are shuffled together as a segment, and
segments in singleton buckets are filtered out first. `intervals` finds each bucket's maximal repeats.

An oversized bucket is never sorted whole. Its segments are deduplicated, and its windows are
repartitioned into finer buckets by more of their bytes, ultimately all of them. Hashes are only used
for partitioning: every repeat is verified by comparing bytes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.arrays import BYTE_MASKS, GOLDEN_RATIO_64, Ragged, TextBuffer
from meterhouse.llm.documents import DOC_KEY, doc_id, key, join_doc_results
from meterhouse.llm.intervals import Repeat, Segment, maximal_repeats
from meterhouse.llm.steps import checkpoint
from meterhouse.llm.tasks import Columns, map_partitions, text_slices
from meterhouse.operators.joins import skew_join

_SLICE_BYTES = 1 << 17
_ROWS_PER_BATCH = 20_000
# Each refinement splits an oversized bucket's windows into this many bands by their distance to the anchor.
_BANDS = 12


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeats are at least `min_bytes` long. A task sorts at most `bucket_rows` segments at a time."""

    min_bytes: int = 200
    bucket_rows: int = 512

    def __post_init__(self):
        if self.min_bytes < 1 or self.bucket_rows < 4:
            raise ValueError(
                "min_bytes must be positive, and a bucket hold at least four segments"
            )

    @property
    def anchor_bytes(self) -> int:
        """The anchor length. Longer anchors have fewer chance collisions, but produce more segments."""
        return (self.min_bytes * 2 + 6) // 7

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_bytes - self.anchor_bytes + 1


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated substrings and return each document's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    Every occurrence is removed, including the first and those that overlap or share a document.
    Spans are sorted, maximal, zero-based UTF-8 byte ranges from `start` to `end` (exclusive), and
    may split a character. Null text is treated as empty. Duplicate rows count as repeats of each other.
    """
    texts = _as_bytes(docs)
    spans = _search_buckets(
        _colliding_segments(texts, config),
        config,
        config.choices,
        _merged_spans,
        _merged,
    )
    spans = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    joined = join_doc_results(texts, checkpoint(spans)).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("text"))
    pieces = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    deduplicated = F.array_join(pieces, "").cast("binary")
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        deduplicated.alias("kept"),
    )


def repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per repeat occurrence: `repeat_id`, `n_occurrences`, `doc_id`, and byte offsets `start`, `end`.

    A repeat extends as far as exactly this set of occurrences matches. A substring with additional
    occurrences is a separate repeat and may split the longer one in two. Duplicate rows are listed
    once. The result can be much larger than the corpus if many texts are near-duplicates.
    """
    texts = _as_bytes(docs)
    spans = _search_buckets(
        _colliding_segments(texts, config),
        config,
        config.choices,
        _occurrence_spans,
        DataFrame.distinct,
    )
    spans = checkpoint(spans)
    # A long repeat is found in parts, one per bucket. All parts have the same offsets between their occurrences.
    first_starts = spans.groupBy("repeat").agg(
        F.min(F.struct(*DOC_KEY, "start")).start.alias("first")
    )
    shifted = checkpoint(
        skew_join(spans, first_starts, "repeat").withColumn(
            "shift", F.col("start") - F.col("first")
        )
    )
    parts = shifted.groupBy("repeat").agg(
        F.bit_xor(F.xxhash64(*DOC_KEY, "shift")).alias("pattern"),
        F.count("*").alias("n_occurrences"),
        F.min("first").alias("start"),
        F.min(F.col("end") - F.col("shift")).alias("end"),
    )
    merged_repeats = _merged(parts, ["pattern", "n_occurrences"])
    return skew_join(
        shifted.select("repeat", "doc_id", "shift"), merged_repeats, "repeat"
    ).select(
        F.col("repeat").alias("repeat_id"),
        "n_occurrences",
        "doc_id",
        *((F.col(name) + F.col("shift")).alias(name) for name in ("start", "end")),
    )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        *key(),
        doc_id(),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def _split_segments(
    texts: TextBuffer, config: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, and its start, end and anchor as byte offsets into the whole buffer."""
    size = len(texts.data)
    # With the position in the low 32 bits, a window's minimum identifies its leftmost minimum hash.
    minimizers = (
        texts.eights[:size] & BYTE_MASKS[min(config.anchor_bytes, 8)]
    ) * GOLDEN_RATIO_64
    minimizers &= ~BYTE_MASKS[4]
    minimizers |= np.arange(size, dtype=np.uint64)
    width = 1
    while width < config.choices:
        step = min(width, config.choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    window_limits = np.maximum(texts.bounds[1:] - config.min_bytes, texts.bounds[:-1])
    splits = np.unique(
        np.concatenate(
            [
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                texts.bounds,
                window_limits,
            ]
        )
    )
    text_indices = np.searchsorted(texts.bounds, splits[:-1], "right") - 1
    valid = np.flatnonzero(splits[:-1] < window_limits[text_indices])
    anchors = (minimizers[splits[valid]] & BYTE_MASKS[4]).astype(np.int64)
    return (
        text_indices[valid],
        splits[valid],
        splits[valid + 1] - 1 + config.min_bytes,
        anchors,
    )


def _colliding_segments(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the segments that share a bucket. A counting pass finds singletons without shuffling their bytes."""

    def extract_segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, _SLICE_BYTES):
            buffer = TextBuffer(batch["text"])
            text_indices, starts, _, anchors = _split_segments(buffer, config)
            yield {name: batch[name].take(text_indices) for name in DOC_KEY} | {
                "start": starts - buffer.bounds[text_indices],
                "bucket": buffer.hashes(
                    anchors, np.full(len(anchors), config.anchor_bytes)
                ).view(np.int64),
            }

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, _SLICE_BYTES):
            buffer = TextBuffer(batch["text"])
            excluded = Ragged.from_arrow(batch["alone"])
            segments, content = (
                np.stack(_split_segments(buffer, config)),
                buffer.data.tobytes(),
            )
            segments = segments[
                :,
                ~np.isin(
                    segments[1],
                    excluded.values + buffer.bounds[excluded.owners],
                    kind="table",
                ),
            ]
            for offset in range(0, segments.shape[1], _ROWS_PER_BATCH):
                text_indices, starts, ends, anchors = segments[
                    :, offset : offset + _ROWS_PER_BATCH
                ]
                yield {
                    name: batch[name].take(text_indices)
                    for name in (*DOC_KEY, "doc_id")
                } | {
                    "start": starts - buffer.bounds[text_indices],
                    "bucket": buffer.hashes(
                        anchors, np.full(len(anchors), config.anchor_bytes)
                    ).view(np.int64),
                    "data": [
                        content[start:end]
                        for start, end in zip(
                            starts.tolist(), ends.tolist(), strict=True
                        )
                    ],
                    "anchor": anchors - starts,
                }

    key_schema = "key_id long, key_text int, start int, bucket long"
    buckets = map_partitions(
        texts.drop("doc_id"), extract_segment_keys, key_schema
    ).groupBy("bucket")
    buckets = buckets.agg(
        F.count("*").alias("segments"),
        *(F.min(name).alias(name) for name in (*DOC_KEY, "start")),
    )
    singletons = (
        buckets.where("segments = 1")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("start").alias("alone"))
    )
    joined = join_doc_results(texts, singletons).withColumn(
        "alone", F.coalesce("alone", F.array())
    )
    segments = map_partitions(
        joined, extract_segments, f"{key_schema}, doc_id long, data binary, anchor int"
    )
    return segments.withColumn("copies", F.lit(1).cast("long"))


# Maps a bucket's repeats to (repeat index, segment index, start, end) rows, with offsets relative to the segment.
_SpanReporter = Callable[[Iterator[Repeat]], Iterable[tuple[int, int, int, int]]]


def _occurrence_spans(repeats: Iterator[Repeat]) -> Iterable[tuple[int, int, int, int]]:
    for repeat_index, (length, occurrences) in enumerate(repeats):
        yield from (
            (repeat_index, segment_index, offset, offset + length)
            for segment_index, offset in occurrences
        )


def _merged_spans(repeats: Iterator[Repeat]) -> Iterable[tuple[int, int, int, int]]:
    """Return one merged span per segment. All of a segment's repeats contain the anchor, so they overlap."""
    lengths: dict[tuple[int, int], int] = {}
    for length, occurrences in reversed(list(repeats)):
        lengths.update(dict.fromkeys(occurrences, length))
    spans: dict[int, tuple[int, int]] = {}
    for (segment_index, offset), length in lengths.items():
        start, end = spans.get(segment_index, (offset, 0))
        spans[segment_index] = min(start, offset), max(end, offset + length)
    return [
        (0, segment_index, start, end) for segment_index, (start, end) in spans.items()
    ]


def _search_buckets(
    segments: DataFrame,
    config: RepeatSearchConfig,
    max_windows: int,
    reporter: _SpanReporter,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `reporter` on every bucket and return document-relative spans. A segment has up to `max_windows` windows."""
    segments = checkpoint(segments)
    oversized = checkpoint(
        segments.groupBy("bucket")
        .count()
        .where(F.col("count") > config.bucket_rows)
        .drop("count")
    )
    spans = checkpoint(
        _scan(skew_join(segments, oversized, "bucket", "left_anti"), config, reporter)
    )
    if oversized.isEmpty():
        return combine(spans)

    # Search each distinct segment of an oversized bucket as a document, with a content hash as its surrogate key.
    content_cols = ["bucket", "anchor", "data"]
    surrogate_key = [
        F.xxhash64(*content_cols).alias("key_id"),
        F.hash(*content_cols).alias("key_text"),
    ]
    members = skew_join(segments, oversized, "bucket", "left_semi")
    distinct = (
        members.groupBy(*content_cols)
        .agg(F.sum("copies").alias("copies"))
        .select("*", *surrogate_key)
    )
    band_size = -(-max_windows // _BANDS)
    band_spans = _search_buckets(
        _split_into_bands(distinct, band_size, config.min_bytes),
        config,
        band_size,
        reporter,
        combine,
    )
    members = members.select(
        *surrogate_key,
        F.struct(*DOC_KEY, "doc_id").alias("owner"),
        F.col("start").alias("shift"),
    )
    doc_offsets = {name: F.col(name) + F.col("shift") for name in ("start", "end")}
    expanded = (
        skew_join(members.distinct(), band_spans, DOC_KEY)
        .withColumns(doc_offsets)
        .select("owner.*", "repeat", "start", "end")
    )
    return combine(spans.unionByName(expanded))


def _split_into_bands(segments: DataFrame, band_size: int, min_bytes: int) -> DataFrame:
    """Split segments into bands of `band_size` windows. The bytes shared by a band's windows become its anchor."""
    last_window = F.length("data") - min_bytes
    min_distance = F.col("anchor") - last_window
    bands = segments.withColumn(
        "distance",
        F.explode(
            F.sequence(
                min_distance - min_distance % band_size, "anchor", F.lit(band_size)
            )
        ),
    )
    anchor = F.col("anchor") - F.col("distance")
    first = F.greatest(anchor - band_size + 1, F.lit(0))
    last = F.least(anchor, last_window)
    return bands.select(
        *DOC_KEY,
        F.lit(None).cast("long").alias("doc_id"),
        first.alias("start"),
        F.xxhash64(
            "bucket",
            "distance",
            F.substring("data", anchor + 1, F.lit(min_bytes - band_size + 1)),
        ).alias("bucket"),
        F.substring("data", first + 1, last - first + min_bytes).alias("data"),
        (anchor - first).alias("anchor"),
        "copies",
    )


def _scan(
    segments: DataFrame, config: RepeatSearchConfig, reporter: _SpanReporter
) -> DataFrame:
    """Scan the sorted buckets for repeats, holding one bucket in memory at a time."""
    input_cols = ["bucket", *DOC_KEY, "doc_id", "start", *Segment._fields]
    output_cols = ["bucket", *DOC_KEY, "doc_id"]

    def iter_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = ([_as_list(batch[name]) for name in input_cols] for batch in batches)
        for _, bucket in groupby(
            (row for batch in columns for row in zip(*batch, strict=True)),
            itemgetter(0),
        ):
            rows = list(bucket)
            repeats = maximal_repeats(
                [Segment(*row[5:]) for row in rows], config.min_bytes
            )
            for repeat_index, segment_index, start, end in reporter(repeats):
                row = rows[segment_index]
                yield *row[:4], repeat_index, row[4] + start, row[4] + end

    def iter_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        span_rows = iter_spans(batches)
        while rows := list(islice(span_rows, _ROWS_PER_BATCH)):
            yield dict(
                zip(
                    [*output_cols, "number", "start", "end"],
                    zip(*rows, strict=True),
                    strict=True,
                )
            )

    schema = "bucket long, key_id long, key_text int, doc_id long, number int, start int, end int"
    spans = map_partitions(
        segments.repartition("bucket").sortWithinPartitions("bucket"),
        iter_span_batches,
        schema,
    )
    return spans.select(
        *DOC_KEY,
        "doc_id",
        F.xxhash64("bucket", "number").alias("repeat"),
        "start",
        "end",
    )


def _as_list(values: pa.Array) -> list:
    return (
        values.to_pylist()
        if values.null_count
        else values.to_numpy(zero_copy_only=False).tolist()
    )


def _merged(spans: DataFrame, keys: Sequence[str] = DOC_KEY) -> DataFrame:
    """Merge overlapping or adjacent spans per key, keeping the minimum `repeat` of each merged span."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.when(prev_end.isNull() | (F.col("start") > prev_end), F.col("start"))
    )
    runs = flagged.withColumn(
        "start", F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.min("repeat").alias("repeat")
    )
