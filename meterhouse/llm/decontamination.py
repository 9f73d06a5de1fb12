"""Detect benchmark contamination in training texts with seed-and-extend alignment.

Every word n-gram of a benchmark item is a seed, so a document's result never depends on other documents.
The passage around each seed hit is aligned with the item using Smith-Waterman local alignment, which
tolerates substituted, inserted and deleted words. Matching ignores case and punctuation. Frequent seeds
stay cheap because an upper bound on the score prunes most of their candidate passages.

The benchmark is broadcast in blocks of bounded size, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.alignment import MATCH, align, score_upper_bounds
from meterhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    Ragged,
    lengths_to_offsets,
    ngrams,
    concat_ranges,
    terms,
)
from meterhouse.llm.documents import DOC_KEY, wrap_in_struct, doc_id, key, sanitize_text
from meterhouse.llm.steps import checkpoint
from meterhouse.llm.tasks import Columns, map_partitions, text_slices
from meterhouse.operators.joins import skew_join
from meterhouse.operators.running import over_preceding, with_running_aggregates

_LEAKS_SCHEMA = "key_id long, key_text int, item_id long, score long, similarity double, first_word long, n_words long"
# Batch sizes for expanding seed hits and for aligning passage words.
_HITS_PER_PASS, _WORDS_PER_PASS = 1 << 18, 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    A matching word scores 2, and a substitution, insertion or deletion scores -1. A leak must reach
    the fraction `similarity` of an exact match's score. That threshold is capped at the score of
    `enough_words` matches, and is at least that of `least_words` matches, or of the whole item if shorter.
    Seeds have `seed_words` words; shorter items are inconclusive and are ignored. `block_bytes` limits
    the benchmark text per broadcast.
    """

    seed_words: int = 3
    similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 20
    block_bytes: int = 8 << 20

    def least_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score that counts as a leak for items with the given word counts."""
        required_words = np.clip(
            self.similarity * item_lengths, self.least_words, self.enough_words
        )
        return MATCH * np.minimum(required_words, item_lengths)


class _BenchmarkBlock(NamedTuple):
    """An indexed block of benchmark items. Row `i` of `seeds` holds the positions in `words` of n-gram `i` of `index`.

    `vocabulary` indexes the `_hash_item_words` hashes of all items in the block.
    """

    item_ids: pa.Array
    words: Ragged
    index: HashIndex
    seeds: Ragged
    vocabulary: HashIndex


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag, number of leaked items and best alignment.

    `benchmark` has the columns `item_id` and `text`. The best alignment is given by `item_id`, `score`,
    `similarity`, `first_word` (zero-based) and `n_words`; ties go to the lowest `item_id`. A clean document,
    such as a null or empty one, has a score of 0 and a null `item_id`. Duplicate rows get identical results.
    """
    alignment = F.struct("item_id", "score", "similarity", "first_word", "n_words")
    leaks = (
        _find_leaked_passages(docs, benchmark, config)
        .groupBy(*DOC_KEY)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min_by(alignment, F.struct(-F.col("similarity"), alignment)).alias(
                "best"
            ),
        )
    )
    joined = skew_join(docs.select(*key(), doc_id()), leaks, DOC_KEY, "left")
    results = joined.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
    )
    return results.fillna(0, ["n_items", "score", "similarity"])


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated."""
    contaminated_keys = checkpoint(
        _find_leaked_passages(docs, benchmark, config).select(*DOC_KEY).distinct()
    )
    return skew_join(
        wrap_in_struct(docs, *key()), contaminated_keys, DOC_KEY, "left_anti"
    ).select("row.*")


def _find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per passage that matches a benchmark item."""
    texts = docs.select(*key(), sanitize_text())
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    items = checkpoint(items.withColumn("order", F.xxhash64("item_id", "text")))
    preceding_bytes = over_preceding(F.sum, F.octet_length("text") + 8)
    items = with_running_aggregates(
        items, [], ["order"], F.shiftright("order", 56), earlier=preceding_bytes
    )
    items = checkpoint(
        items.withColumn(
            "block", F.floor(F.coalesce("earlier", F.lit(0)) / config.block_bytes)
        )
    )
    block_results = []
    for block_id in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        block_items = (
            items.where(F.col("block") == block_id).select("item_id", "text").toArrow()
        )
        block_results.append(
            _search_block(
                texts, _build_seed_index(block_items, config.seed_words), config
            )
        )
    return reduce(DataFrame.union, block_results)


def _build_seed_index(items: pa.Table, seed_words: int) -> _BenchmarkBlock:
    words = terms(items["text"].combine_chunks())
    hashes, is_complete = ngrams(words, seed_words)
    seeds, counts = np.unique(hashes[is_complete], return_counts=True)
    postings = Ragged(
        np.flatnonzero(is_complete)[np.argsort(hashes[is_complete], kind="stable")],
        lengths_to_offsets(counts),
    )
    vocabulary = HashIndex(np.unique(_hash_item_words(words.owners, words.values)))
    return _BenchmarkBlock(
        items["item_id"].combine_chunks(), words, HashIndex(seeds), postings, vocabulary
    )


def _hash_item_words(item_idx: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each (item index, word) pair."""
    return word_hashes + item_idx.astype(np.uint64) * GOLDEN_RATIO_64


def _find_seed_hits(
    words: Ragged, index: HashIndex, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position in `words` and the seed index of each n-gram found in `index`."""
    hashes, is_complete = ngrams(words, seed_words)
    seed_idx = index.find(hashes)
    positions = np.flatnonzero(is_complete & (seed_idx >= 0))
    return positions, seed_idx[positions]


def _search_block(
    texts: DataFrame, block: _BenchmarkBlock, config: MatchConfig
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = broadcast_block.value
        for batch in text_slices(batches):
            words = terms(batch["text"])
            for passages in _candidate_passages(words, block, config.seed_words):
                doc_idx, item_idx, starts, ends = _prune_candidates(
                    passages, words, block, config
                )
                if not len(item_idx):
                    continue
                item_lengths = (
                    block.words.bounds[item_idx + 1] - block.words.bounds[item_idx]
                )
                scores, first_idx, last_idx = align(
                    Ragged(
                        block.words.values[
                            concat_ranges(block.words.bounds[item_idx], item_lengths)
                        ],
                        lengths_to_offsets(item_lengths),
                    ),
                    Ragged(
                        words.values[concat_ranges(starts, ends - starts)],
                        lengths_to_offsets(ends - starts),
                    ),
                )
                is_leak = scores >= config.least_scores(item_lengths)
                yield {name: batch[name].take(doc_idx[is_leak]) for name in DOC_KEY} | {
                    "item_id": block.item_ids.take(item_idx[is_leak]),
                    "score": scores[is_leak],
                    "similarity": (scores / (MATCH * item_lengths))[is_leak],
                    "first_word": (starts + first_idx - words.bounds[doc_idx])[is_leak],
                    "n_words": (last_idx - first_idx + 1)[is_leak],
                }

    leaks = checkpoint(map_partitions(texts, search_partition, _LEAKS_SCHEMA))
    broadcast_block.destroy()
    return leaks


def _candidate_passages(
    words: Ragged, block: _BenchmarkBlock, seed_words: int
) -> Iterator[np.ndarray]:
    """Yield batches of passages to align, as four rows: document index, item index, and start and end offsets in `words`.

    A passage extends three times as far from its seed as the item does. Beyond that, gap penalties
    would outweigh any matches. Overlapping passages for the same item are merged.
    """
    positions, seed_idx = _find_seed_hits(words, block.index, seed_words)
    posting_counts = block.seeds.bounds[seed_idx + 1] - block.seeds.bounds[seed_idx]
    for hit_idx in _batch_by_size(posting_counts, _HITS_PER_PASS):
        doc_pos = np.repeat(positions[hit_idx], posting_counts[hit_idx])
        item_pos = block.seeds.values[
            concat_ranges(
                block.seeds.bounds[seed_idx[hit_idx]], posting_counts[hit_idx]
            )
        ]
        doc_idx = np.searchsorted(words.bounds, doc_pos, "right") - 1
        item_idx = np.searchsorted(block.words.bounds, item_pos, "right") - 1
        starts = np.maximum(
            doc_pos - 3 * (item_pos - block.words.bounds[item_idx]),
            words.bounds[doc_idx],
        )
        ends = np.minimum(
            doc_pos + 3 * (block.words.bounds[item_idx + 1] - item_pos),
            words.bounds[doc_idx + 1],
        )
        passages = np.stack([doc_idx, item_idx, starts, ends])[
            :, np.lexsort((starts, item_idx))
        ]
        item_shift = passages[1] * (len(words.values) + 1)
        group_starts = np.flatnonzero(
            passages[2] + item_shift
            >= np.append(0, np.maximum.accumulate(passages[3] + item_shift)[:-1])
        )
        merged = np.vstack(
            [passages[:3, group_starts], np.maximum.reduceat(passages[3], group_starts)]
        )
        yield from (
            merged[:, passage_idx]
            for passage_idx in _batch_by_size(merged[3] - merged[2], _WORDS_PER_PASS)
        )


def _prune_candidates(
    passages: np.ndarray, words: Ragged, block: _BenchmarkBlock, config: MatchConfig
) -> np.ndarray:
    """Drop passages that cannot reach the leak threshold for any ordering of the item's words."""
    _, item_idx, starts, ends = passages
    pair_hashes = _hash_item_words(
        np.repeat(item_idx, ends - starts),
        words.values[concat_ranges(starts, ends - starts)],
    )
    upper_bounds = score_upper_bounds(
        Ragged(
            block.vocabulary.find(pair_hashes) >= 0, lengths_to_offsets(ends - starts)
        )
    )
    return passages[
        :,
        upper_bounds
        >= config.least_scores(
            block.words.bounds[item_idx + 1] - block.words.bounds[item_idx]
        ),
    ]


def _batch_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of `sizes` into consecutive batches whose sizes sum to about `target_size`."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return np.split(np.arange(len(sizes)), split_points) if len(sizes) else []
