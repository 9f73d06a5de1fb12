"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model (Mnih and Teh, 2012) linearly maps the embeddings of the context tokens to a predicted
embedding, whose dot product with each output embedding is that output's score. Every word has an input
and an output embedding. The softmax has two levels: it first chooses a very common word or a frequency
band, and then a word within that band, so two small matrix products normalise a batch exactly.

A text is tokenized into words (split on ASCII whitespace, A-Z lowercased) plus one end token, each
identified by a 64-bit hash. Every training token is counted and trained on. The counts stay in a
DataFrame, and only a bounded head vocabulary is broadcast. If the vocabulary exceeds the head, the
rarest tokens are treated as one word and split its probability in proportion to their smoothed counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    Ragged,
    lengths_to_offsets,
    hash_lowercase_words,
)
from meterhouse.llm.documents import doc_id, sanitize_text
from meterhouse.llm.log_bilinear import Bands, ModelShape, TwoLevelSoftmax, init_weights
from meterhouse.llm.steps import checkpoint
from meterhouse.llm.tasks import Columns, map_partitions, text_slices
from meterhouse.operators.joins import skew_join

_END_TOKEN = GOLDEN_RATIO_64
_COUNT_BATCH_BYTES = 8 << 20
# Weight deltas are shuffled in blocks of this many rows, so that a row's offset fits in one byte.
_BLOCK_ROWS = 256
_DELTAS_SCHEMA = "block int, seen long, places binary, changes binary"
# An epoch's phases, as ranges of 16 hash buckets. Short phases come first, while replicas diverge quickly.
_PHASES = ((0, 0), (1, 3), (4, 15))


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each of the `head` most frequent tokens has an output embedding. The first softmax level chooses
    among the top `outputs` tokens and `bands` frequency bands of the rest. Each token also has an input
    embedding, unless `inputs` is set, in which case tokens beyond that rank share one per band.
    """

    context: int = 3
    dimensions: int = 16
    inputs: int | None = None
    outputs: int = 224
    bands: int = 287
    head: int = 1 << 19
    epochs: int = 1
    seed: int = 0


class _HeadVocabulary:
    """The most frequent tokens with their counts and embeddings. The last index represents all other tokens."""

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        smoothed_total: int,
        config: TrainingConfig,
    ):
        self.index = HashIndex(tokens)
        self.log_counts = np.append(np.log10(counts + 1), 0)
        self._inputs, outputs = (
            _assign_output_units(counts, n_dedicated, config.bands)
            for n_dedicated in (config.inputs, config.outputs)
        )
        # One extra input serves as padding before the start of a text.
        self.shape = ModelShape(
            int(self._inputs[-1]) + 2,
            int(outputs[-1]) + 1,
            config.context,
            config.dimensions,
        )
        smoothed_counts = np.append(
            counts + 1, smoothed_total - counts.sum() - len(counts)
        )
        self.bands = Bands(
            outputs, smoothed_counts / smoothed_total, self.shape.outputs
        )

    def examples(self, places: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (the preceding input ids in its text) and target (its vocabulary index)."""
        shape = self.shape
        offsets = np.arange(len(places.values)) + shape.context * places.owners
        padded = np.full(
            len(offsets) + shape.context * len(places.lengths), shape.inputs - 1
        )
        padded[offsets + shape.context] = self._inputs.take(places.values)
        contexts = np.column_stack(
            [padded[shift:].take(offsets) for shift in range(shape.context)]
        )
        return contexts, places.values % len(self._inputs)


class LanguageModel(NamedTuple):
    """A trained model. `counts` has the `count` of every distinct training `token`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: Broadcast
    weights: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and the log10 probabilities `score` and `base_score` per document.

        The baseline is a unigram model with add-one smoothing and one extra count for all unseen tokens.
        A null or empty text consists of just the end token. Duplicate rows are each scored.
        """
        head_bc, weights_bc = self.head, self.weights

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            head = head_bc.value
            network = TwoLevelSoftmax(head.shape, head.bands, weights_bc.value)
            for batch in text_slices(batches):
                tokens = _tokenize(batch["text"])
                token_ids = Ragged(head.index.find(tokens.values), tokens.bounds)
                gains = network.log_gains(*head.examples(token_ids))
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.lengths,
                    "head_sum": tokens.totals(head.log_counts[token_ids.values]),
                    "gain": tokens.totals(gains) / math.log(10),
                    "rare": tokens.where(token_ids.values < 0).to_arrow(),
                }

        schema = (
            "doc_id long, n_tokens long, head_sum double, gain double, rare array<long>"
        )
        head_scores = map_partitions(
            docs.select(doc_id(), sanitize_text()), score_partition, schema
        )
        head_scores = checkpoint(
            head_scores.withColumns(
                {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
        )
        rare_scores = skew_join(
            head_scores.select("row", F.explode("rare").alias("token")),
            self.counts,
            "token",
        ).groupBy("row")
        rare_scores = rare_scores.agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
        )
        normaliser = F.col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
        base_score = F.col("head_sum") + F.coalesce("rare_sum", F.lit(0.0)) - normaliser
        return head_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_tokens") - F.col("n_rare") + F.coalesce("rare_known", F.lit(0))
            ).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on all rows, including duplicates. If the input is empty, every token is unseen.

    In each phase every partition trains a replica on its texts, and each embedding is averaged over
    the replicas that updated it.
    """
    texts = docs.select(
        sanitize_text(), F.pmod(F.xxhash64(doc_id()), F.lit(16)).alias("share")
    )
    counts = checkpoint(_count_tokens(texts.select("text")))
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    head = _HeadVocabulary(
        *_most_common_tokens(counts, config.head), n_tokens + n_distinct + 1, config
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    head_bc = broadcast(head)
    weights = init_weights(head.shape, head.bands, config.seed)
    for phase, bucket_range in enumerate(_PHASES * config.epochs):
        phase_texts = texts.where(F.col("share").between(*bucket_range))
        _train_phase(phase_texts, head_bc, weights, (config.seed, phase))
    return LanguageModel(counts, n_tokens, n_distinct, head_bc, broadcast(weights))


def _assign_output_units(
    counts: np.ndarray, n_dedicated: int | None, n_bands: int
) -> np.ndarray:
    """Assign a unit to each of the top `n_dedicated` tokens, one per band of the rest, and one to all other tokens.

    Bands hold equal sums of the counts' square roots, which minimises the expected band size per token.
    """
    n_dedicated = len(counts[:n_dedicated])
    sqrt_counts = np.sqrt(counts[n_dedicated:])
    band_units = n_dedicated + (
        (np.cumsum(sqrt_counts) - sqrt_counts) * n_bands / max(sqrt_counts.sum(), 1)
    ).astype(int)
    return np.concatenate(
        [np.arange(n_dedicated), band_units, [n_dedicated + n_bands]]
    ).astype(np.int32)


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_lowercase_words(texts)
    return Ragged(
        np.insert(words.values, words.bounds[1:], _END_TOKEN),
        lengths_to_offsets(words.lengths + 1),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, _COUNT_BATCH_BYTES):
            hashes = np.concatenate(
                [_tokenize(chunk["text"]).values for chunk in text_slices([batch])]
            )
            tokens, counts = np.unique(hashes, return_counts=True)
            yield {"token": tokens.view(np.int64), "count": counts}

    return (
        map_partitions(texts, count_partition, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _most_common_tokens(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `limit` tokens and their counts, most frequent first. Ties are included or excluded together."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .orderBy(F.desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) <= limit
    ]
    head = counts.where(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    return head["token"].to_numpy().view(np.uint64), head["count"].to_numpy()


def _train_phase(
    texts: DataFrame, head_bc: Broadcast, weights: np.ndarray, seed: tuple[int, int]
) -> None:
    """Train a replica per partition and add their mean delta, weighted by token count, to `weights` in place."""
    weights_bc = texts.sparkSession.sparkContext.broadcast(weights)
    width = weights.shape[1]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        head, replica, n_tokens = head_bc.value, None, 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in text_slices(batches):
            replica = replica or TwoLevelSoftmax(
                head.shape, head.bands, weights_bc.value.copy()
            )
            tokens = _tokenize(batch["text"])
            replica.learn(
                *head.examples(Ragged(head.index.find(tokens.values), tokens.bounds)),
                rng,
            )
            n_tokens += len(tokens.values)
        if n_tokens:
            deltas = np.subtract(replica.weights, weights_bc.value, out=replica.weights)
            blocks = np.split(deltas, range(_BLOCK_ROWS, len(deltas), _BLOCK_ROWS))
            yield from _pack_deltas(
                (block_id, n_tokens, block) for block_id, block in enumerate(blocks)
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, updates in groupby(_unpack_deltas(batches), itemgetter(0)):
            sums = np.zeros((_BLOCK_ROWS, width))
            token_counts = np.zeros(_BLOCK_ROWS)
            for _, n_tokens, offsets, deltas in updates:
                sums[offsets] = sums.take(offsets, axis=0) + n_tokens * deltas
                token_counts[offsets] += n_tokens
            yield from _pack_deltas(
                [
                    (
                        block_id,
                        int(token_counts.max()),
                        sums / np.maximum(token_counts, 1)[:, None],
                    )
                ]
            )

    replica_deltas = (
        map_partitions(texts.select("text"), train_partition, _DELTAS_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    for block_id, _, offsets, deltas in _unpack_deltas(
        map_partitions(replica_deltas, average_deltas, _DELTAS_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        weights[block_id * _BLOCK_ROWS :][offsets] += deltas
    weights_bc.destroy()


def _pack_deltas(blocks: Iterable[tuple[int, int, np.ndarray]]) -> Iterator[Columns]:
    """Encode the nonzero rows of each block in half precision, as records matching `_DELTAS_SCHEMA`."""
    rows = (
        (
            block_id,
            n_tokens,
            offsets.astype(np.uint8).tobytes(),
            block.take(offsets, axis=0).astype(np.float16).tobytes(),
        )
        for block_id, n_tokens, block in blocks
        if len(offsets := np.flatnonzero(block.any(axis=1)))
    )
    while batch := list(islice(rows, _BLOCK_ROWS)):
        yield dict(
            zip(
                ("block", "seen", "places", "changes"),
                zip(*batch, strict=True),
                strict=True,
            )
        )


def _unpack_deltas(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block_id, n_tokens, offsets, deltas in zip(*batch.columns, strict=True):
            offsets = np.frombuffer(offsets.as_buffer(), np.uint8).astype(np.intp)
            deltas = np.frombuffer(deltas.as_buffer(), np.float16).astype(np.float32)
            yield block_id.as_py(), n_tokens.as_py(), offsets, deltas.reshape(
                len(offsets), -1
            )
