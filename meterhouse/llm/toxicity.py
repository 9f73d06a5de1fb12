"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text
contributes the dot product of their vectors. This captures interactions that a linear model cannot,
such as an insult and a group name being harmless separately but toxic together.

A text's terms are its distinct words and their byte prefixes, which approximate stems. Terms with a
high relative frequency also activate features at higher frequency levels, since a long text can contain
almost any word by chance. Spark counts the terms in the labelled sample and selects those associated
with the label. The model is trained on the selected terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    HashIndex,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    shingles,
    terms,
)
from meterhouse.llm.documents import doc_id, sanitize_text
from meterhouse.llm.steps import checkpoint
from meterhouse.llm.tasks import Columns, map_partitions, make_text_udf, text_slices

_STEM_BYTES = 4, 5, 6
# Minimum term frequency (count / words in the text) for each level. The level is stored in the low bits of the hash.
_FREQUENCY_THRESHOLDS = np.array([0, 1 / 512, 1 / 128])
_TERM_HASH_MASK = ~np.uint64(3)
_COUNT_BATCH_BYTES = 2 << 20
# Learning rates for the bias, weights and factors.
_LEARNING_RATES = 1.0, 2.0, 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the factorization machine.

    Training uses at most `max_examples` labelled texts, sampled by ID hash, and at most `max_terms`
    terms: those with the highest G-test statistic against the label, which must reach `min_evidence`.
    `sparsity` is the L1 penalty on the weights and `shrinkage` the L2 penalty on the factors, both
    relative to the summed log loss. With `factors=0` the model is linear.
    """

    max_examples: int = 40_000
    max_terms: int = 1024
    min_evidence: float = 18.0
    factors: int = 4
    sparsity: float = 0.1
    shrinkage: float = 1.0
    steps: int = 600
    batch: int = 2048
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """A trained model, with a weight and a latent factor vector for each of the selected hashed `terms`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, features: Ragged) -> np.ndarray:
        """Predict the positive-class probability for each row of indices into `terms`."""
        adjusted_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        interactions = (features.totals(self.factors[features.values]) ** 2).sum(
            axis=1
        ) / 2
        return (
            1
            + np.tanh(
                (
                    self.bias
                    + features.totals(adjusted_weights[features.values])
                    + interactions
                )
                / 2
            )
        ) / 2

    def toxicity(self, text: Column) -> Column:
        """Score text from 0 to 1. Text with no known terms, including null or empty text, is scored on the bias alone."""
        vocabulary = _Vocabulary(self.terms)
        return make_text_udf(
            lambda texts: {"score": self.chances(vocabulary.places(texts))},
            "score double",
        )(text).score

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the `score` of the full text for every row, including duplicates."""
        return docs.select(doc_id(), self.toxicity(sanitize_text()).alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null labels and IDs are ignored. Exact duplicates and most near-duplicates with the same label count once;
    otherwise every word of a heavily duplicated text would look predictive. With no labels, every score is 0.5.
    """
    labelled = (
        labels.dropna(subset="toxic")
        .groupBy(doc_id())
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    labelled = labelled.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    sample = labelled.orderBy(F.xxhash64("doc_id", F.lit(config.seed))).limit(
        config.max_examples
    )
    examples = docs.select(doc_id(), sanitize_text()).join(
        F.broadcast(sample), "doc_id"
    )
    with_min_hash = examples.withColumn(
        "likeness", make_text_udf(_min_hashes, "min_hash long")(F.col("text")).min_hash
    )
    examples = checkpoint(
        with_min_hash.groupBy("likeness", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("likeness")
    )

    selected_terms = _select_terms(examples, config)
    vocabulary = _Vocabulary(selected_terms)
    features_udf = make_text_udf(
        lambda texts: {"places": vocabulary.places(texts).to_arrow()},
        "places array<int>",
    )
    feature_indices = features_udf(F.col("text")).places.alias("places")
    rows = examples.select(
        F.xxhash64("text", "toxic").alias("order"), "toxic", feature_indices
    )
    rows = checkpoint(rows).orderBy("order").limit(config.max_examples).toArrow()
    targets = rows["toxic"].to_numpy().astype(float)
    return _fit(
        selected_terms,
        Ragged.from_arrow(rows["places"].combine_chunks()),
        targets,
        config,
    )


def _min_hashes(texts: pa.Array) -> Columns:
    """Compute the MinHash of each text's five-word shingles. Near-duplicates usually share the same value."""
    words = terms(texts)
    return {
        "min_hash": [
            row.view(np.int64).min() if len(row) else 0
            for row in shingles(words, 5).rows()
        ]
    }


def _term_frequency_levels(
    texts: pa.Array, term_index: HashIndex | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct terms, optionally limited to `term_index`, and how many frequency levels each reaches."""
    hashed = terms(texts, _STEM_BYTES)
    hashed, n_words = Ragged(
        hashed.values & _TERM_HASH_MASK, hashed.bounds
    ), hashed.lengths // (1 + len(_STEM_BYTES))
    distinct_terms, counts = (
        hashed.where(term_index.find(hashed.values) >= 0) if term_index else hashed
    ).counted()
    return distinct_terms, np.searchsorted(
        _FREQUENCY_THRESHOLDS, counts / n_words[distinct_terms.owners], "right"
    )


class _Vocabulary:
    """Maps (term, frequency level) hashes to feature indices. Out-of-vocabulary words and stems are never counted."""

    def __init__(self, feature_hashes: np.ndarray):
        self._graded = HashIndex(feature_hashes)
        self._plain = HashIndex(np.unique(feature_hashes & _TERM_HASH_MASK))

    def places(self, texts: pa.Array) -> Ragged:
        """Return the indices of the features present in each text."""
        matched, levels = _term_frequency_levels(texts, self._plain)
        indices = self._graded.find(
            concat_ranges(matched.values.view(np.int64), levels).view(np.uint64)
        ).astype(np.int32)
        return Ragged(indices, lengths_to_offsets(matched.totals(levels))).where(
            indices >= 0
        )


def _select_terms(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    levels = range(len(_FREQUENCY_THRESHOLDS))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, _COUNT_BATCH_BYTES):
            term_sets, n_levels = zip(
                *(
                    _term_frequency_levels(chunk["text"])
                    for chunk in text_slices([batch])
                ),
                strict=True,
            )
            distinct, inverse = np.unique(
                np.concatenate([chunk.values for chunk in term_sets]),
                return_inverse=True,
            )
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(False),
                np.concatenate([chunk.lengths for chunk in term_sets]),
            )
            counts = {"term": distinct.view(np.int64)}
            n_levels = np.concatenate(n_levels)
            for level in levels:
                counts[f"texts_{level}"] = np.bincount(
                    inverse[n_levels > level], minlength=len(distinct)
                )
                counts[f"toxic_{level}"] = np.bincount(
                    inverse[is_toxic & (n_levels > level)], minlength=len(distinct)
                )
            yield counts

    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / n_texts)).otherwise(0)
            for n in (n_toxic, n_texts - n_toxic)
        )

    def g_statistic(level: int) -> Column:
        n_toxic = F.sum(f"toxic_{level}")
        n_texts = F.sum(f"texts_{level}")
        split_log_likelihood = log_likelihood(n_toxic, n_texts) + log_likelihood(
            total_toxic - n_toxic, total_texts - n_texts
        )
        return 2 * (split_log_likelihood - log_likelihood(total_toxic, total_texts))

    total_toxic, total_texts = map(
        F.lit, examples.agg(F.count_if("toxic"), F.count("*")).first()
    )
    schema = "term long, " + ", ".join(
        f"texts_{level} long, toxic_{level} long" for level in levels
    )
    scored = (
        map_partitions(examples, count_terms, schema)
        .groupBy("term")
        .agg(F.array(*map(g_statistic, levels)).alias("each"))
    )
    scored = scored.select(
        "term", "each", F.posexplode("each").alias("grade", "evidence")
    )
    # Drop levels no more predictive than the one below: they would share its weight, letting padding hide an insult.
    scored = scored.where("grade = 0 OR evidence > get(each, grade - 1)").selectExpr(
        "term + grade AS term", "evidence"
    )
    ranked = scored.where(F.col("evidence") >= config.min_evidence).orderBy(
        F.desc("evidence"), "term"
    )
    return ranked.limit(config.max_terms).toArrow()["term"].to_numpy().view(np.uint64)


def _fit(
    selected_terms: np.ndarray,
    features: Ragged,
    targets: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the regularized log loss using proximal AdaGrad on random mini-batches."""
    rng = np.random.default_rng(config.seed)
    n_examples = len(targets)
    bias = np.log([(targets.sum() + 1) / (n_examples - targets.sum() + 1)])
    weights = np.zeros(len(selected_terms))
    factors = rng.normal(0, 0.05, (len(selected_terms), config.factors))
    accumulators = [np.ones_like(param) for param in (bias, weights, factors)]
    for _ in range(config.steps if len(selected_terms) else 0):
        indices = rng.choice(n_examples, min(n_examples, config.batch), replace=False)
        lengths = features.lengths[indices]
        batch = Ragged(
            features.values[concat_ranges(features.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )
        errors = (
            FactorizationMachine(selected_terms, bias[0], weights, factors).chances(
                batch
            )
            - targets[indices]
        )
        batch_fraction = len(indices) / n_examples
        term_errors = np.repeat(errors, lengths)
        vectors = factors[batch.values]
        factor_grad = config.shrinkage * batch_fraction * factors
        np.add.at(
            factor_grad,
            batch.values,
            term_errors[:, None]
            * (np.repeat(batch.totals(vectors), lengths, axis=0) - vectors),
        )
        grads = (
            errors.sum(keepdims=True),
            np.bincount(batch.values, term_errors, len(weights)),
            factor_grad,
        )
        for param, accumulator, grad, rate in zip(
            (bias, weights, factors), accumulators, grads, _LEARNING_RATES, strict=True
        ):
            accumulator += grad**2
            param -= rate * grad / np.sqrt(accumulator)
        shrunk = np.abs(weights) - _LEARNING_RATES[
            1
        ] * config.sparsity * batch_fraction / np.sqrt(accumulators[1])
        weights[:] = np.sign(weights) * np.maximum(shrunk, 0)
    return FactorizationMachine(selected_terms, float(bias[0]), weights, factors)
