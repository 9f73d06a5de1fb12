"""Test the language model's counts, gradients, normalisation and held-out scores."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm.language_model import TrainingConfig, train_language_model
from meterhouse.llm.log_bilinear import (
    Bands,
    LogBilinear,
    ModelShape,
    TwoLevelSoftmax,
    init_weights,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(head=40, inputs=20, outputs=10, bands=3)],
)
def test_base_scores_use_all_token_counts_regardless_of_broadcast_size(spark, training):
    rng = random.Random(8)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(rng, 150_000),
                *(prose(rng, 50) for _ in range(60)),
            ]
        ),
        *[(None, "Ka ka")] * 2,
    ]
    token_counts = Counter(token for _, text in rows[::2] for token in tokens(text))
    model = train_language_model(documents(spark, rows[::2]), training)

    def build_expected_row(doc_id, text):
        counts = [token_counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total_tokens + len(token_counts) + 1))
            for count in counts
        )
        return doc_id, len(counts), np.count_nonzero(counts).item(), base_score

    total_tokens = token_counts.total()
    scores_df = model.score(documents(spark, rows))
    assert (model.n_tokens, model.n_distinct) == (total_tokens, len(token_counts))
    assert_rows_equal(
        scores_df.drop("score"), [build_expected_row(*row) for row in rows]
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )


def test_held_out_text_scores_above_baseline_and_reordered_text(spark):
    rng = random.Random(9)

    def generate_random_walk():
        position = rng.randrange(30)
        return [
            f"w{(position := (position + rng.choice([1, 2])) % 30)}" for _ in range(300)
        ]

    train_df = documents(
        spark, ((doc_id, " ".join(generate_random_walk())) for doc_id in range(3000))
    ).repartition(3)
    held_out = generate_random_walk()
    scores_df = train_language_model(train_df).score(
        documents(spark, enumerate(map(" ".join, [held_out, sorted(held_out)])))
    )
    (base_score, ordered_score), (_, reordered_score) = collect_rows(
        scores_df.orderBy("doc_id").select("base_score", "score")
    )
    assert reordered_score < base_score < 2 * ordered_score


def test_context_distinguishes_equally_rare_words(spark):
    vocab = [f"w{i}" for i in range(5000)]
    model = train_language_model(
        documents(spark, enumerate([" ".join(vocab)] * 200)).repartition(2)
    )

    def score_texts(texts):
        return np.ravel(
            collect_rows(
                model.score(documents(spark, enumerate(texts)))
                .orderBy("doc_id")
                .select("score")
            )
        )

    # Both texts in each pair contain the same words, but only the first follows the training order.
    chunks = [vocab[start : start + 8] for start in range(0, 5000, 8)]
    ordered_scores = score_texts(" ".join(chunk) for chunk in chunks)
    swapped_scores = score_texts(
        " ".join([*chunk[:3], chunk[5], chunk[4], chunk[3], *chunk[6:]])
        for chunk in chunks
    )
    assert np.mean(ordered_scores > swapped_scores + 1) > 0.95
    assert len(set(score_texts(f"w0 w1 w2 {word}" for word in vocab))) > 4900


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    scores_df = train_language_model(documents(spark, [])).score(
        documents(spark, [(1, "two words")])
    )
    assert collect_rows(scores_df) == [(1, 3, 0, 0.0, pytest.approx(0, abs=1e-6))]


SHAPE = ModelShape(inputs=5, outputs=4, context=2, dimensions=3)
NOISE_DISTRIBUTION = np.array([0.1, 0.2, 0.3, 0.4])


def test_probabilities_sum_to_one():
    network = LogBilinear(
        SHAPE,
        NOISE_DISTRIBUTION,
        np.random.default_rng(0).normal(size=sum(SHAPE.sizes)),
    )
    assert np.exp(
        network.log_chances(np.array([[3, 1]] * 4), np.arange(4))
    ).sum() == pytest.approx(1)


def test_two_level_softmax_probabilities_are_distinct_and_sum_to_one():
    unigram = np.array([0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.1])
    bands = Bands(np.array([0, 1, 1, 3, 3, 3, 3]), unigram, SHAPE.outputs)
    network = TwoLevelSoftmax(
        SHAPE,
        bands,
        np.random.default_rng(0).normal(size=init_weights(SHAPE, bands, 0).shape),
    )
    log_ratios = network.log_gains(np.array([[3, 1]] * 7), np.arange(7))
    assert len(set(log_ratios)) == 7
    assert unigram @ np.exp(log_ratios) == pytest.approx(1)


def test_gradients_match_finite_differences_of_nce_loss():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=sum(SHAPE.sizes))
    contexts = rng.integers(5, size=(5, 2))
    outputs = rng.integers(4, size=5)
    noise_samples = rng.integers(4, size=(2, 3))

    def compute_nce_loss(weights):
        input_embeddings, projection, output_embeddings, biases = np.split(
            weights, np.cumsum(SHAPE.sizes)[:-1]
        )
        predicted = input_embeddings.reshape(5, 3)[contexts].reshape(
            5, 6
        ) @ projection.reshape(6, 3)
        logits = predicted @ output_embeddings.reshape(4, 3).T + biases - math.log(3)
        return sum(
            np.logaddexp(0, -row[outputs[i]])
            + np.logaddexp(0, row[noise_samples[i // 3]]).sum()
            for i, row in enumerate(logits)
        )

    numerical_grads = [
        (compute_nce_loss(weights + step) - compute_nce_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    analytic_grads = LogBilinear(SHAPE, NOISE_DISTRIBUTION, weights).gradients(
        contexts, outputs, noise_samples
    )
    assert np.concatenate([grad.ravel() for grad in analytic_grads]) == pytest.approx(
        numerical_grads, abs=1e-5
    )


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def build_single_band_model(vocab_size):
    shape = ModelShape(5, 1, 2, 16)
    bands = Bands(np.zeros(vocab_size, int), np.full(vocab_size, 1 / vocab_size), 1)
    return shape, bands, init_weights(shape, bands, 0)


def test_training_step_does_not_allocate_for_unused_embeddings():
    shape = ModelShape(inputs=5, outputs=50_000, context=2, dimensions=16)
    network = LogBilinear(
        shape, np.full(50_000, 1 / 50_000), np.full(sum(shape.sizes), 0.1, np.float32)
    )
    batch = (
        np.array([[3, 1]]),
        np.array([7]),
        np.array([[8, 49_999]]),
        np.zeros((1, 16), np.float32),
    )
    assert measure_peak_bytes(lambda: network.step(*batch)) < network.weights.nbytes / 4


def test_scoring_does_not_copy_band_weights_per_batch():
    network = TwoLevelSoftmax(*build_single_band_model(50_000))
    batch = (np.array([[3, 1]]), np.array([7]))
    network.log_gains(*batch)
    assert (
        measure_peak_bytes(lambda: network.log_gains(*batch))
        < network.weights.nbytes / 4
    )


def test_scores_update_after_further_training():
    model_args = build_single_band_model(50)
    batch = (np.array([[3, 1]] * 5000), np.full(5000, 7))
    network = TwoLevelSoftmax(*model_args)
    initial_scores = network.log_gains(*batch)
    network.learn(*batch, np.random.default_rng(0))
    assert (network.log_gains(*batch) > initial_scores).all()
    assert (
        network.log_gains(*batch).tolist()
        == TwoLevelSoftmax(*model_args).log_gains(*batch).tolist()
    )


@pytest.mark.parametrize("dimensions", [3, 16])
def test_batch_gradient_equals_sum_of_per_example_gradients(dimensions):
    shape = ModelShape(inputs=60, outputs=90, context=2, dimensions=dimensions)
    rng = np.random.default_rng(2)
    network = LogBilinear(shape, np.full(90, 1 / 90), rng.normal(size=sum(shape.sizes)))
    batch = (
        rng.integers(60, size=(40, 2)),
        rng.integers(90, size=40),
        rng.integers(90, size=(40, 3)),
    )
    grads_by_example = [
        network.gradients(*(column[i : i + 1] for column in batch)) for i in range(40)
    ]
    for batch_grad, *example_grads in zip(
        network.gradients(*batch), *grads_by_example, strict=True
    ):
        assert batch_grad == pytest.approx(sum(example_grads), abs=1e-9)
