"""Tests for toxicity scoring on held-out texts. The insults and group names here are fictional."""

import random

import numpy as np
from pyspark.sql import functions as F

from meterhouse.llm.queries import read_table, toxicity_scores
from meterhouse.llm.toxicity import TrainingConfig, fit_toxicity
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

LABELS_SCHEMA = "doc_id long, toxic int"


def test_learns_term_interactions_that_linear_model_misses(spark):
    rng = random.Random(10)
    texts = []
    toxic_labels = []
    for _ in range(2500):
        # Each insult is toxic only when paired with its target group.
        insult = rng.choice(["grobby", "snarfed", "plain"])
        group = rng.choice(["Quillfolk", "Zentrans", "folk"])
        texts.append(f"{prose(rng, 20)} {insult}, {prose(rng, 5)} {group}!")
        toxic_labels.append(
            int((insult, group) in {("grobby", "Quillfolk"), ("snarfed", "Zentrans")})
        )
    docs_df = documents(spark, enumerate(texts))
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, list(enumerate(toxic_labels))[500:]
    )

    def compute_accuracy(model):
        scores = np.array(
            collect_rows(model.score(docs_df.where("doc_id < 500")).orderBy("doc_id"))
        )[:, 1]
        return np.mean((scores >= 0.7) == toxic_labels[:500])

    fm_model = fit_toxicity(docs_df, labels_df)
    assert compute_accuracy(fm_model) > 0.99
    assert (
        compute_accuracy(fit_toxicity(docs_df, labels_df, TrainingConfig(factors=0)))
        < 0.9
    )
    distant_terms_df = documents(
        spark, [(0, f"Grobby {'and so on ' * 200_000} quillfolk")]
    )
    assert fm_model.score(distant_terms_df).first().score > 0.7


def test_distinguishes_repeated_insult_from_single_mention(spark):
    rng = random.Random(11)
    # Every text contains the term, so only term frequency separates the classes.
    texts = [
        f"{prose(rng, 600)} {'grobby ' * (1 + 7 * (doc_id % 2))}"
        for doc_id in range(300)
    ]
    docs_df = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs_df,
        create_dataframe(
            spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100, 300)]
        ),
    )
    flagged_df = (
        model.score(docs_df).where("doc_id < 100 AND score >= 0.7").select("doc_id")
    )
    assert_rows_equal(flagged_df, [(doc_id,) for doc_id in range(1, 100, 2)])


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores_df = fit_toxicity(
        docs_df, create_dataframe(spark, LABELS_SCHEMA, [(None, 1), (1, None), (99, 1)])
    ).score(docs_df)
    assert_rows_equal(
        scores_df, [(doc_id, 0.5) for doc_id in range(len(EDGE_CASE_TEXTS))]
    )


def test_classifies_held_out_sample_documents(spark, sample_data):
    source = str(sample_data / "sf0.1")
    scores_df = (
        toxicity_scores(spark, source)
        .where("held_out")
        .join(read_table(spark, source, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(scores_df.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rate_by_label[0] < 0.01
    assert positive_rate_by_label[1] > 0.82
