"""Tests for the quality metrics and the statistical guarantee on their thresholds."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm.quality import (
    binomial_cdf,
    choose_level,
    evaluate_quality,
    calibrate_quality_levels,
)
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def measures(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
        not failed,
    )


def test_applies_only_base_check_without_labels(spark):
    rng = random.Random(2)
    fragments = ["a", "A", "a b c d e", "é#", "<|>", "\n", "\n", " ", " ", "\r", "\t"]
    texts = [*EDGE_CASE_TEXTS, prose(rng, 9), prose(rng, 10), prose(rng, 200_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    # Boundary case: 10 repeated words out of 50 is exactly the 20% threshold.
    texts += [
        f"a b c d e {prose(rng, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    docs_df = create_dataframe(
        spark, DOCUMENTS, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    quality_df = evaluate_quality(docs_df, create_dataframe(spark, LABELS, []))
    assert_rows_equal(
        quality_df.select(quality_df.columns[:8]),
        [(doc_id, *measures(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_calibrates_level_per_stratum_from_labels(spark):
    rng, rows = random.Random(3), []

    def add_documents(count, lang, n_symbols, label):
        rows.extend(
            (prose(rng, 100) + "#" * n_symbols, lang, label) for _ in range(count)
        )

    for lang, count, baseline_symbols in [
        ("prose", 150, 0),
        ("code", 150, 30),
        ("rare", 50, 0),
        (None, 50, 0),
    ]:
        add_documents(count, lang, baseline_symbols, 1)
        add_documents(20, lang, 20, 0)
        add_documents(20, lang, 90, 0)
    add_documents(1, "unseen", 20, None)
    docs_df = create_dataframe(
        spark,
        DOCUMENTS,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(rows)],
    )
    labels_df = create_dataframe(
        spark,
        LABELS,
        [(None, 1), (0, 0), *((doc_id, row[2]) for doc_id, row in enumerate(rows))],
    )

    quality_df = evaluate_quality(docs_df, labels_df).join(docs_df, "doc_id")
    retained_counts_df = quality_df.where("kept").groupBy("lang", "n_symbols").count()
    assert_rows_equal(
        retained_counts_df,
        [
            ("prose", 0, 150),
            ("code", 30, 150),
            ("code", 20, 20),
            ("rare", 0, 50),
            (None, 0, 50),
        ],
    )
    assert collect_rows(
        quality_df.where("NOT kept").select("failed_rules").distinct()
    ) == [(["symbols"],)]
    calibration_df = calibrate_quality_levels(docs_df, labels_df).drop("level")
    assert_rows_equal(
        calibration_df,
        [
            ("prose", False, 150, 0, 0.95**150),
            ("code", False, 150, 0, 0.95**150),
            (None, True, 100, 0, 0.95**100),
        ],
    )


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 60), (3, 60), (60, 60), (40, 1000)]
)
def test_binomial_cdf_matches_exact_value(successes, trials):
    expected = (
        sum(
            math.comb(trials, count) * 19 ** (trials - count)
            for count in range(successes + 1)
        )
        / 20**trials
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected, rel=1e-9)


def test_chosen_level_rarely_exceeds_risk_bound():
    rng = np.random.default_rng(4)
    first_rejection_probs = np.array([0.88, *[0.012] * 10])
    low_quality_rejections = np.array([0, *[1000] * 10])
    levels = [
        choose_level(
            rng.multinomial(400, first_rejection_probs),
            low_quality_rejections,
            0.05,
            0.1,
        )
        for _ in range(500)
    ]
    assert np.mean(0.012 * np.array(levels) > 0.05) <= 0.1
    assert np.mean(levels) > 1.5
