"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from unittest import mock

import pytest

from meterhouse.llm import jaccard
from meterhouse.llm.jaccard import SimilarityConfig, jaccard_join, near_duplicate_groups
from tests.building import settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def brute_force_matches(rows, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.percent * len(shingle_sets[a] | shingle_sets[b]):
            merged_group = groups[a] | groups[b]
            for member in merged_group:
                groups[member] = merged_group
    ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (rows[i][0], len(shingle_sets[i]), min(ids[i], default=None), len(groups[i]))
        for i in range(len(rows))
    ]


@pytest.mark.parametrize(
    ("similarity", "links_per_block"),
    [
        (SimilarityConfig(), 10**6),
        (SimilarityConfig(shingle_words=2, percent=60, orders=1), 20),
    ],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, similarity, links_per_block
):
    monkeypatch.setattr(jaccard, "_LINKS_PER_BLOCK", links_per_block)
    rng = random.Random(similarity.percent)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    passage = prose(rng, 40)
    for _ in range(25):
        variants = [prose(rng, rng.randint(12, 90)) + rng.choice(["", f" {passage}"])]
        for _ in range(rng.randint(0, 20)):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 20 // similarity.shingle_words),
                )
            )
        texts += variants
    # Boundary case: 27 of 36 shingles is exactly the 75% threshold, and 26 is just below it.
    for prefix_length in (31, 30):
        all_words = [f"{prefix_length}w{i}" for i in range(40)]
        texts += [" ".join(all_words), " ".join(all_words[:prefix_length]).upper()]
    long_text = prose(rng, 150_000)
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, "no id at all"),
        (7, "the same id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert_rows_equal(
            near_duplicate_groups(documents(spark, rows), similarity),
            brute_force_matches(rows, similarity),
        )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(2)
    originals = [prose(rng, 80) for _ in range(4)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(150)
    ]
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)), strict=False))
        for text in texts
    ]
    canonical_ids = list(map(shingle_sets.index, shingle_sets))
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    members_df, links_df = jaccard_join(documents(spark, enumerate(texts)))
    assert_rows_equal(members_df, enumerate(canonical_ids))
    assert_rows_equal(links_df, [pair for pair in pairs if pair[2] >= 0.75])


def test_limits_comparisons_for_large_near_duplicate_and_template_groups(spark):
    rng = random.Random(1)
    original = prose(rng, 120)
    template = prose(rng, 84)
    texts = [
        *(apply_random_edits(rng, original, 2) for _ in range(1500)),
        *[original] * 500,
    ]
    texts += [f"{template} own{i} {prose(rng, 19)}" for i in range(1000)]
    comparison_counts = []
    original_links = jaccard._links

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(
            pairs_df.select("node", "other.node").distinct().count()
        )
        return original_links(pairs_df, *args)

    with mock.patch.object(jaccard, "_links", count_comparisons):
        groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_rows_equal(
        groups_df.where("component_size > 1")
        .select("component_id", "component_size")
        .distinct(),
        [(0, 2000)],
    )
    assert sum(comparison_counts) < 10 * len(texts)
