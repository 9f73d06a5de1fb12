"""Test detection of exact and edited copies of benchmark items. All items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.alignment import align, score_upper_bounds
from meterhouse.llm.arrays import Ragged, lengths_to_offsets
from meterhouse.llm.decontamination import MatchConfig, find_leaks
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose

ITEMS_SCHEMA = "item_id long, text string"


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if item_word == passage_word else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 3), min_size=1, max_size=14)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_alignment_matches_reference_smith_waterman(pairs):
    ragged_inputs = (
        Ragged(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))
        for rows in zip(*pairs, strict=True)
    )
    for (item, passage), score, first, last in zip(
        pairs, *align(*ragged_inputs), strict=True
    ):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[first : last + 1])
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 9), min_size=1, max_size=14)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_upper_bound_equals_max_subarray_sum_and_bounds_alignment_score(pairs):
    match_masks = [np.isin(passage, item) for item, passage in pairs]
    upper_bounds = score_upper_bounds(
        Ragged(
            np.concatenate(match_masks),
            lengths_to_offsets([len(mask) for mask in match_masks]),
        )
    )
    for (item, passage), mask, upper_bound in zip(
        pairs, match_masks, upper_bounds, strict=True
    ):
        subarray_sums = (
            np.where(mask[start:end], 2, -1).sum()
            for end in range(len(mask) + 1)
            for start in range(end + 1)
        )
        assert reference_score(item, passage) <= upper_bound == max(subarray_sums)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_bytes=700)])
def test_seeded_search_matches_brute_force_alignment(spark, matching):
    rng = random.Random(11)
    items = [prose(rng, rng.randint(25, 60)) for _ in range(6)]
    texts = [
        f"{prose(rng, 30)} {apply_random_edits(rng, rng.choice(items), rng.randrange(9))} {prose(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        f"{prose(rng, 30)} {' '.join(item.split()[:prefix_length])}"
        for item in items
        for prefix_length in (7, 20)
    ]

    def get_expected_match(text):
        scores = [
            (reference_score(item.split(), text.split()), len(item.split()))
            for item in items
        ]
        matches = [
            (True, item_id, score)
            for item_id, (score, num_words) in enumerate(scores)
            if score >= min(num_words, 40)
        ]
        return matches[0] if matches else (False, None, 0)

    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_dataframe(spark, ITEMS_SCHEMA, list(enumerate(items))),
        matching,
    )
    expected = [
        (doc_id, *get_expected_match(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        leaks_df.select("doc_id", "contaminated", "item_id", "score"), expected
    )
    assert sum(row[1] for row in expected) > 60


def test_detects_many_heavily_edited_duplicates_alongside_exact_copy(spark):
    item = prose(random.Random(13), 38)

    def replace_words(positions):
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(item.split())
        )

    # Synthetic edits. Replacing every third word leaves only one of the item's trigrams intact.
    every_fourth = replace_words(range(3, 38, 4))
    every_third = replace_words(range(3, 38, 3))
    rows = [(0, item), *[(1, every_fourth), (2, every_third)] * 2000]
    leaks_df = find_leaks(
        documents(spark, rows), create_dataframe(spark, ITEMS_SCHEMA, [(1, item)])
    )
    counts_df = leaks_df.groupBy("doc_id", "contaminated", "score").count()
    scores = [reference_score(item.split(), text.split()) for _, text in rows[:3]]
    assert_rows_equal(
        counts_df,
        [
            (0, True, scores[0], 1),
            (1, True, scores[1], 2000),
            (2, True, scores[2], 2000),
        ],
    )


def test_handles_edge_case_items_and_many_duplicates(spark):
    rng = random.Random(12)
    item = prose(rng, 30)
    short_item = "What is two plus two?"
    benchmark_df = create_dataframe(
        spark,
        ITEMS_SCHEMA,
        [
            (2, item),
            (1, item),
            (1, item),
            (None, short_item),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, item.upper().replace(" ", ",\n"))] * 300,
        (20, f"{prose(rng, 200_000)} {item}"),
        (21, "So what is two plus two"),
        (21, "So what is two plus six"),
    ]
    no_match = (False, 0, None, 0, 0.0, None, None)
    expected = [
        *((doc_id, *no_match) for doc_id in [*range(len(EDGE_CASE_TEXTS)), 21]),
        *[(None, True, 2, 1, 60, 1.0, 0, 30)] * 300,
        (20, True, 2, 1, 60, 1.0, 200_000, 30),
        (21, True, 1, None, 10, 1.0, 1, 5),
    ]
    assert_rows_equal(find_leaks(documents(spark, rows), benchmark_df), expected)
    assert (
        find_leaks(documents(spark, rows), benchmark_df.limit(0))
        .where("contaminated")
        .isEmpty()
    )
