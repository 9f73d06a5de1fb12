"""Tests for repeated substring detection and removal against a brute-force sliding-window reference."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.intervals import Segment, maximal_repeats
from meterhouse.llm.repeats import RepeatSearchConfig, remove_repeats, repeat_groups
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def reference_repeat_removal(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        retained_bytes = bytes(
            byte
            for byte, removed in zip(text, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, len(text), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], retained_bytes


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(bucket_rows=4),
        RepeatSearchConfig(min_bytes=12, bucket_rows=30),
    ],
)
def test_removal_matches_brute_force_reference(spark, search):
    rng = random.Random(search.bucket_rows)
    min_bytes = search.min_bytes
    passage = prose(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * min_bytes,
        "c" * min_bytes,
        "d" * (min_bytes + 1),
        prose(rng, 30_000) + passage,
    ]
    texts += [apply_random_edits(rng, passage, rng.randrange(8)) for _ in range(60)]
    texts += [
        prose(rng, 20)
        + passage[rng.randrange(300) : rng.randrange(300, 600)]
        + prose(rng, 9)
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("xy", k=300)) for _ in range(10)]
    for length in (min_bytes - 1, min_bytes, min_bytes + 1):
        shared = "".join(rng.choices("0123456789", k=length))
        texts += [f"<{shared}>", f"({shared})"]
    duplicate_text = prose(rng, 60)
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, prose(rng, 60)),
        (3, prose(rng, 60)),
        (-1, duplicate_text),
        (-1, duplicate_text),
    ]
    assert_rows_equal(
        remove_repeats(documents(spark, rows), search),
        reference_repeat_removal(rows, min_bytes),
    )


@pytest.mark.parametrize(
    "search", [RepeatSearchConfig(), RepeatSearchConfig(bucket_rows=4)]
)
def test_repeat_groups_list_full_span_of_every_occurrence(spark, search):
    rng = random.Random(7)
    long_repeat, short_repeat = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (1500, 200)
    )
    texts = [
        *(f"{str(i) * i}{long_repeat}{i}" for i in range(6)),
        f"<{short_repeat}>({short_repeat})",
        f"[{short_repeat}",
    ]
    groups = defaultdict(set)
    for repeat_id, *occurrence in collect_rows(
        repeat_groups(documents(spark, enumerate(texts)), search)
    ):
        groups[repeat_id].add(tuple(occurrence))
    assert sorted(groups.values(), key=len) == [
        {(3, 6, 1, 201), (3, 6, 203, 403), (3, 7, 1, 201)},
        {(6, i, i, i + 1500) for i in range(6)},
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=5), st.text("ab", max_size=5)), max_size=7
    ),
    st.integers(1, 6),
)
def test_maximal_repeats_matches_brute_force_reference(contexts, min_bytes):
    segments = [
        Segment(f"{left}|{right}".encode(), len(left), 1) for left, right in contexts
    ]
    substring_index = defaultdict(set)
    for segment_id, (data, anchor, _) in enumerate(segments):
        for start in range(anchor + 1):
            for end in range(max(anchor + 1, start + min_bytes), len(data) + 1):
                substring_index[data[start:end]].add((segment_id, start))

    def differs_at(occurrences, offset):
        neighbors = [
            (segments[segment_id].data, start + offset, segment_id)
            for segment_id, start in occurrences
        ]
        return (
            len(
                {
                    data[pos : pos + 1] if 0 <= pos < len(data) else segment_id
                    for data, pos, segment_id in neighbors
                }
            )
            > 1
        )

    expected = {
        text: matches
        for text, matches in substring_index.items()
        if differs_at(matches, -1) and differs_at(matches, len(text))
    }
    actual = {
        segments[matches[0][0]].data[matches[0][1] :][:length]: set(matches)
        for length, matches in maximal_repeats(segments, min_bytes)
    }
    assert {
        text: matches for text, matches in actual.items() if b"|" in text
    } == expected
