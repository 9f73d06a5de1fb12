"""Test the NumPy text representations against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.arrays import HashIndex, Ragged, hash_lowercase_words, terms


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAb é\x00\n\t\xa0", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts
    ]
    hashed = hash_lowercase_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert hashed.lengths.tolist() == list(map(len, tokenized))
    pairs = set(
        zip(
            (word for row in tokenized for word in row),
            hashed.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_terms_ignore_case_and_punctuation():
    punctuated_terms, plain_terms = terms(
        pa.array(["“Éclair” — it’s 42,\xa0OK!", "éclair it s 42 ok"])
    ).rows()
    assert punctuated_terms.tolist() == plain_terms.tolist()


def test_distinct_deduplicates_each_row_independently():
    rows = (
        Ragged(np.array([3, 1, 3, 3, 4]), np.array([0, 0, 3, 3, 5, 5]))
        .distinct()
        .rows()
    )
    assert [row.tolist() for row in rows] == [[], [1, 3], [], [3, 4], []]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_only_indexed_keys(indexed_keys, other_keys):
    lookup_keys = [*other_keys, *indexed_keys, 0, 2**64 - 1]
    positions = HashIndex(np.array(indexed_keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert positions.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1 for key in lookup_keys
    ]
