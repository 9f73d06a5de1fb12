"""Tests for tokenization and sequence packing."""

import random
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm.packing import HarmonicPacking, Piece, pack
from meterhouse.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *"aJZéÿßİΣµ×'s.,!|<1 \t\n\x0b\x1c\x85\xa0\u030c\u0301漢🙂",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
]


@cache
def encoders(name):
    return Encoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_path(name))


@pytest.mark.parametrize(
    ("name", "word_wise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_on_full_texts(name, word_wise, texts):
    encoder, tokenizer = encoders(name)
    assert encoder.word_wise == word_wise
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == expected


def test_packs_each_token_once_into_contiguous_sequences(spark):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, int(rng.lognormvariate(5, 1))) for _ in range(700)),
    ]
    pieces = pack(
        documents(spark, enumerate(texts)).repartition(3), tokenizer_path(), end_id=2
    ).collect()

    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert [ids_by_doc[doc_id] for doc_id in range(len(texts))] == reference_token_ids(
        texts, 2
    )
    for piece in pieces:
        assert (piece.doc_tokens, piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids) // 4,
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert total <= 4096
    assert sum(map(len, ids_by_doc.values())) > 0.97 * 4096 * len(sequences)


def test_size_class_k_packs_k_pieces_per_sequence():
    lengths = [60, 50, 26, 34, 33, 9, 30, *[10] * 10, 40, 25]
    sequences = HarmonicPacking(capacity=100, classes=5).fill(
        Piece(None, 0, length, length, b"") for length in lengths
    )
    packed_lengths = [[piece.length for piece in sequence] for sequence in sequences]
    assert packed_lengths == [
        [60],
        [50, 34],
        [26, 33, 30],
        [9, *[10] * 9],
        [40, 25, 10],
    ]


def test_documents_are_split_only_to_reduce_padding():
    assert list(HarmonicPacking(capacity=100, classes=5).cuts(260)) == [
        (0, 100),
        (100, 100),
        (200, 50),
        (250, 10),
    ]
    assert list(HarmonicPacking(capacity=100, classes=5).cuts(97)) == [(0, 97)]
    assert list(HarmonicPacking(capacity=100, classes=5, max_padding=1).cuts(160)) == [
        (0, 100),
        (100, 60),
    ]
