"""Tests for removing duplicate chunks of lines at any position in a document."""

import random
from itertools import accumulate, groupby
from unittest import mock

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.line_dedup import ChunkingConfig, dedup_lines
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def reference_line_dedup(texts, chunking):
    first_ends, chunk_size = {}, chunking.min_lines
    for doc_id, text in enumerate(texts):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        non_blank = [line for line in lines if line.encode().strip()]
        for start in range(len(non_blank) - chunk_size + 1):
            if first_ends.setdefault(
                tuple(non_blank[start : start + chunk_size]),
                (doc_id, start + chunk_size),
            ) <= (doc_id, start):
                duplicate_indices.update(range(start, start + chunk_size))
        removal_mask = [
            max(count - 1, 0) in duplicate_indices
            for count in accumulate(bool(line.encode().strip()) for line in lines)
        ]
        retained_lines = [
            line
            for line, removed in zip(lines, removal_mask, strict=True)
            if not removed
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), sum(
            removal_mask
        ), sum(removed for removed, _ in groupby(removal_mask))


def build_corpus():
    rng = random.Random(5)
    passages = [
        "\n".join(prose(rng, rng.randrange(4)) for _ in range(rng.randint(1, 12)))
        for _ in range(30)
    ]
    texts = ["\n".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(150)]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *EDGE_CASE_TEXTS,
        "\n".join(rng.choices(passages, k=5000)),
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(min_lines=3), ChunkingConfig(min_lines=1)],
)
def test_matches_sequential_reference(spark, chunking):
    assert_rows_equal(
        dedup_lines(documents(spark, enumerate(build_corpus())), chunking),
        reference_line_dedup(build_corpus(), chunking),
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    original_chunks = ChunkingConfig.chunks

    def chunks_with_constant_hash(chunking, lines):
        return F.transform(
            original_chunks(chunking, lines),
            lambda chunk: chunk.withField("hash", F.lit(0)),
        )

    with mock.patch.object(ChunkingConfig, "chunks", chunks_with_constant_hash):
        assert_rows_equal(
            dedup_lines(documents(spark, enumerate(build_corpus()))),
            reference_line_dedup(build_corpus(), ChunkingConfig()),
        )


def test_removes_shifted_duplicates_and_keeps_first_occurrence(spark):
    rng = random.Random(6)
    passage = [prose(rng, 5) for _ in range(100)]
    texts = [
        "\n".join([*(prose(rng, 5) for _ in range(shift)), *passage])
        for shift in range(6)
    ]
    rows = [(0, texts[0]), *enumerate(texts[:-1]), (None, texts[-1])]
    result_df = dedup_lines(documents(spark, rows))
    removed_counts = [
        count
        for (count,) in collect_rows(
            result_df.orderBy(F.asc_nulls_last("doc_id")).select("n_removed_lines")
        )
    ]
    assert removed_counts[:2] == [0, 0]
    assert removed_counts[2:] == [100] * 5


def test_removes_exactly_the_duplicate_passages_of_two_to_eight_lines(spark):
    rng, texts, expected = random.Random(7), [], []

    def random_lines(count):
        return [prose(rng, 8) for _ in range(count)]

    for size in [*range(2, 9)] * 50:
        passage = random_lines(size)
        prefix = random_lines(rng.randrange(4))
        suffix = random_lines(rng.randrange(4))
        original = "\n".join(
            random_lines(rng.randrange(4)) + passage + random_lines(rng.randrange(4))
        )
        texts += [original, "\n".join(prefix + passage + suffix)]
        expected += [original, "\n".join(prefix + suffix)]
    assert_rows_equal(
        dedup_lines(documents(spark, enumerate(texts))).select("doc_id", "text"),
        enumerate(expected),
    )


def test_overlapping_duplicate_preserves_first_occurrence(spark):
    result_df = dedup_lines(
        documents(spark, enumerate(["a\na\na", "b\nb\nb\nb\nb", "c\na\n\na\nd"]))
    )
    assert_rows_equal(
        result_df, [(0, "a\na\na", 3, 0, 0), (1, "b\nb", 5, 3, 1), (2, "c\nd", 5, 3, 1)]
    )
