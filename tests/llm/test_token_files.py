"""Round-trip and corruption detection tests for the range coder and token files."""

import random
import trace
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.errors import MissingInputError
from meterhouse.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from meterhouse.llm.token_files import read_tokens, write_tokens
from tests import building
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    tokenizer_path,
)

TOKEN_ID_STRATEGY = st.integers(0, 3) | st.integers(0, 300_000)


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(
        st.lists(TOKEN_ID_STRATEGY, min_size=1, max_size=200), min_size=1, max_size=5
    )
)
def test_blocks_round_trip_identically_alone_and_batched(blocks):
    encoded_blocks = encode_blocks([np.array(block) for block in blocks])
    assert [ids.tolist() for ids in decode_blocks(encoded_blocks)] == blocks
    assert encode_blocks([np.array(blocks[0])]) == encoded_blocks[:1]
    assert decode_blocks(encoded_blocks[-1:])[0].tolist() == blocks[-1]


def test_each_context_order_meets_compression_target():
    rng = np.random.default_rng(14)
    # This cycle needs order-2 context: the previous two ids determine the next, but the last id alone does not.
    pairs = [
        id_
        for a in range(16)
        for id_ in (a, *(id_ for b in range(a + 1, 16) for id_ in (a, b)))
    ]
    blocks_by_bit_budget = {
        0.1: np.zeros(MAX_BLOCK_IDS, int),
        0.5: np.resize(rng.permutation(256), MAX_BLOCK_IDS),
        0.6: np.resize(pairs, MAX_BLOCK_IDS),
        2.3: rng.geometric(0.5, MAX_BLOCK_IDS),
        15.0: rng.permutation(MAX_BLOCK_IDS),
    }
    encoded_blocks = encode_blocks(list(blocks_by_bit_budget.values()))
    for (max_bits_per_token, block), encoded, ids in zip(
        blocks_by_bit_budget.items(),
        encoded_blocks,
        decode_blocks(encoded_blocks),
        strict=True,
    ):
        assert (ids == block).all()
        assert 8 * len(encoded) / len(block) < max_bits_per_token


def test_encoded_block_format_is_stable():
    lengths = (1, 2, 200, 201, 257, 3000, MAX_BLOCK_IDS)
    blocks = [
        np.arange(length) ** 3 // 7 % modulus
        for length in lengths
        for modulus in (5, 97, 49_999)
    ]
    encoded_blocks = encode_blocks(blocks)
    assert zlib.crc32(b"".join(encoded_blocks)) == 438204373
    assert [ids.tolist() for ids in decode_blocks(encoded_blocks)] == [
        block.tolist() for block in blocks
    ]


def test_encoding_is_mostly_vectorized():
    tracer = trace.Trace(count=True, trace=False)
    tracer.runfunc(encode_blocks, [np.arange(MAX_BLOCK_IDS) % 97])
    assert sum(tracer.results().counts.values()) < 20 * MAX_BLOCK_IDS


def test_detects_corruption_throughout_block():
    (encoded,) = encode_blocks([np.random.default_rng(15).integers(0, 50, 150)])
    # Deliberately corrupt the block. Skip the trailing bytes, which only add precision to an already unambiguous value.
    bit_flipped = [
        encoded[:pos] + bytes([encoded[pos] ^ 0x11]) + encoded[pos + 1 :]
        for pos in range(0, len(encoded) - 8, 3)
    ]
    for corrupted in [b"", encoded[:20], encoded[:-12], *bit_flipped]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([encoded, corrupted])


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rng = random.Random(16)
    path = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 800_000,
        *(prose(rng, rng.randrange(300)) for _ in range(200)),
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "last")]
    with building.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            documents(spark, rng.sample(rows, len(rows))),
            path,
            tokenizer_path(),
            end_id=1,
            block_ids=500,
        )

    expected_ids = reference_token_ids((text for _, text in rows), 1)
    starts = list(accumulate(map(len, expected_ids), initial=0))
    assert collect_rows(read_tokens(spark, path).orderBy("start")) == [
        (rows[i][0], starts[i], len(ids), np.array(ids, "<u4").tobytes())
        for i, ids in enumerate(expected_ids)
    ]

    shards = sorted((tmp_path / "tokens" / "frames").glob("*.parquet"))
    assert len(shards) > 2
    shards[1].unlink()
    with pytest.raises(CorruptBlockError):
        read_tokens(spark, path)
    with pytest.raises(MissingInputError):
        read_tokens(spark, str(tmp_path))
