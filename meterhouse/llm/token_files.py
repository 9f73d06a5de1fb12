"""Read and write a tokenized corpus as range-coded files, ordered by document id.

A corpus is a folder. `frames` holds one file per shard, and each shard covers a range of document ids.
Each row is a frame: the ids and lengths of consecutive whole documents, and their tokens as
checksummed `range_coder` blocks. Parquet is the container format, so that Spark can commit and
split the files on any file system. `manifest.json` records each shard's token count and is written last.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import MissingInputError
from meterhouse.llm.arrays import Ragged, lengths_to_offsets
from meterhouse.llm.documents import DOC_KEY, doc_id, key, sanitize_text
from meterhouse.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from meterhouse.llm.tasks import Columns, map_partitions, text_slices
from meterhouse.llm.tokens import broadcast_encoder
from meterhouse.sources.folders import Folder

T = TypeVar("T")

_FRAMES_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_MANIFEST = "manifest.json"
_TEXT_BYTES_PER_FRAME = 2 << 20
# The encoder scans all its known words on every call, so batch several frames per call.
_TEXT_BYTES_PER_CALL = 4 * _TEXT_BYTES_PER_FRAME
# Number of blocks coded in lockstep. More lanes amortise numpy's per-call overhead, but each needs about 50 kB.
_LANES = 2400


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = 3000
) -> None:
    """Tokenize each document and write its token ids, followed by `end_id`, to a new folder.

    Documents are sorted by ascending `doc_id`, with nulls last and ties broken by a hash of the text. Null
    or empty text produces only `end_id`, and duplicate rows are kept. Longer blocks compress better.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    folder = Folder(docs.sparkSession, path)
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def build_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        offset = 0
        for batch, ids in _tokenize_frames(batches, encode):
            yield {
                "shard": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(ids.values),
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": ids.lengths,
                "blocks": np.split(
                    ids.values, range(block_ids, len(ids.values), block_ids)
                ),
            }
            offset += len(ids.values)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for frame, blocks in _apply_codec_batched(build_frames(batches), encode_blocks):
            yield {
                name: [value] for name, value in (frame | {"blocks": blocks}).items()
            }

    sorted_docs = (
        docs.select(*key(), doc_id(), sanitize_text())
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    frames = map_partitions(sorted_docs.drop(*DOC_KEY), encode_frames, _FRAMES_SCHEMA)
    frames.write.parquet((folder / "frames").path, compression="none")
    folder.write_note(
        _MANIFEST,
        {
            "end_id": end_id,
            "block_ids": block_ids,
            "shard_tokens": _shard_token_counts(folder),
        },
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens`, and `ids` as little-endian uint32.

    A missing shard or a corrupt block raises an error.
    """
    folder = Folder(spark, path)
    if not (folder / _MANIFEST).exists():
        raise MissingInputError(f"{path} holds no finished token files")
    shard_tokens = folder.read_note(_MANIFEST)["shard_tokens"]
    if shard_tokens != _shard_token_counts(folder):
        raise CorruptBlockError(
            f"the files in {path} don't hold the tokens that their manifest counts"
        )
    shard_starts = list(accumulate(shard_tokens, initial=0))

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frames = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for frame, blocks in _apply_codec_batched(frames, decode_blocks):
            ids = Ragged(np.concatenate(blocks), lengths_to_offsets(frame["lengths"]))
            starts = shard_starts[frame["shard"]] + frame["offset"] + ids.bounds[:-1]
            yield {
                "doc_id": frame["doc_ids"],
                "start": starts,
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }

    return map_partitions(
        _read_frames(folder),
        decode_frames,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize_frames(
    batches: Iterable[pa.RecordBatch], encode: Callable[[pa.Array], Ragged]
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield each frame's documents with their token ids."""
    for batch in text_slices(batches, _TEXT_BYTES_PER_CALL):
        ids, row_offset = encode(batch["text"]), 0
        for frame in text_slices([batch], _TEXT_BYTES_PER_FRAME):
            bounds = ids.bounds[row_offset : row_offset + len(frame) + 1]
            yield frame, Ragged(ids.values[bounds[0] : bounds[-1]], bounds - bounds[0])
            row_offset += len(frame)


def _apply_codec_batched(
    frames: Iterable[dict], codec: Callable[[list], list[T]]
) -> Iterator[tuple[dict, list[T]]]:
    """Apply `codec` to the blocks of several frames at a time, and yield each frame with its results."""
    frames = iter(frames)
    while True:
        frame_batch, blocks = [], []
        while len(blocks) < _LANES and (frame := next(frames, None)):
            frame_batch.append(frame)
            blocks += frame["blocks"]
        if not frame_batch:
            return
        results = iter(codec(blocks))
        yield from (
            (frame, list(islice(results, len(frame["blocks"]))))
            for frame in frame_batch
        )


def _read_frames(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_FRAMES_SCHEMA).parquet((folder / "frames").path)


def _shard_token_counts(folder: Folder) -> list[int]:
    """Return each shard's token count. The collected result has at most one row per shuffle partition."""
    counts_by_shard = dict(
        _read_frames(folder).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    return [
        counts_by_shard.get(shard, 0)
        for shard in range(max(counts_by_shard, default=-1) + 1)
    ]
