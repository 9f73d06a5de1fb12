"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece longer than `capacity / (k + 1)` and at most `capacity / k` has size class `k`, and a sequence of
that class holds exactly `k` pieces. Pieces are classified independently, so each partition is packed
in a single streaming pass with no shuffle, and a task holds one open sequence per class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterhouse.llm.documents import doc_id, sanitize_text
from meterhouse.llm.tasks import Columns, map_partitions, text_slices
from meterhouse.llm.tokens import broadcast_encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
_SEQUENCES_PER_BATCH = 256
_SLICE_BYTES = 4 << 20


class Piece(NamedTuple):
    """A slice of `length` token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacking:
    """Packs pieces by size class into sequences of `capacity` tokens.

    Pieces of class `classes` or higher share sequences, which are filled using next-fit.
    A document that would leave more than `max_padding` of its slot empty is split so that its first
    piece fills a slot of the next class. With `max_padding=1`, only documents over capacity are split.
    """

    capacity: int = 4096
    classes: int = 32
    max_padding: float = 0.04

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1:
            raise ValueError("capacity and classes must be positive")

    def class_of(self, length: int) -> int:
        """Return the size class: the number of pieces of this length that fit in a sequence, capped at `classes`."""
        return min(self.capacity // length, self.classes)

    def cuts(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start and length of each piece of a document."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.capacity)
            size_class = self.class_of(length)
            if size_class < self.classes and length < (1 - self.max_padding) * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Group a stream of pieces into sequences. Sequences still open at the end are repacked together."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        small_piece_tokens = 0
        for piece in pieces:
            size_class = self.class_of(piece.length)
            if size_class == self.classes:
                small_piece_tokens += piece.length
                if small_piece_tokens > self.capacity:
                    yield open_sequences.pop(size_class)
                    small_piece_tokens = piece.length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield open_sequences.pop(size_class)
        yield from self._first_fit(
            [piece for sequence in open_sequences.values() for piece in sequence]
        )

    def _first_fit(self, pieces: list[Piece]) -> list[list[Piece]]:
        sequences, free_space = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            index = next(
                (
                    index
                    for index, free in enumerate(free_space)
                    if free >= piece.length
                ),
                len(free_space),
            )
            if index == len(free_space):
                sequences.append([])
                free_space.append(self.capacity)
            sequences[index].append(piece)
            free_space[index] -= piece.length
        return sequences


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    `start` and `length` locate the piece in its document; `sequence_id` and `offset` locate it in the output.
    `ids` holds the piece's tokens as little-endian 32-bit integers, and `doc_tokens` is the document's
    token count. Each document ends in `end_id`, so a null or empty text is one token. Duplicate rows
    are packed separately. A sequence's pieces are adjacent rows. Sequence ids are unique but
    not consecutive: their upper 32 bits are the partition id.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in text_slices(batches, _SLICE_BYTES):
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).rows(), strict=True
            ):
                for start, length in packer.cuts(len(ids)):
                    yield Piece(
                        document_id,
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequences_with_ids = enumerate(
            packer.fill(iter_pieces(batches)), TaskContext.get().partitionId() << 32
        )
        while sequences := list(islice(sequences_with_ids, _SEQUENCES_PER_BATCH)):
            rows = [
                (*piece, sequence_id, end - piece.length)
                for sequence_id, sequence in sequences
                for piece, end in zip(
                    sequence,
                    accumulate(piece.length for piece in sequence),
                    strict=True,
                )
            ]
            yield dict(
                zip(
                    (*Piece._fields, "sequence_id", "offset"),
                    zip(*rows, strict=True),
                    strict=True,
                )
            )

    return map_partitions(
        docs.select(doc_id(), sanitize_text()), pack_partition, _PIECES_SCHEMA
    )
