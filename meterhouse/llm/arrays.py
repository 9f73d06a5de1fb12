"""NumPy views of the bytes, words and n-grams in a batch of texts, avoiding a Python object per word."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Masks that keep the first zero to eight bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class Ragged(NamedTuple):
    """An array of variable-length rows: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array without nulls."""
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each row."""
        sums = np.zeros(
            (len(self.bounds) - 1, *weights.shape[1:]),
            np.result_type(weights, np.int64),
        )
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.totals(mask)))

    def distinct(self) -> "Ragged":
        """Return the sorted distinct values of each row."""
        sorted_rows, is_run_start = self._sorted()
        return sorted_rows.where(is_run_start[:-1])

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each row and their counts within that row."""
        sorted_rows, is_run_start = self._sorted()
        return sorted_rows.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def _sorted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row sorted, and a mask of where each run of equal values starts, with a trailing sentinel."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows.rows():
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        return sorted_rows, is_run_start

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed, since Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


class TextBuffer:
    """A contiguous buffer of newline-terminated UTF-8 texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        size = int(self.bounds[-1])
        padded = np.concatenate(
            [
                np.frombuffer(terminated.buffers()[2], np.uint8, size),
                np.zeros(8, np.uint8),
            ]
        )
        self.data = padded[:size]
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.eights = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def spaces(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        first_blocks = self.eights[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + lengths.astype(np.uint64) * _MIX_MULTIPLIERS[0])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            self.eights[starts[range_idx] + offsets]
            & BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def runs(self, mask: np.ndarray, prefix_lengths: Sequence[int] = ()) -> Ragged:
        """Hash each text's runs of bytes selected by `mask`, following each run's hash with one per prefix length."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        hashes = [
            self.hashes(starts, lengths),
            *(self.hashes(starts, np.minimum(lengths, n)) for n in prefix_lengths),
        ]
        return Ragged(
            np.column_stack(hashes).ravel(),
            len(hashes) * np.searchsorted(starts, self.bounds),
        )


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash the words, lowercasing only A-Z."""
    lowercased = TextBuffer(pc.ascii_lower(texts))
    return lowercased.runs(~lowercased.spaces())


def terms(texts: pa.Array, prefix_lengths: Sequence[int] = ()) -> Ragged:
    """Hash each text's lowercased alphanumeric tokens, ignoring punctuation."""
    lowercased = TextBuffer(pc.utf8_lower(texts))
    data = lowercased.data
    is_alnum = (
        lowercased.between("a", "z") | lowercased.between("0", "9") | (data >= 0x80)
    )
    # Exclude Latin-1 symbols (U+0080 to U+00BF) and punctuation and symbols (U+2000 to U+2FFF) by their lead bytes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_alnum[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return lowercased.runs(is_alnum, prefix_lengths)


def ngrams(words: Ragged, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the `size`-word n-gram starting at each word, and a mask of the complete n-grams.

    Near the end of a row, the hash covers only the remaining words.
    """
    remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(
        len(words.values)
    )
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    hashes = words.values
    for offset in range(1, size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)] * (
            remaining > offset
        )
    return mix64(hashes), remaining >= size


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash each row's shingles of `size` words. A shorter, non-empty row produces a single shingle."""
    hashes, is_shingle = ngrams(words, size)
    is_shingle[words.bounds[:-1][words.lengths > 0]] = True
    return Ragged(hashes, words.bounds).where(is_shingle)


class HashIndex:
    """An index for vectorised lookups in a fixed set of distinct 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._sorted = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1)
        bucket_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - bucket_bits)
        self._first = np.searchsorted(
            self._sorted, np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the array the index was built from, or -1 if it is absent."""
        slots = self._first[(hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._sorted[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._sorted[slots[pending]] < hashes[pending]]
        return np.where(self._sorted[slots] == hashes, self._places[slots], -1)
