"""Find maximal repeats in byte strings from the longest-common-prefix (LCP) interval tree of their suffix array.

This is the bottom-up traversal of Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays" (2004). Each LCP interval is a repeat that can't be extended to the right.
It is maximal if it is also left-diverse, meaning that the bytes preceding its suffixes differ.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for a repeat's preceding byte when it differs between occurrences or an occurrence starts a segment.
_LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A byte string that occurs `copies` times. Long repeats across segments align at their `anchor` offsets."""

    data: bytes
    anchor: int
    copies: int


class Repeat(NamedTuple):
    """A maximal repeat, with the (segment index, offset) of every occurrence."""

    length: int
    occurrences: list[tuple[int, int]]


def maximal_repeats(segments: Sequence[Segment], min_bytes: int) -> Iterator[Repeat]:
    """Yield the maximal repeats of at least `min_bytes`, each after its right extensions."""
    suffixes = _suffix_array(segments, min_bytes)
    positions = [(segment_idx, offset) for _, segment_idx, offset in suffixes]
    lcp_array = [
        _common_prefix_length(left[0], right[0]) for left, right in pairwise(suffixes)
    ]
    # Open intervals as [LCP length, index of the first suffix, byte preceding all suffixes so far].
    stack = [[0, 0, _LEFT_DIVERSE]]
    for last, ((segment_idx, offset), lcp) in enumerate(
        zip(positions, [*lcp_array, 0], strict=False)
    ):
        lcp = lcp if lcp >= min_bytes else 0
        first = last
        left_byte = segments[segment_idx].data[offset - 1] if offset else _LEFT_DIVERSE
        while lcp < stack[-1][0]:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
            if left_byte == _LEFT_DIVERSE:
                yield Repeat(length, positions[first : last + 1])
        if lcp > stack[-1][0]:
            stack.append([lcp, first, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = _LEFT_DIVERSE


def _suffix_array(
    segments: Sequence[Segment], min_bytes: int
) -> list[tuple[bytes, int, int]]:
    """Return the sorted suffixes that can start a maximal repeat, each with its segment index and offset.

    A repeat starts where two segments diverge when scanned left from their anchors. Sorting the reversed
    prefixes gives all such distances. A segment with multiple copies is added twice so that it matches itself.
    """
    entries = [
        (segment_idx, data, anchor)
        for segment_idx, (data, anchor, copies) in enumerate(segments)
        for _ in range(min(copies, 2))
    ]
    reversed_prefixes = sorted(data[:anchor][::-1] for _, data, anchor in entries)
    distances = {
        _common_prefix_length(left, right)
        for left, right in pairwise(reversed_prefixes)
    }
    return sorted(
        (data[anchor - distance :], segment_idx, anchor - distance)
        for segment_idx, data, anchor in entries
        for distance in distances
        if 0 <= anchor - distance <= len(data) - min_bytes
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix. Assumes `left <= right`."""
    if right.startswith(left):
        return len(left)
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )
