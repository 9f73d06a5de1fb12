"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

from meterhouse.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1


def align(items: Ragged, passages: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each pair of non-empty rows, returning the best score and its first and last word index in the passage.

    Passages are concatenated, so each iteration fills one row of every scoring matrix. A cell packs
    its score and its alignment's start column as `score * scale + column`. Horizontal gaps reduce to a
    cumulative maximum after offsetting each column by its cumulative gap penalty, and each passage so
    that its values exceed those of all earlier passages.
    """
    order = np.argsort(-items.lengths, kind="stable")
    heights = items.lengths[order]
    widths = passages.lengths[order]
    offsets = lengths_to_offsets(widths)
    columns = concat_ranges(np.zeros_like(widths), widths)
    words = passages.values[concat_ranges(passages.bounds[order], widths)]
    scale = int(widths.max()) + 1
    scan_bias = scale * (
        np.repeat(lengths_to_offsets(MATCH * heights + 1)[:-1], widths)
        - GAP * np.arange(len(words))
    )

    # A zero-score cell stores the next column, which is where an alignment extending from it starts.
    zero_cells = columns + 1
    row, best = zero_cells, zero_cells.copy()
    for row_idx in range(heights[0]):
        num_active = np.searchsorted(-heights, -row_idx)
        width = offsets[num_active]
        diagonal = np.roll(row[:width], 1)
        diagonal[offsets[:num_active]] = 0
        is_match = words[:width] == np.repeat(
            items.values[items.bounds[order[:num_active]] + row_idx],
            widths[:num_active],
        )
        row = np.maximum(
            diagonal + np.where(is_match, MATCH * scale, MISMATCH * scale),
            row[:width] + GAP * scale,
        )
        row = (
            np.maximum.accumulate(
                np.maximum(row, zero_cells[:width]) + scan_bias[:width]
            )
            - scan_bias[:width]
        )
        np.maximum(best[:width], row, out=best[:width])

    max_cells = np.maximum.reduceat(best, offsets[:-1])
    last_idx = np.minimum.reduceat(
        np.where(best == np.repeat(max_cells, widths), columns, scale), offsets[:-1]
    )
    inverse_order = np.argsort(order)
    return (
        max_cells[inverse_order] // scale,
        max_cells[inverse_order] % scale,
        last_idx[inverse_order],
    )


def score_upper_bounds(match_mask: Ragged) -> np.ndarray:
    """Return an upper bound on the alignment score of each non-empty passage.

    `match_mask` flags the passage words that also occur in the paired item. A flagged word scores at most
    a match, and any other costs a mismatch or a gap. The bound is the maximum subarray sum, computed from
    prefix sums after offsetting each passage to fall below all earlier passages.
    """
    word_scores = np.where(match_mask.values, MATCH, max(MISMATCH, GAP))
    prefix_sums = np.cumsum(word_scores) - MATCH * np.repeat(
        match_mask.bounds[:-1], match_mask.lengths
    )
    subarray_sums = prefix_sums - np.minimum.accumulate(prefix_sums - word_scores)
    return np.maximum(np.maximum.reduceat(subarray_sums, match_mask.bounds[:-1]), 0)
