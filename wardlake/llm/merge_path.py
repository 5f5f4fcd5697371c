"""Compute overlaps between two segmentations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the end offsets of two token lists traces a path through a grid, one token per step. A binary search along a
diagonal finds where the path crosses it without computing the earlier steps. Evenly spaced diagonals therefore split
the path into independent chunks of equal work, regardless of text length, and each step is vectorized across chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import lengths_to_offsets

STEPS_PER_CHUNK = 128


class TokenOverlaps(NamedTuple):
    """Overlapping token pairs, in order: their token indices, overlap size in bytes, and group id.

    A group ends wherever both tokens end at the same offset.
    """

    a: np.ndarray
    b: np.ndarray
    n_bytes: np.ndarray
    group: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the first ``d`` merged offsets come from A. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        go_right = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[go_right]], high[active[~go_right]] = (
            mid[go_right] + 1,
            mid[~go_right],
        )
    return low


def overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, piece_steps: int = STEPS_PER_CHUNK
) -> TokenOverlaps:
    """Align two strictly increasing arrays of end offsets that share the same final offset."""
    num_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, num_steps, piece_steps)
    a_idx = find_diagonal_crossings(a_ends, b_ends, diagonals)
    group_counts = np.zeros(len(diagonals), np.int32)
    sentinels = np.full(piece_steps + 1, np.iinfo(np.int32).max)
    a_ends, b_ends = (
        np.append(ends, sentinels).astype(np.int32) for ends in (a_ends, b_ends)
    )

    a_indices, merged_ends, group_ids = np.empty(
        (3, piece_steps, len(diagonals)), np.int32
    )
    for step in range(piece_steps):
        a_end = a_ends[a_idx]
        b_end = b_ends[diagonals + step - a_idx]
        a_indices[step], merged_ends[step], group_ids[step] = (
            a_idx,
            np.minimum(a_end, b_end),
            group_counts,
        )
        group_counts += a_end == b_end
        a_idx += a_end <= b_end

    # Convert chunk-local group ids to global ids. A chunk's first group continues the previous chunk's open group.
    group_ids += lengths_to_offsets(group_counts)[:-1].astype(np.int32)
    a_indices, merged_ends, group_ids = (
        arr.T.ravel()[:num_steps] for arr in (a_indices, merged_ends, group_ids)
    )
    # When both tokens end at the same offset, the second step covers zero bytes and is dropped.
    overlap_bytes = np.diff(merged_ends, prepend=np.int32(0))
    nonempty_steps = np.flatnonzero(overlap_bytes)
    a_indices = a_indices[nonempty_steps]
    return TokenOverlaps(
        a_indices,
        nonempty_steps - a_indices,
        overlap_bytes[nonempty_steps],
        group_ids[nonempty_steps],
    )
