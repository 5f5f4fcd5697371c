"""Vectorized operations for the Jaccard join: shingle sets, adaptive prefix filtering and block comparison.

With all shingles in a global order, rarest first, two sets that overlap in ``o`` shingles share at least ``m`` of their
first ``size - o + m``. ``m`` is chosen per document (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    element_positions,
    run_start_mask,
)
from wardlake.llm.batches import to_list_array
from wardlake.llm.circulant import parity_sketch
from wardlake.llm.shards import levels_to_counts
from wardlake.llm.words import Words, hash_sequences

# Pairs are compared in batches of about this many 64-bit words.
BATCH_WORDS = 2**19


class ShingleSets:
    """Distinct shingles for a batch of texts. Text ``owners[i]`` contains the shingle ``hashes[members[i]]``."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words.of(texts)
        text_indices, word_positions = element_positions(words.counts)
        # Zero-pad each text so that one with too few words hashes as a single, shorter shingle.
        padded_positions = np.arange(len(text_indices)) + text_indices * shingle_words
        padded = np.zeros(len(text_indices) + len(texts) * shingle_words, np.uint64)
        padded[padded_positions] = words.hashes()
        is_shingle_start = (word_positions == 0) | (
            word_positions + shingle_words <= words.counts[text_indices]
        )
        self.hashes, shingle_ids = np.unique(
            hash_sequences(padded, padded_positions[is_shingle_start], shingle_words),
            return_inverse=True,
        )
        self.owners, self.members = np.divmod(
            distinct(text_indices[is_shingle_start] << 32 | shingle_ids), 2**32
        )
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def prefixes(
        self, levels: np.ndarray, threshold: Fraction, max_matches: int
    ) -> dict[str, pa.Array | np.ndarray]:
        """Sort each set by its shingles' frequency ``levels`` and choose the number of prefix matches it requires.

        Shingles unique to one document are counted but not listed. ``shingles`` lists the rest, and ``probes`` is how
        many of those are in the basic prefix. A set with no probes cannot match, so its list and ``sketch`` are empty.
        """
        stride = max(len(self.hashes), 1)
        shingle_ids = (
            np.sort((self.owners * 256 + levels[self.members]) * stride + self.members)
            % stride
        )
        is_shared = levels[shingle_ids] > 0
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        probes = (
            np.bincount(self.owners[is_shared], minlength=len(self.sizes))
            - min_overlap
            + 1
        )
        probes = np.maximum(probes, 0) * (self.sizes > 0)
        output_mask = is_shared & (probes > 0)[self.owners]
        shingle_ids = shingle_ids[output_mask]
        offsets = lengths_to_offsets(
            np.bincount(self.owners[output_mask], minlength=len(self.sizes))
        )

        # A longer prefix scans more postings, but at most one in every `matches` requires verifying a full set.
        matches = np.minimum(
            np.arange(1, max_matches + 1), np.maximum(min_overlap, 1)[:, None]
        )
        cumulative_postings = np.append(
            0, np.cumsum(levels_to_counts(levels[shingle_ids]) - 1)
        )
        starts = offsets[:-1, None]
        postings = (
            cumulative_postings[
                np.minimum(starts + probes[:, None] + matches - 1, offsets[1:, None])
            ]
            - cumulative_postings[starts]
        )
        costs = postings + postings / matches * self.sizes[:, None]
        full_sets = np.split(self.members, np.cumsum(self.sizes)[:-1])
        sketches = [
            parity_sketch(self.hashes[ids]) if num_probes else b""
            for ids, num_probes in zip(full_sets, probes)
        ]
        return {
            "n_shingles": self.sizes,
            "probes": probes,
            "matches": costs.argmin(axis=1) + 1,
            "shingles": to_list_array(self.hashes[shingle_ids].view(np.int64), offsets),
            "sketch": pa.array(sketches, pa.binary()),
        }


def _count_overlaps(
    lists: pa.ListArray, prefix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the list prefixes for each pair of rows, computed with bitsets."""
    counts = np.zeros(len(left), np.int64)
    is_paired = np.zeros(len(lists), bool)
    is_paired[left] = is_paired[right] = True
    row_indices, positions = element_positions(prefix_lengths * is_paired)
    if not len(row_indices):
        return counts
    values = lists.values.to_numpy()[lists.offsets.to_numpy()[row_indices] + positions]
    order = np.argsort(values)
    bit_indices = np.cumsum(run_start_mask(values[order])) - 1
    bitsets = np.zeros((len(lists), bit_indices[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row_indices[order] * bitsets.shape[1] + bit_indices // 64,
        1 << (bit_indices % 64).view(np.uint64),
    )
    batch_size = BATCH_WORDS // bitsets.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return counts


def find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet the threshold, either within one block or across the two ``side`` values.

    A pair is verified only if it passes the size filter, shares no ``earlier`` group (where it is handled instead), and
    its prefix overlap is at least the smaller of its two ``matches`` values.
    """
    sizes, probes, matches, sides = (
        tile[name].to_numpy() for name in ("n_shingles", "probes", "matches", "side")
    )
    shingles = tile["shingles"].combine_chunks()
    earlier_groups = tile["earlier"].combine_chunks()
    list_lengths = shingles.value_lengths().to_numpy()
    left, right = np.nonzero(
        sides[:, None] < sides if sides.any() else np.tri(len(sides), k=-1, dtype=bool)
    )

    def meets_threshold(overlaps: np.ndarray) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (sizes[left] + sizes[right] - overlaps) * threshold.numerator
        )

    for pair_filter in (
        lambda: meets_threshold(
            np.minimum(list_lengths[left], list_lengths[right]).astype(np.int64)
        ),
        lambda: _count_overlaps(
            earlier_groups, earlier_groups.value_lengths().to_numpy(), left, right
        )
        == 0,
        lambda: _count_overlaps(shingles, probes + matches - 1, left, right)
        >= np.minimum(matches[left], matches[right]),
        lambda: meets_threshold(_count_overlaps(shingles, list_lengths, left, right)),
    ):
        mask = pair_filter()
        left, right = left[mask], right[mask]
    return left, right


def find_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component, given edges as pairs of row indices."""
    order = np.argsort(ids)
    ranks = np.argsort(order)
    roots = np.arange(len(ids))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return ids[order[roots[ranks]]]
