"""Array operations for MinHash deduplication: circulant signatures, LSH banding and set comparison within a tile.

Circulant MinHash (Li and Li, 2022) needs only two permutations. One shuffles the positions that shingles hash to. The
other ranks those positions and is circularly shifted by one for each successive coordinate, so a shingle's ranks for
all coordinates are contiguous in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.arrays import lengths_to_offsets, distinct, splitmix64_mix
from wardlake.llm.batches import slices
from wardlake.llm.words import Words, hash_sequences

# Number of shingles per rank lookup when processing a long text.
SHINGLE_BATCH_SIZE = 512
SKETCH_BITS_PER_SHINGLE = 2


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each ASCII-lowercased text's distinct word shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    for batch in slices(texts):
        words = Words.of(pc.ascii_lower(batch))
        # Zero-pad each text so that a short one still fills a single shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0)
        hashes = splitmix64_mix(
            hash_sequences(padded, np.arange(len(padded) - shingle_size), shingle_size)
        )
        for i, (start, count) in enumerate(
            zip(words.bounds.tolist(), words.counts.tolist())
        ):
            yield distinct(
                hashes[start + i * shingle_size :][
                    : max(count - shingle_size + 1, min(count, 1))
                ]
            )


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of ``bands * rows`` coordinates. The hash space size, ``places``, must be a power of two."""

    bands: int
    rows: int
    places: int = 2**20
    seed: int = 0

    @classmethod
    def reaching(
        cls, threshold: float, miss_rate: float, max_coordinates: int = 320
    ) -> CirculantMinHash:
        """Choose the longest bands that fit while missing at most ``miss_rate`` of the pairs at the threshold."""

        def required_bands(rows: int) -> int:
            return (
                math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= max_coordinates:
            rows += 1
        return cls(required_bands(rows), rows)

    def permutation(self, index: int) -> np.ndarray:
        """Return permutation 0 (shuffle) or 1 (ranks). Sorting hashes keeps them identical across NumPy versions."""
        return np.argsort(
            splitmix64_mix(np.arange(self.places) + ((2 * self.seed + index) << 32))
        ).astype(np.int32)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The shuffle permutation and each position's rank under every shift, last shift first. Built per task."""
        num_shifts = self.bands * self.rows
        ranks = self.permutation(1)
        return self.permutation(0), sliding_window_view(
            np.pad(ranks, (num_shifts - 1, 0), "wrap"), num_shifts
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a signature: coordinate ``k`` is the minimum rank of the shuffled positions under shift ``k``."""
        shuffle, shifted_ranks = self._tables
        positions = shuffle[shingles.view(np.int64) & (self.places - 1)]
        minima = np.full(shifted_ranks.shape[1], self.places, np.int32)
        for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifted_ranks[positions[start : start + SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima[::-1]

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket for each set and band: a 64-bit hash of the band's index and coordinates."""
        indexed = np.array([self.signature(s) for s in shingle_sets]) + (
            np.arange(self.bands * self.rows) << 32
        )
        return (
            splitmix64_mix(indexed)
            .reshape(len(shingle_sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap with a power-of-two number of slots, each holding the parity of its shingle count.

    The Hamming distance between two sketches, XOR-folded to the same length, never exceeds the size of their sets'
    symmetric difference. Sketches therefore prune pairs without false negatives, at a few percent of the sets' size.
    """
    num_slots = max(64, 1 << (SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_slots - 1), minlength=num_slots) & 1
    ).tobytes()


class Tile:
    """Pairwise comparison within one block of documents or between two. Rows are sorted by ascending set size.

    ``roots`` tracks each row's known connected component. Rows in the same component are not compared.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.rows = rows.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        self.above, self.below = threshold.as_integer_ratio()
        self.sizes, self.blocks = (
            self.rows["n_shingles"].to_numpy(),
            self.rows["block"].to_numpy(),
        )
        self.roots = self.rows["root"].to_numpy().copy()

    def plausible(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with their candidates: later rows, not yet connected, that pass the size and sketch filters."""
        sketches = [
            np.frombuffer(sketch, np.uint64)
            for sketch in self.rows["sketch"].to_pylist()
        ]
        widths = np.array([len(sketch) for sketch in sketches])
        window_ends = np.searchsorted(
            self.sizes * self.above, self.sizes * self.below, "right"
        )
        is_single_block = self.blocks.min() == self.blocks.max()
        for width in distinct(widths):
            group = np.flatnonzero(widths == width)
            window_sketches = sketches[group[0] : window_ends[group[-1]]]
            folded = np.array(
                [
                    np.bitwise_xor.reduce(sketch.reshape(-1, width))
                    for sketch in window_sketches
                ]
            )
            for row in group.tolist():
                window = slice(row + 1, window_ends[row])
                block_mask = (self.blocks[window] != self.blocks[row]) | is_single_block
                candidates = (
                    np.flatnonzero(block_mask & (self.roots[window] != self.roots[row]))
                    + row
                    + 1
                )
                if not len(candidates):
                    continue
                hamming = np.bitwise_count(
                    folded[candidates - group[0]] ^ folded[row - group[0]]
                ).sum(axis=1, dtype=np.int64)
                size_sums = self.sizes[candidates] + self.sizes[row]
                candidates = candidates[
                    (size_sums - hamming) * self.below
                    >= (size_sums + hamming) * self.above
                ]
                if len(candidates):
                    yield row, candidates

    def promising(self) -> pa.Table:
        """Return the rows that belong to a candidate pair in this tile, without reading their texts."""
        is_candidate = np.zeros(len(self.rows), bool)
        for row, candidates in self.plausible():
            is_candidate[row] = is_candidate[candidates] = True
        return self.rows.filter(is_candidate)

    def links(self, shingle_size: int) -> pa.Table:
        """Verify candidates by exact Jaccard similarity and map each merged root to its new, smaller ``root``."""
        shingle_sets = list(
            iter_shingle_sets(self.rows["text"].combine_chunks(), shingle_size)
        )
        for row, candidates in self.plausible():
            candidate_shingles = pa.array(
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            )
            is_shared = pc.is_in(
                candidate_shingles, pa.array(shingle_sets[row])
            ).to_numpy(zero_copy_only=False)
            intersections = np.add.reduceat(
                is_shared,
                lengths_to_offsets(self.sizes[candidates])[:-1],
                dtype=np.int64,
            )
            unions = self.sizes[candidates] + self.sizes[row] - intersections
            matched_roots = self.roots[
                np.append(
                    candidates[intersections * self.below >= unions * self.above], row
                )
            ]
            self.roots[np.isin(self.roots, matched_roots)] = matched_roots.min()
        old_roots, first_indices = np.unique(
            self.rows["root"].to_numpy(), return_index=True
        )
        changed = self.roots[first_indices] < old_roots
        return pa.table(
            {"node": old_roots[changed], "root": self.roots[first_indices][changed]}
        )
