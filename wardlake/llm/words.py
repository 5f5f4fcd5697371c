"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import lengths_to_offsets, element_positions, splitmix64_mix
from wardlake.llm.batches import join_with_offsets

# Words are read eight bytes at a time, so the buffer needs that much padding after the last word.
CHUNK_BYTES = 8
CHUNK_MASKS = np.array(
    [256**length - 1 for length in range(CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and at word ``bounds[t]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        content, offsets = join_with_offsets(texts, b" " * CHUNK_BYTES)
        data = np.frombuffer(content, np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        chunks = np.ndarray(
            len(self.data) - CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(
            chunks[self.starts] & CHUNK_MASKS[np.minimum(lengths, CHUNK_BYTES)]
        )
        long_idx = np.flatnonzero(lengths > CHUNK_BYTES)
        n_extra = (lengths[long_idx] - 1) // CHUNK_BYTES
        parent_idx, chunk_idx = element_positions(n_extra)
        word_idx = long_idx[parent_idx]
        offset = (chunk_idx + 1) * CHUNK_BYTES
        tail = (
            chunks[self.starts[word_idx] + offset]
            & CHUNK_MASKS[np.minimum(lengths[word_idx] - offset, CHUNK_BYTES)]
        )
        hashes[long_idx] += np.add.reduceat(
            splitmix64_mix(tail ^ splitmix64_mix(offset)),
            lengths_to_offsets(n_extra)[:-1],
        )
        return splitmix64_mix(hashes + lengths.view(np.uint64))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``keep_mask`` with single spaces."""
        deltas = np.zeros(len(self.data), np.int8)
        deltas[self.starts[keep_mask]] = 1
        deltas[self.ends[keep_mask] + 1] -= 1
        normalized = self.data.copy()
        normalized[self.ends] = ord(" ")
        buf = normalized[np.cumsum(deltas, dtype=np.int8).view(bool)].tobytes()
        bounds = lengths_to_offsets((self.ends - self.starts + 1) * keep_mask)[
            self.bounds
        ].tolist()
        return pa.array(
            [buf[start:end][:-1] for start, end in zip(bounds, bounds[1:])], pa.binary()
        ).view(pa.string())


def hash_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the ``length``-word n-gram at each start. Different seeds give independent hashes."""
    multipliers = splitmix64_mix(np.arange(length) + (seed << 32)) | np.uint64(1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        hashes += word_hashes[offset:][starts] * multiplier
    return hashes
