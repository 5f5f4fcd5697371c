"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences produce every residue modulo a period. For any two
copies of a passage, some offset of fewer than ``period`` words therefore lands on a covered position in both. As a
result, only short *anchors* at covered positions (three in seven by default) need to be hashed and compared across the
corpus, and every duplicate window contains an anchor shared with another document. Only shared anchors are extended in
both directions to their enclosing windows, and a second lookup finds the earliest document containing each window.
"""

from __future__ import annotations

import math
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from wardlake.llm.arrays import lengths_to_offsets, element_positions, run_start_mask
from wardlake.llm.batches import to_list_array, text_or_empty
from wardlake.llm.shards import (
    REQUEST_SCHEMA,
    ShardingPlan,
    align_responses,
    compute_count_levels,
    map_shards,
    flag_smaller_in_other_shard,
    estimate_row_bytes,
)
from wardlake.llm.words import Words, hash_sequences

RESULT_SCHEMA = """
    doc_id bigint, times bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>,
    kept string"""


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small difference cover modulo ``period``. For short periods, it has the minimum possible size."""
    if period > 21:
        step = math.isqrt(period - 1) + 1
        return tuple(
            sorted(
                {
                    *range(step),
                    *(multiple * step % period for multiple in range(step + 1)),
                }
            )
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class _SequenceGroups:
    """Fixed-length word sequences at the given offsets, grouped by hash. ``groups[i]`` is the group of ``starts[i]``."""

    def __init__(self, shard: _Shard, starts: np.ndarray, length: int):
        hashes = hash_sequences(shard.word_hashes, starts, length)
        order = np.argsort(hashes)
        is_first = run_start_mask(hashes[order])
        self.starts = starts[order]
        self.groups = np.cumsum(is_first) - 1
        self.firsts = np.flatnonzero(is_first)
        self.hashes = hashes[order[self.firsts]]
        self.doc_ids = shard.doc_ids[shard.owners[self.starts]]
        self.least_ids = np.minimum.reduceat(self.doc_ids, self.firsts)


class _Shard:
    """A shard's tokenized documents and their anchors. Words are indexed consecutively across documents."""

    def __init__(
        self, rows: pa.Table, window: int, cover: tuple[int, ...], period: int
    ):
        self.window, self.period = window, period
        self.words = Words.of(rows["text"].combine_chunks())
        self.word_hashes = self.words.hashes()
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()
        self.owners, positions = element_positions(self.words.counts)
        # A document with a null id cannot be ordered against others, so treat its length as 0 to yield no sequences.
        self.room = (self.words.counts * rows["doc_id"].is_valid().to_numpy())[
            self.owners
        ] - positions
        anchor_length = window - period + 1
        is_covered = np.isin(np.arange(period), cover)[positions % period]
        self.anchors = _SequenceGroups(
            self,
            np.flatnonzero(is_covered & (self.room >= anchor_length)),
            anchor_length,
        )

    def extended(self, anchor_levels: pa.Table) -> _SequenceGroups:
        """Return the candidate windows around anchors that occur in more than one document."""
        shared_starts = self.anchors.starts[
            align_responses(anchor_levels)[self.anchors.groups] > 0
        ]
        is_candidate = np.zeros(len(self.owners), bool)
        for shift in range(self.period):
            is_candidate[shared_starts[shared_starts >= shift] - shift] = True
        return _SequenceGroups(
            self, np.flatnonzero(is_candidate & (self.room >= self.window)), self.window
        )

    def without(self, window_starts: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return each document's word counts, removed spans and remaining text after dropping the given windows."""
        size = len(self.owners)
        offsets = self.words.bounds
        deltas = np.bincount(window_starts, minlength=size + 1) - np.bincount(
            window_starts + self.window, minlength=size + 1
        )
        is_removed = np.cumsum(deltas[:-1]) > 0
        boundaries = np.append(
            np.flatnonzero(run_start_mask(is_removed) | run_start_mask(self.owners)),
            size,
        )
        starts = boundaries[:-1][is_removed[boundaries[:-1]]]
        ends = boundaries[1:][is_removed[boundaries[:-1]]]
        doc_starts = offsets[self.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return {
            "n_words": self.words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_removed)[offsets]),
            "removed": to_list_array(spans, starts.searchsorted(offsets)),
            "kept": self.words.joined(~is_removed),
        }


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (zero-based,
    end exclusive), and the ``kept`` words joined by single spaces. Words are compared without normalization, and windows
    are matched against the original input. A null text has no words. Duplicates within a document, or between rows with
    the same id, are kept. Rows with a null id are excluded from matching. Other columns are ignored.

    Windows are compared by a 64-bit hash within a bucket selected by an independent hash, so the false positive
    probability per window is about 1e-13 regardless of corpus size.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    period = (window + 1) // 2
    cover = difference_cover(period)
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    shard_key = xxhash64("doc_id", "text")
    plan = ShardingPlan.of(rows, shard_key, estimate_row_bytes("text"), shard_bytes)
    sharded_df = plan.deal(rows, shard_key)

    def build_anchor_requests(shard_id: int, rows: pa.Table) -> pa.Table:
        anchors = _Shard(rows, window, cover, period).anchors
        capped_doc_counts = 1 + (
            np.maximum.reduceat(anchors.doc_ids, anchors.firsts) > anchors.least_ids
        )
        return plan.questions(
            shard_id,
            anchors.hashes,
            anchors.hashes.astype("<u4"),
            capped_doc_counts.astype("<u4"),
        )

    def build_window_requests(
        shard_id: int, rows: pa.Table, anchor_levels: pa.Table
    ) -> pa.Table:
        shard = _Shard(rows, window, cover, period)
        windows = shard.extended(anchor_levels)
        keys = hash_sequences(
            shard.word_hashes, windows.starts[windows.firsts], window, seed=1
        )
        return plan.questions(shard_id, windows.hashes, keys, windows.least_ids)

    def deduplicate_shard(
        shard_id: int, rows: pa.Table, anchor_levels: pa.Table, seen_earlier: pa.Table
    ) -> pa.Table:
        shard = _Shard(rows, window, cover, period)
        windows = shard.extended(anchor_levels)
        in_other_shard = align_responses(seen_earlier)[windows.groups] > 0
        in_this_shard = windows.least_ids[windows.groups] < windows.doc_ids
        results = shard.without(windows.starts[in_other_shard | in_this_shard])
        return pa.table({"doc_id": rows["doc_id"], "times": rows["times"]} | results)

    anchor_levels = compute_count_levels(
        map_shards(sharded_df, build_anchor_requests, REQUEST_SCHEMA)
    )
    seen_earlier = flag_smaller_in_other_shard(
        map_shards(sharded_df, build_window_requests, REQUEST_SCHEMA, anchor_levels)
    )
    result_df = map_shards(
        sharded_df, deduplicate_shard, RESULT_SCHEMA, anchor_levels, seen_earlier
    )
    return result_df.withColumn("times", explode(sequence(lit(1), "times"))).drop(
        "times"
    )
