"""Top-k search over a block of integer vectors using no-random-access aggregation (Fagin, Lotem and Naor, 2001).

The block is stored as one list per dimension, sorted by magnitude, and all lists are scanned in lockstep. The scanned
components of a vector give a partial score. The remainder is at most the query norm times the norm of the unscanned
components (the residual), which gives lower and upper bounds on the score. A query collects candidates until no unseen
vector can qualify. After that, only its candidates' bounds are updated, until ``k`` candidates remain. Full scores are
computed only for those.

Bounds are single precision, normalized by the query norm, and widened by more than their rounding error.
Final scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of (query, vector) pairs whose bounds are held in memory at once.
TILE_PAIRS = 2**19
# Number of components per chunk when computing inner products for explicit pairs.
PRODUCT_COMPONENTS = 2**18
# A query's initial threshold comes from the best vector in each of RUNS_PER_PLACE * k runs of vectors.
RUNS_PER_PLACE = 4
SCORE_RANGE = (-(2**63), 2**63 - 1)
# Scores up to this magnitude are guaranteed not to have been clipped to SCORE_RANGE.
MAX_SAFE_SCORE = 2.0**62


def _rank_within_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys. The keys must be sorted."""
    index = np.arange(len(keys[0]))
    is_run_start = np.logical_or.reduce([key != np.roll(key, 1) for key in keys])
    return index - np.maximum.accumulate(np.where(is_run_start, index, 0))


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the inner product for each (query index, vector row) pair."""
    chunks = np.array_split(
        pairs, pairs.shape[1] * vectors.shape[1] // PRODUCT_COMPONENTS + 1, axis=1
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", queries[query], vectors[row]) for query, row in chunks]
    )


def _column_squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", matrix, matrix, dtype=np.float64)


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return row indices in id order, dropping duplicates that are always outranked by copies with smaller ids.

    Keeping ``2 * k`` copies is enough: a query returns at most ``k`` rows and skips at most ``k`` retained rows that
    share its id.
    """
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    rows = np.lexsort((ids, group_ids))
    rows = rows[_rank_within_runs(group_ids[rows], ids[rows]) < k]
    rows = rows[_rank_within_runs(group_ids[rows]) < 2 * k]
    return rows[np.argsort(ids[rows], kind="stable")]


class ScanState(NamedTuple):
    """The state after scanning the sorted lists to ``depth``.

    For each row in ``seen``, ``known`` holds the scanned components, the negated row index and the residual norm.
    ``places`` maps a row to its position in ``known``. ``unseen_norm`` is an upper bound on the norm of unseen vectors.
    """

    depth: int
    seen: np.ndarray
    places: np.ndarray
    known: np.ndarray
    unseen_norm: float


class SortedLists:
    """A block of vectors stored as per-dimension lists of ``rows`` and ``values``, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        components = np.ascontiguousarray(vectors.T, np.float32)
        self.width, self.size = components.shape
        self.rows = np.argsort(-np.abs(components), axis=1)
        self.values = np.take_along_axis(components, self.rows, axis=1)
        self._squared_norms = _column_squared_norms(components)
        self._squares_from = _column_squared_norms(self.values)[::-1].cumsum()[::-1]
        self._stretches: dict[int, ScanState] = {}

    def _read_on(self, depth: int) -> ScanState:
        """Advance the scan until residual norms shrink to a quarter of a typical score; looser bounds prune little."""
        remaining = self._squares_from[depth]
        depth = (
            np.count_nonzero(self._squares_from > remaining / (16 * self.width))
            if remaining
            else self.size
        )
        scanned = np.zeros((self.width, self.size), np.float32)
        np.put_along_axis(scanned, self.rows[:, :depth], self.values[:, :depth], axis=1)
        residual_norms = np.sqrt(
            np.maximum(self._squared_norms - _column_squared_norms(scanned), 0)
        )
        residual_norms += np.sqrt(self._squared_norms) * (self.width + 8) * 2.0**-21
        # Adjacent ids often have similar vectors. Permuting spreads them across runs, which raises the threshold.
        seen = np.random.default_rng(0).permutation(
            np.flatnonzero(np.bincount(self.rows[:, :depth].ravel()))
        )
        positions = np.zeros(self.size, np.int64)
        positions[seen] = np.arange(len(seen))
        known = np.concatenate(
            [scanned.T[seen], -seen[:, None], residual_norms[seen, None]],
            axis=1,
            dtype=np.float32,
        )
        return ScanState(
            depth,
            seen,
            positions,
            known,
            np.delete(residual_norms, seen).max(initial=0),
        )

    def stretches(self) -> Iterator[ScanState]:
        """Yield successive scan states until the lists are exhausted. States are cached and reused across queries."""
        depth = 0
        while depth < self.size:
            if depth not in self._stretches:
                self._stretches[depth] = self._read_on(depth)
            yield self._stretches[depth]
            depth = self._stretches[depth].depth


class _QueryBatch:
    """Search state for a batch: queries still ``waiting`` for candidates, and the candidate ``pairs`` of the rest."""

    def __init__(self, search: BlockSearch, query_ids: np.ndarray, queries: np.ndarray):
        self.k = search.k
        self.ids = search.ids
        self.query_ids = query_ids
        norms = np.linalg.norm(queries, axis=1)
        scales = np.maximum(norms, 1)
        # All scores tie for a zero query, so rank its vectors by row index, which follows id order.
        self.weights = (
            np.column_stack([queries, norms == 0, norms]) / scales[:, None]
        ).astype(np.float32)
        self.safe = (MAX_SAFE_SCORE / scales).astype(np.float32)
        self.waiting = np.arange(len(queries))
        self.pairs = np.zeros((2, 0), np.int64)

    def _bounds(
        self, state: ScanState, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (query, row), position = pairs, state.places[pairs[1]]
        upper = _inner_products(self.weights, state.known, np.stack([query, position]))
        lower = upper - 2 * self.weights[query, -1] * state.known[position, -1]
        safe_limit = self.safe[query]
        is_eligible = (lower > -safe_limit) & (self.query_ids[query] != self.ids[row])
        return np.where(is_eligible, np.minimum(lower, safe_limit), -math.inf), upper

    def _bars(self, query: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Return each query's pruning threshold: the ``k``-th highest of the given lower bounds."""
        order = np.lexsort((-lower, query))
        kth = order[_rank_within_runs(query[order]) == self.k - 1]
        thresholds = np.full(len(self.weights), -math.inf, np.float32)
        thresholds[query[kth]] = lower[kth]
        return thresholds

    def admit(self, state: ScanState) -> None:
        """Generate candidates for each waiting query whose top ``k`` can no longer include an unseen vector."""
        upper = self.weights[self.waiting] @ state.known.T
        run_length = math.ceil(len(state.seen) / (RUNS_PER_PLACE * self.k))
        best_per_run = [
            upper[:, i : i + run_length].argmax(axis=1) + i
            for i in range(0, len(state.seen), run_length)
        ]
        seed_pairs = np.stack(
            [
                np.tile(self.waiting, len(best_per_run)),
                state.seen[np.concatenate(best_per_run)],
            ]
        )
        thresholds = self._bars(seed_pairs[0], self._bounds(state, seed_pairs)[0])[
            self.waiting
        ]
        is_ready = (thresholds > state.unseen_norm) | (len(state.seen) == len(self.ids))
        hits = np.flatnonzero(
            upper >= np.where(is_ready, thresholds, math.inf)[:, None]
        )
        query = self.waiting[hits // len(state.seen)]
        row = state.seen[hits % len(state.seen)]
        candidates = np.stack([query, row])[:, self.query_ids[query] != self.ids[row]]
        self.waiting, self.pairs = self.waiting[~is_ready], np.concatenate(
            [self.pairs, candidates], axis=1
        )

    def narrow(self, state: ScanState) -> np.ndarray:
        """Prune candidates that cannot qualify, then remove and return the pairs of queries with at most ``k`` left."""
        lower, upper = self._bounds(state, self.pairs)
        candidates = self.pairs[
            :, upper >= self._bars(self.pairs[0], lower)[self.pairs[0]]
        ]
        is_resolved = np.bincount(candidates[0])[candidates[0]] <= self.k
        self.pairs = candidates[:, ~is_resolved]
        return candidates[:, is_resolved]


class BlockSearch:
    """Top-k search over a non-empty block of vectors, sorted once and reused for queries of the same dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        rows = _prune_duplicate_vectors(ids, vectors, k)
        self.k = k
        self.ids = ids[rows]
        self.vectors = vectors[rows]
        self.lists = SortedLists(self.vectors)

    def _finalists(self, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return each query's top ``k`` candidate pairs, plus any near ties that the bounds cannot separate."""
        batch = _QueryBatch(self, query_ids, queries)
        resolved_pairs = []
        for state in self.lists.stretches():
            if batch.waiting.size:
                batch.admit(state)
            resolved_pairs.append(batch.narrow(state))
            if not (batch.waiting.size or batch.pairs.size):
                break
        return np.concatenate([*resolved_pairs, batch.pairs], axis=1)

    def _scores(self, queries: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        score_bounds = np.abs(queries.astype(np.float64)) @ np.abs(
            self.lists.values[:, 0]
        )
        if score_bounds.max() < MAX_SAFE_SCORE:
            return _inner_products(queries, self.vectors, pairs)
        return np.clip(
            _inner_products(queries.astype(object), self.vectors, pairs), *SCORE_RANGE
        ).astype(np.int64)

    def winners(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector ids and scores of the top ``k`` vectors for each query."""
        batch_size = max(TILE_PAIRS // len(self.ids), 1)
        candidates = []
        for start in range(0, len(queries), batch_size):
            query, row = self._finalists(
                query_ids[start : start + batch_size],
                queries[start : start + batch_size],
            )
            candidates.append(np.stack([query + start, row]))
        query, row = pairs = np.concatenate(candidates, axis=1)
        scores = self._scores(queries, pairs)
        order = np.lexsort((row, ~scores, query))
        top_k = order[_rank_within_runs(query[order]) < self.k]
        return query[top_k], self.ids[row[top_k]], scores[top_k]
