"""A linear-chain conditional random field, trained by forward-backward and decoded by Viterbi."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import lengths_to_offsets, element_positions
from wardlake.llm.learning import minimize


class SequenceBatch:
    """A batch of concatenated sequences. Item ``i`` has ``features[i]`` and an incoming edge of type ``edges[i]``.

    ``steps[t]`` indexes the items at position ``t + 1`` of their sequence, so passes are vectorised across sequences.
    """

    def __init__(self, features: np.ndarray, edges: np.ndarray, lengths: np.ndarray):
        self.features = features
        self.edges = edges
        self.lengths = lengths[lengths > 0]
        positions = element_positions(self.lengths)[1]
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        )[1:]
        self.followers, self.lasts = (
            np.flatnonzero(positions > 0),
            lengths_to_offsets(self.lengths)[1:] - 1,
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with weights ``emissions[feature, label]`` and ``transitions[edge type, previous label, label]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the labels on each sequence's Viterbi path. Ties go to the lower label."""
        best_scores = batch.features @ self.emissions
        backpointers = np.zeros(best_scores.shape, np.int64)
        for idx in batch.steps:
            path_scores = (
                best_scores[idx - 1, :, None] + self.transitions[batch.edges[idx]]
            )
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(batch.steps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def loss(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, LinearChainCRF]:
        """Return the negative log-likelihood of the labels and its gradient (expected minus observed counts)."""
        scores = batch.features @ self.emissions
        trans = self.transitions[batch.edges]
        next_idx = batch.followers
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for idx in batch.steps:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + trans[idx], axis=1
            )
        for idx in reversed(batch.steps):
            backward[idx - 1] = np.logaddexp.reduce(
                trans[idx] + (scores[idx] + backward[idx])[:, None], axis=2
            )
        log_partition = np.logaddexp.reduce(forward[batch.lasts], axis=1)
        backward -= np.repeat(log_partition, batch.lengths)[:, None]

        observed = np.eye(scores.shape[1])[labels]
        observed_trans = observed[next_idx - 1, :, None] * observed[next_idx, None]
        expected_trans = np.exp(
            forward[next_idx - 1, :, None]
            + trans[next_idx]
            + (scores + backward)[next_idx, None]
        )
        edge_one_hot = np.eye(len(self.transitions))[batch.edges[next_idx]]
        nll = (
            log_partition.sum()
            - (scores * observed).sum()
            - (trans[next_idx] * observed_trans).sum()
        )
        return nll, LinearChainCRF(
            batch.features.T @ (np.exp(forward + backward) - observed),
            np.tensordot(edge_one_hot.T, expected_trans - observed_trans, 1),
        )


def fit_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    num_edge_types: int,
    num_states: int = 2,
    l2: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    split = batch.features.shape[1] * num_states

    def unpack_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[:split].reshape(-1, num_states),
            params[split:].reshape(num_edge_types, num_states, num_states),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = unpack_model(params).loss(batch, labels)
        return (
            nll + l2 * (params @ params) / 2,
            np.append(gradient.emissions, gradient.transitions) + l2 * params,
        )

    return unpack_model(
        minimize(objective, split + num_edge_types * num_states**2, tolerance=1e-4)
    )
