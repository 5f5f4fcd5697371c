"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardlake.llm.learning import prior_log_odds, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaves, and ``min_weight`` the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_weight: float = 0.25
    min_gain: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, in heap order: the children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A value above the node's threshold goes right. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges at midpoints between observed values, padded with infinity."""
    sorted_values = np.sort(column)
    distinct = np.append(np.unique(column), np.inf)
    if len(distinct) <= num_bins:
        lower = np.arange(len(distinct) - 1)
    else:
        lower = np.unique(
            distinct.searchsorted(
                sorted_values[np.arange(1, num_bins) * len(sorted_values) // num_bins]
            )
        )
    return np.pad(
        (distinct[lower] + distinct[lower + 1]) / 2,
        (0, num_bins - len(lower)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. If the gain is too low, all bins go left."""

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        node_offsets = nodes * params.bins
        histograms = [
            np.bincount(node_offsets + column, weights, width * params.bins)
            for column in binned
        ]
        return (
            np.reshape(histograms, (-1, width, params.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.ridge)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    node_grad = left_grad[..., -1:]
    node_hess = left_hess[..., -1:]
    gains = (
        score(left_grad, left_hess)
        + score(node_grad - left_grad, node_hess - left_hess)
        - score(node_grad, node_hess)
    )
    gains[np.minimum(left_hess, node_hess - left_hess) < params.min_weight] = 0
    features, split_bins = np.divmod(
        gains.reshape(width, -1).argmax(axis=1), params.bins
    )
    return features, np.where(
        gains.max(axis=(1, 2)) > params.min_gain, split_bins, params.bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit trees by minimizing logistic loss with Newton steps. With no training samples, every probability is 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)],
        np.int16,
    )
    shape = (params.trees, 2**params.depth - 1)
    ensemble = TreeEnsemble(
        prior_log_odds(labels),
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros((shape[0], shape[1] + 1)),
    )
    margins = np.full(len(labels), ensemble.base)
    rows = np.arange(len(labels))
    for tree in range(params.trees):
        predicted = sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(params.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, width, gradients, hessians, params
            )
            ensemble.features[tree, width - 1 : 2 * width - 1] = features
            ensemble.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 2**params.depth)
            for weights in (gradients, hessians)
        )
        ensemble.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        margins += ensemble.leaves[tree, nodes]
    return ensemble
