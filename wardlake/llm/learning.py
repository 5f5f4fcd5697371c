"""Shared model-training utilities: the held-out split, bounded training samples, and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wardlake.session import materialize

NUM_FOLDS = 5
OVERSAMPLING_FACTOR = 4


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of the corpus held out for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    An id is eligible only if it matches exactly one document and its labels are all 0 or all 1; null labels are
    ignored. The sample size is bounded, so its labels are broadcast to avoid shuffling the text.
    """
    valid_labels = labels.where(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    # Only the ids with the lowest hashes can be sampled, so filter out the rest before the shuffle.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    num_labelled = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    sampled_labels = (
        valid_labels.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .where(
            col("doc_id").isNotNull()
            & (sample_key * num_labelled <= OVERSAMPLING_FACTOR * max_examples)
        )
        .groupBy("doc_id")
        .agg(
            F.min("label").alias("label"),
            F.max("label").alias("top"),
            count_if(isnull("label")).alias("rows"),
        )
        .where((col("label") == col("top")) & (col("rows") == 1))
        .select("doc_id", "label")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dim: int,
    max_iter: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the minimiser of a convex function with L-BFGS from zero. ``objective`` returns its value and gradient."""
    x, history = np.zeros(dim), deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(1.0, np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        x, (value, gradient) = x + direction, trial
        if (
            improvement <= tolerance * max(1.0, abs(value))
            or direction @ grad_diff <= 0
        ):
            break
        history.append((direction, grad_diff))
    return x
