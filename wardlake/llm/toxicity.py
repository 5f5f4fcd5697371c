"""Score text toxicity with a linear model over character n-grams scaled by naive Bayes log-count ratios.

Each binary feature indicates whether a hashed n-gram occurs in the lowercased text. It is scaled by the log ratio of
the n-gram's frequency under label 1 to its frequency under label 0. Logistic regression on the scaled features is
therefore regularized least where naive Bayes is most confident (Wang and Manning, 2012).

Enough clean text would dilute any toxic content, so each text is also scored in overlapping passages that cover it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, xxhash64

from wardlake.llm.arrays import lengths_to_offsets, distinct, element_positions
from wardlake.llm.batches import (
    to_list_array,
    slices,
    text_or_empty,
    to_utf8_bytes,
    with_computed_columns,
)
from wardlake.llm.jaccard import find_similar_groups
from wardlake.llm.learning import (
    sample_labelled_docs,
    minimize,
    prior_log_odds,
    sigmoid,
)
from wardlake.session import materialize, materialize_parquet

NGRAM_SIZES = (4, 6, 8)
SLOT_BITS = 22
NUM_SLOTS = 2**SLOT_BITS
# Counts are aggregated across tasks in ranges of this many slots.
SLOTS_PER_RANGE = 2**16
COUNT_BATCH_BYTES = 2**18
WINDOW_CHARS = 2**20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Minimum number of feature matrix entries that justifies a separate task.
ENTRIES_PER_TASK = 2**21
# Multiples of this value sum exactly, so the model does not depend on how the training rows are partitioned.
QUANTIZATION_STEP = 2.0**-30
# Segment length in characters. A passage is two adjacent segments, or about 400 words.
SEGMENT_CHARS = 1200


def _compute_window_keys(
    code_points: np.ndarray,
    text_ids: np.ndarray,
    segment_ids: np.ndarray,
    slot_mask: np.ndarray | None,
) -> np.ndarray:
    """Return distinct keys that pack each n-gram's starting segment and hash slot, skipping n-grams that span texts."""
    hashes, keys = code_points * HASH_MULTIPLIER, []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            slots = hashes >> np.uint32(32 - SLOT_BITS)
            within_text = text_ids[: len(slots)] == text_ids[size - 1 :]
            starts = np.flatnonzero(
                within_text
                if slot_mask is None
                else within_text & slot_mask.take(slots)
            )
            keys.append(
                segment_ids[starts].astype(np.int64) << SLOT_BITS | slots[starts]
            )
    return distinct(np.concatenate(keys))


def _normalize_texts(texts: pa.Array) -> list[str]:
    return [
        f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
        for text in to_utf8_bytes(texts)
    ]


def _lengths_to_indices(lengths: Sequence[int]) -> np.ndarray:
    return np.repeat(
        np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))), lengths
    )


def _compute_segment_keys(
    normalized: list[str], segment_lengths: Sequence[int], slot_mask: np.ndarray | None
) -> np.ndarray:
    """Apply ``_compute_window_keys`` to normalized texts split into segments of the given lengths.

    Characters are hashed in overlapping windows to limit the memory overhead for very long texts.
    """
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    text_ids = _lengths_to_indices([len(text) for text in normalized])
    segment_ids = _lengths_to_indices(segment_lengths)
    windows = (
        slice(start, start + WINDOW_CHARS + max(NGRAM_SIZES))
        for start in range(0, len(code_points), WINDOW_CHARS)
    )
    keys = [
        _compute_window_keys(
            code_points[window], text_ids[window], segment_ids[window], slot_mask
        )
        for window in windows
    ]
    return keys[0] if len(keys) == 1 else distinct(np.concatenate(keys))


def compute_ngram_slots(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash slot) pairs, optionally filtered by ``slot_mask``."""
    normalized = _normalize_texts(texts)
    keys = _compute_segment_keys(
        normalized, [len(text) for text in normalized], slot_mask
    )
    return keys >> SLOT_BITS, keys & (NUM_SLOTS - 1)


def _slot_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(NUM_SLOTS, bool)
    mask[slots] = True
    return mask


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: the selected slots in ascending order, their log-count ratios and the scaled features' weights.

    The maximum over many passages is biased upward, so it is penalized by ``chance_slope`` times the log passage count.
    """

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    chance_slope: float = 0.25

    def _margins(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the log odds of each row (a text or passage). Duplicate features within a row count once."""
        keys = distinct(rows << SLOT_BITS | features)
        return self.bias + np.bincount(
            keys >> SLOT_BITS,
            (self.ratios * self.weights)[keys & (NUM_SLOTS - 1)],
            num_rows,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the higher of each text's overall score and the score of its most toxic passage."""
        normalized = _normalize_texts(texts)
        lengths = np.array([len(text) for text in normalized])
        segment_counts = -(-lengths // SEGMENT_CHARS)
        text_ids, positions = element_positions(segment_counts)
        keys = _compute_segment_keys(
            normalized,
            np.minimum(lengths[text_ids] - positions * SEGMENT_CHARS, SEGMENT_CHARS),
            _slot_mask(self.slots),
        )
        segment_ids = keys >> SLOT_BITS
        features = self.slots.searchsorted(keys & (NUM_SLOTS - 1))

        passage_counts = np.maximum(segment_counts - 1, 1)
        offsets = lengths_to_offsets(passage_counts)[:-1]
        passage_ids = [
            (
                offsets[text_ids]
                + np.clip(positions - shift, 0, passage_counts[text_ids] - 1)
            )[segment_ids]
            for shift in (0, 1)
        ]
        passage_margins = self._margins(
            np.concatenate(passage_ids), np.tile(features, 2), passage_counts.sum()
        )
        max_margins = np.maximum.reduceat(
            passage_margins, offsets
        ) - self.chance_slope * np.log(passage_counts)
        return sigmoid(
            np.maximum(
                self._margins(text_ids[segment_ids], features, len(texts)), max_margins
            )
        )


def sample_distinct_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of a deduplicated sample drawn with ``sample_labelled_docs``.

    Before sampling, exact duplicates collapse to one document with the majority label, or one per label on a tie. After
    sampling, each near-duplicate group keeps one document per label, because the differing words may be the toxic ones.
    """
    valid_labels_df = labels.where(col(label).isin(0, 1)).select(
        "doc_id", col(label).cast("int").alias("label")
    )
    digests_df = docs.select("doc_id", xxhash64(text_or_empty()).alias("digest"))
    label_counts_df = (
        valid_labels_df.unionByName(digests_df, allowMissingColumns=True)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(
            avg("label").alias("label"),
            F.min("digest").alias("digest"),
            count("digest").alias("rows"),
        )
        .where(col("label").isin(0, 1) & (col("rows") == 1))
        .groupBy("digest", "label")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    max_copies = F.max("copies").over(Window.partitionBy("digest"))
    majority_df = (
        label_counts_df.withColumn("most", max_copies)
        .where(col("copies") == col("most"))
        .select("doc_id", "label")
    )
    raw_sample_df = sample_labelled_docs(
        docs, materialize(majority_df), "label", max_examples
    )
    # Near-duplicate grouping needs integer ids, which the corpus may not have.
    sample_df = materialize_parquet(
        raw_sample_df.withColumn("doc_id", xxhash64("doc_id"))
    )
    groups_df = find_similar_groups(sample_df).join(
        broadcast(sample_df.select("doc_id", "label")), "doc_id"
    )
    deduped_ids_df = (
        groups_df.groupBy("component_id", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return sample_df.join(broadcast(materialize(deduped_ids_df)), "doc_id").select(
        "text", "label"
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies ``counts[label, slot]``, packed by slot range, and per-label totals."""
    counts = np.zeros((2, NUM_SLOTS), np.int32)
    for batch in batches:
        for label in (0, 1):
            for texts in slices(
                batch["text"].filter(batch["label"].to_numpy() == label),
                COUNT_BATCH_BYTES,
            ):
                np.add.at(counts[label], compute_ngram_slots(texts)[1], np.int32(1))
    totals = counts.sum(axis=1, dtype=np.int64)
    for range_start in range(0, NUM_SLOTS, SLOTS_PER_RANGE) if totals.any() else ():
        packed = counts[:, range_start : range_start + SLOTS_PER_RANGE].tobytes()
        yield pa.record_batch(
            {"first": [range_start], "counts": [packed], "totals": [totals]}
        )


def _select_informative_slots(
    sample_df: DataFrame, min_evidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slots whose G statistic reaches ``min_evidence``, their log-count ratios and document frequencies."""

    def score_slots(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(partial.as_buffer(), np.int32).reshape(2, -1)
            for partial in partials["counts"]
        )
        totals = np.sum(partials["totals"].to_pylist(), axis=0)
        slots = np.flatnonzero(counts.any(axis=0))
        observed = counts[:, slots]
        proportions = (totals[:, None] + 1) / (totals.sum() + 2)
        g_statistic = 2 * (
            observed
            * np.log(np.maximum(observed, 1) / (proportions * observed.sum(axis=0)))
        ).sum(axis=0)
        # Smooth in proportion to class size so that an unseen n-gram has a log-count ratio of 0.
        log_clean, log_toxic = np.log(observed / proportions + 2)
        columns = {
            "slot": partials["first"][0].as_py() + slots,
            "docs": observed.sum(axis=0),
            "ratio": log_toxic - log_clean,
        }
        return pa.table(columns).filter(g_statistic >= min_evidence)

    selected = (
        sample_df.select(text_or_empty().alias("text"), "label")
        .mapInArrow(
            _count_documents, "first bigint, counts binary, totals array<bigint>"
        )
        .groupBy("first")
        .applyInArrow(score_slots, "slot bigint, docs bigint, ratio double")
        .toArrow()
        .sort_by("slot")
    )
    return (
        selected["slot"].to_numpy(),
        selected["ratio"].to_numpy(),
        selected["docs"].to_numpy(),
    )


def _log_loss(
    train_df: DataFrame, coefficients: np.ndarray, bias: float
) -> tuple[float, float, np.ndarray]:
    """Return the total log loss over ``features`` and ``label``, and its gradients for the bias and coefficients."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(coefficients) + 2)
        for batch in batches:
            feature_lists = batch["features"]
            y_true = batch["label"].to_numpy()
            rows = feature_lists.value_parent_indices().to_numpy()
            features = feature_lists.flatten().to_numpy()
            margins = bias + np.bincount(rows, coefficients[features], len(y_true))
            unquantized = np.array(
                [np.logaddexp(0, margins) - y_true * margins, sigmoid(margins) - y_true]
            )
            losses, errors = (
                np.rint(unquantized / QUANTIZATION_STEP) * QUANTIZATION_STEP
            )
            sums += np.append(
                [losses.sum(), errors.sum()],
                np.bincount(features, errors[rows], len(coefficients)),
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = train_df.mapInArrow(aggregate_partition, "sums binary").collect()
    total = sum(
        (np.frombuffer(partial.sums) for partial in partials),
        np.zeros(len(coefficients) + 2),
    )
    return total[0], total[1], total[2:]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 25_000,
    min_evidence: float = 10.83,
    ridge: float = 1.0,
) -> NgramModel:
    """Train a model to predict a 0/1 column of ``labels`` from the document ``text``, joined on ``doc_id``.

    Executors count n-grams in up to ``max_examples`` documents from ``sample_distinct_docs``. N-grams whose G statistic
    reaches ``min_evidence`` (p = 0.001 by default) become features. The feature matrix stays on shared storage, and
    executors aggregate the loss and gradient at each optimizer step. With fewer than two classes, the model predicts
    the smoothed positive rate for every text.
    """
    sample_df = sample_distinct_docs(docs, labels, label, max_examples)
    slots, ratios, doc_freqs = _select_informative_slots(sample_df, min_evidence)

    def extract_features(texts: pa.Array) -> list:
        text_ids, ngram_slots = compute_ngram_slots(texts, _slot_mask(slots))
        return [
            to_list_array(
                slots.searchsorted(ngram_slots),
                lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
            )
        ]

    num_partitions = min(
        int(doc_freqs.sum()) // ENTRIES_PER_TASK + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    features_df = with_computed_columns(
        sample_df, text_or_empty(), extract_features, "features array<int>"
    ).drop("text")
    train_df = materialize_parquet(features_df.repartition(num_partitions))
    prior = prior_log_odds(train_df.select("label").toArrow()["label"].to_numpy())

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias_offset = params[:-1], params[-1]
        loss, bias_grad, coef_grads = _log_loss(
            train_df, ratios * weights, prior + bias_offset
        )
        penalty = (ridge * (weights @ weights) + bias_offset**2) / 2
        return loss + penalty, np.append(
            ratios * coef_grads + ridge * weights, bias_grad + bias_offset
        )

    best_params = minimize(objective, len(slots) + 1)
    return NgramModel(slots, ratios, best_params[:-1], prior + best_params[-1])


def score_toxicity(
    docs: DataFrame, model: NgramModel, name: str = "score"
) -> DataFrame:
    """Add a column with the probability that ``text``, or any passage in it, has label 1.

    The score depends only on ``text``. Null is treated as empty, and texts are never truncated. All rows, including
    duplicates, and all other columns are preserved. An existing column called ``name`` is overwritten. Empty input
    produces no rows.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [model.probabilities(texts)],
        f"`{name}` double",
    )
