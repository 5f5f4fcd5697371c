"""Text quality classification using boosted trees over language-agnostic statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.arrays import element_positions, run_start_mask
from wardlake.llm.batches import to_list_array, text_or_empty, with_computed_columns
from wardlake.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from wardlake.llm.learning import sample_labelled_docs
from wardlake.llm.words import CHUNK_BYTES, Words, hash_sequences

# Each class's fraction of a text's characters is a feature. Non-ASCII characters are counted by their leading byte.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "outside_ascii": bytes(range(0xC0, 0x100)),
}
SENTENCE_TERMINATORS = list(b".?\"')")
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_repetition_statistics(
    name: str, hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> dict[str, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.bincount(text_indices, minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts, keys[run_starts] >> 40, np.diff(run_starts, append=len(keys))
    )
    return {
        f"repeated_{name}s": _safe_ratio(
            counts - np.bincount(keys[run_starts] >> 40, minlength=num_texts), counts
        ),
        f"commonest_{name}": _safe_ratio(max_counts, counts),
    }


def _compute_character_statistics(words: Words) -> dict[str, np.ndarray]:
    spans = zip(words.offsets, words.offsets[1:] - CHUNK_BYTES)
    byte_counts = np.array(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    ).reshape(-1, 256)
    char_counts = byte_counts.sum(axis=1) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    byte_probs = _safe_ratio(byte_counts, byte_counts.sum(axis=1, keepdims=True))
    class_ratios = {
        name: _safe_ratio(byte_counts[:, list(class_bytes)].sum(axis=1), char_counts)
        for name, class_bytes in CHARACTER_CLASSES.items()
    }
    return {
        "characters": char_counts,
        "entropy": -(byte_probs * np.log2(byte_probs + (byte_probs == 0))).sum(axis=1),
        **class_ratios,
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. All statistics are 0 for an empty text."""
    words, num_texts = Words.of(texts), len(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = words.counts
    text_indices, word_positions = element_positions(word_counts)
    trigram_starts = np.flatnonzero(word_positions >= 2) - 2

    is_line_start = np.append(word_positions == 0, True)
    is_line_start[
        words.starts.searchsorted(np.flatnonzero(words.data == ord("\n")))
    ] = True
    line_offsets = np.flatnonzero(is_line_start)
    line_text_indices = text_indices[line_offsets[:-1]]
    line_counts = np.bincount(line_text_indices, minlength=num_texts)
    has_terminator = np.isin(
        words.data[words.ends[line_offsets[1:] - 1] - 1], SENTENCE_TERMINATORS
    )

    mean_length = _safe_ratio(
        np.bincount(text_indices, lengths, num_texts), word_counts
    )
    return {
        **_compute_character_statistics(words),
        "words": word_counts,
        "word_length": mean_length,
        "word_length_variance": _safe_ratio(
            np.bincount(text_indices, lengths**2, num_texts), word_counts
        )
        - mean_length**2,
        "short_words": _safe_ratio(
            np.bincount(text_indices, lengths <= SHORT_WORD_BYTES, num_texts),
            word_counts,
        ),
        "long_words": _safe_ratio(
            np.bincount(text_indices, lengths >= LONG_WORD_BYTES, num_texts),
            word_counts,
        ),
        "words_per_line": _safe_ratio(word_counts, line_counts),
        "finished_lines": _safe_ratio(
            np.bincount(line_text_indices, has_terminator, num_texts), line_counts
        ),
        **_compute_repetition_statistics("word", hashes, text_indices, num_texts),
        **_compute_repetition_statistics(
            "triple",
            hash_sequences(hashes, trigram_starts, 3),
            text_indices[trigram_starts],
            num_texts,
        ),
        **_compute_repetition_statistics(
            "line",
            np.add.reduceat(hashes, line_offsets[:-1]),
            line_text_indices,
            num_texts,
        ),
    }


def _build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    settings: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a classifier to predict a 0/1 column of ``labels`` from document ``text``, joined on ``doc_id``.

    Executors compute statistics for at most ``max_examples`` documents (see ``sample_labelled_docs``), and the trees
    are fit on that small matrix. With fewer than two classes, the model always predicts the smoothed positive rate.
    """

    def extract_features(texts: pa.Array) -> list:
        matrix = _build_statistics_matrix(texts)
        return [
            to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
        ]

    sample = sample_labelled_docs(docs, labels, label, max_examples)
    examples = with_computed_columns(
        sample, text_or_empty(), extract_features, "statistics array<double>"
    ).drop("text")
    table = examples.toArrow().sort_by("doc_id")
    num_features = len(compute_text_statistics(pa.array([""])))
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: TreeEnsemble, name: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1, based only on the full ``text``. Null text is treated as empty.

    All rows, including duplicates, and other columns are preserved. An existing column called ``name`` is overwritten.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [model.probabilities(_build_statistics_matrix(texts))],
        f"`{name}` double",
    )
