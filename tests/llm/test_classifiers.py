"""Tests for the quality and toxicity classifiers. All low-quality texts and toxic words are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from wardlake.llm import jobs
from wardlake.llm.boosting import fit_boosted_trees
from wardlake.llm.learning import sample_labelled_docs, minimize
from wardlake.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from wardlake.llm.toxicity import (
    SEGMENT_CHARS,
    NgramModel,
    sample_distinct_docs,
    compute_ngram_slots,
    score_toxicity,
    train_toxicity_model,
)


def junk(seed):
    words = prose(seed).split()
    return [" ".join(words[:1] * 80), "!! ".join(words).upper(), "### ".join(words)][
        seed % 3
    ]


def rude(seed, words=80):
    return f"{prose(seed, words)} {['Zorkwad', 'blixhead'][seed % 2]} and snarfling"


MODELS = [
    pytest.param(train_quality_model, score_quality, junk, prose, id="quality"),
    pytest.param(train_toxicity_model, score_toxicity, prose, rude, id="toxicity"),
]


def make_labelled_documents(make_negative, make_positive, count=240):
    docs = make_documents(
        (make_positive if seed % 4 == 0 else make_negative)(
            seed // 4 if seed % 4 == 0 else seed
        )
        for seed in range(count)
    )
    return docs, [
        {
            "doc_id": doc_id,
            "quality": int(doc_id % 4 == 0),
            "toxic": int(doc_id % 4 == 0),
        }
        for doc_id in range(count)
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 50.0, 2500.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        3,
        tolerance=1e-12,
    )
    assert solution == pytest.approx(optimum, abs=1e-4)


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] > 0.2) ^ (features[:, 3] > -0.3)
    model = fit_boosted_trees(features[:4000], labels[:4000].astype(int))
    assert np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:]) > 0.97


def test_flattened_tree_scores_match_recursive_traversal():
    features = np.random.default_rng(2).normal(size=(500, 4))
    model = fit_boosted_trees(
        features, (features[:, 0] * features[:, 1] > 0).astype(int)
    )

    def get_leaf_value(tree, row, node=0):
        if node >= (n_internal := len(model.features[tree])):
            return model.leaves[tree][node - n_internal]
        goes_right = row[model.features[tree][node]] > model.thresholds[tree][node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = [
        model.base + sum(get_leaf_value(tree, row) for tree in range(len(model.leaves)))
        for row in features
    ]
    assert model.probabilities(features) == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def plain_slot(gram):
    state = 0
    for character in gram:
        state = (state ^ ord(character)) * 0x9E3779B1 % 2**32
    return state >> 10


def reference_toxicity(text, weights, bias):
    text = f" {text.lower()} ".replace("\n", " ")

    def compute_margin(start, end):
        ngrams = {
            text[i : i + size]
            for size in (4, 6, 8)
            for i in range(start, end)
            if i + size <= len(text)
        }
        return bias + sum(weights.get(slot, 0) for slot in set(map(plain_slot, ngrams)))

    passage_margins = [
        compute_margin(start, start + 2 * SEGMENT_CHARS)
        for start in range(0, max(len(text) - SEGMENT_CHARS, 1), SEGMENT_CHARS)
    ]
    return 1 / (
        1
        + math.exp(
            -max(
                compute_margin(0, len(text)),
                max(passage_margins) - math.log(len(passage_margins)) / 4,
            )
        )
    )


def test_passage_scoring_matches_reference_and_detects_toxicity_in_mostly_clean_text():
    clean = prose(1, 4000)
    weights = dict.fromkeys(
        compute_ngram_slots(pa.array([clean]))[1].tolist()[::20], -0.01
    ) | {plain_slot("zorkwa"): 9.0}
    slots = np.array(sorted(weights))
    model = NgramModel(
        slots, np.ones(len(slots)), np.array([weights[slot] for slot in slots]), -2.0
    )
    texts = [
        clean,
        f"{clean} Zorkwad",
        f"{clean[:2396]}zorkwad{clean}",
        "",
        "İ\nb",
        clean[:2398],
        clean[:2399],
    ]
    scores = model.probabilities(pa.array(texts))
    assert scores == pytest.approx(
        [reference_toxicity(text, weights, -2.0) for text in texts]
    )
    assert sum(weights.values()) < 0 and scores[0] < 0.5 < min(scores[1:3])


def test_statistics_are_computed_independently_per_text():
    statistics = compute_text_statistics(
        pa.array(["x y", "", "A b c.\nA b c.\n\nÉÉÉÉÉ #", "x y"])
    )
    assert all(
        values[1] == 0 and values[0] == values[3] for values in statistics.values()
    )
    expected = {
        "characters": 22,
        "words": 8,
        "upper_case": 2 / 22,
        "outside_ascii": 5 / 22,
        "repeated_words": 3 / 8,
    }
    expected |= {
        "repeated_triples": 1 / 6,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "commonest_word": 1 / 4,
    }
    assert {name: statistics[name][2] for name in expected} == pytest.approx(expected)


def test_sample_respects_size_limit_and_excludes_ambiguous_labels(spark):
    docs_df = make_dataframe(
        spark,
        [
            *make_documents("abcdefgh"),
            {"doc_id": 0, "text": "again"},
            {"text": "no id"},
        ],
    )
    labels = [
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 1),
        (4, 1),
        (4, None),
        (5, 0),
        (6, 0),
        (9, 1),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    assert sorted(sample_labelled_docs(docs_df, labels_df, "toxic", 9).collect()) == [
        (4, "e", 1),
        (5, "f", 0),
        (6, "g", 0),
    ]
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 2).count() == 2


@pytest.mark.parametrize(("train", "score", "zero", "one"), MODELS)
def test_classifies_unseen_texts_and_scores_every_row(spark, train, score, zero, one):
    docs, labels = make_labelled_documents(zero, one)
    model = train(
        with_conflicting_columns(make_dataframe(spark, docs), "label"),
        make_dataframe(spark, labels, "labels"),
    )
    texts = [
        *map(zero, range(900, 920)),
        *map(one, range(900, 920)),
        None,
        "",
        "x" * 3_000_000,
    ]
    unseen_df = with_conflicting_columns(
        make_dataframe(spark, make_documents(texts) * 2), "score"
    )
    scored_df = score(unseen_df, model)
    scores = [row.score for row in scored_df.select("score").collect()]
    assert (
        scored_df.columns == unseen_df.columns
        and scores[:43] == scores[43:]
        and scores[40] == scores[41]
    )
    assert (
        max(scores[:20]) < 0.3
        and min(scores[20:40]) > 0.5
        and 0 <= min(scores) <= max(scores) <= 1
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    docs, labels = make_labelled_documents(prose, rude)
    model = train_toxicity_model(
        make_dataframe(spark, docs), make_dataframe(spark, labels, "labels")
    )
    clean_score, toxic_score = model.probabilities(
        pa.array([prose(1000, 200_000), rude(1000, 200_000)])
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_detects_toxicity_despite_heavily_duplicated_training_text(spark, ending):
    docs, labels = make_labelled_documents(prose, rude)
    text = prose(5000, 4000)
    duplicates = make_documents(
        (text + ending.format(i) for i in range(120)), first=len(docs)
    )
    labels += [{"doc_id": doc["doc_id"], "toxic": 1} for doc in duplicates]
    model = train_toxicity_model(
        make_dataframe(spark, docs + duplicates),
        make_dataframe(spark, labels, "labels"),
    )
    clean_scores, toxic_scores = (
        model.probabilities(pa.array(map(make_text, range(900, 940))))
        for make_text in (prose, rude)
    )
    assert (np.sum(toxic_scores > 0.5), np.sum(clean_scores > 0.5)) == (40, 0)


def test_large_feature_matrix_retains_all_discriminative_ngrams(spark):
    toxic_text = prose(5000, 2500).translate(str.maketrans("aeiou", "qwxyz"))
    docs, labels = make_labelled_documents(
        lambda seed: prose(seed, 600),
        lambda seed: f"{toxic_text} {prose(seed, 600)}",
        count=600,
    )
    model = train_toxicity_model(
        make_dataframe(spark, docs), make_dataframe(spark, labels, "labels")
    )
    toxic_slots = compute_ngram_slots(pa.array([toxic_text]))[1]
    toxic_slots = np.setdiff1d(
        toxic_slots,
        compute_ngram_slots(
            pa.array([doc["text"] for doc in docs if doc["doc_id"] % 4])
        )[1],
    )
    assert (
        len(toxic_slots) * 150 > 3_000_000 and np.isin(toxic_slots, model.slots).all()
    )
    clean_score, toxic_score = model.probabilities(
        pa.array([prose(900, 600), toxic_text])
    )
    assert clean_score < 0.5 < toxic_score


def test_sample_deduplicates_identical_texts_using_majority_label(spark):
    texts = [*"aaaaaaaabccdd"]
    labels = [1, *[0] * 7, 1, 0, 1, 0, 1]
    docs_df = spark.createDataFrame(
        [(f"k{i}", text) for i, text in enumerate(texts)], "doc_id string, text string"
    )
    labels_df = spark.createDataFrame(
        [(f"k{i}", label) for i, label in [*enumerate(labels), (11, 1)]],
        ["doc_id", "bad"],
    )
    assert sorted(sample_distinct_docs(docs_df, labels_df, "bad", 5).collect()) == list(
        zip("abccd", [0, 1, 0, 1, 1])
    )


@pytest.mark.parametrize(("train", "score", "zero", "one"), MODELS)
def test_single_class_model_predicts_smoothed_prior(spark, train, score, zero, one):
    docs, labels = make_labelled_documents(zero, one, count=4)
    model = train(
        make_dataframe(spark, docs), make_dataframe(spark, labels[1:], "labels")
    )
    scores = {row.score for row in score(make_dataframe(spark, docs), model).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.2


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, job):
    docs, labels = make_labelled_documents(junk, rude, count=60)
    held_out_ids = {
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        row | {"quality": 1, "toxic": 1} if row["doc_id"] in held_out_ids else row
        for row in labels
    ]
    corpora = (
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs, labels=rows)
        for rows in (labels, corrupted_labels)
    )
    baseline, actual = (sorted(job(spark, corpus).collect()) for corpus in corpora)
    assert (
        baseline == actual
        and {row.doc_id for row in baseline if row.held_out} == held_out_ids
    )
