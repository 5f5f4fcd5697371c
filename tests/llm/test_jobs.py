"""Test every job on the generated corpus, a corpus with nulls and duplicates, and an empty corpus."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.builders import make_documents, prose, write_corpus
from tests.support import assert_same_rows, read_rows, collect_rows
from wardlake.llm import jobs

JOBS = {
    jobs.nearest_vectors: 0,
    jobs.secret_findings: 9,
    jobs.quality_scores: 9,
    jobs.page_texts: 4,
    jobs.source_mix: 9,
    jobs.token_round_trip: 9,
    jobs.repeated_passages: 9,
    jobs.near_duplicate_groups: 9,
    jobs.toxicity_scores: 9,
    jobs.minhash_duplicates: 9,
    jobs.token_alignment: 9,
    jobs.conversation_prefixes: 3,
}


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_rows(sample_dir, "documents")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_preserves_null_and_duplicate_rows_without_cross_joins(
    spark, tmp_path, executed_plans, job
):
    documents = [
        *make_documents([None, "", prose(1)]) * 2,
        {},
        {"text": prose(1)},
        {"doc_id": -5, "text": " \n"},
    ]
    labels = [
        {},
        {"doc_id": 2},
        *(
            {"doc_id": doc_id, "quality": doc_id % 2, "toxic": 1}
            for doc_id in (0, 1, 1, 2, -5, 77)
        ),
    ]
    tables = {
        "pages": [{}, {"page_id": 1, "html": "<"}] * 2,
        "embeddings": [{}, {"vec_id": 0}, {"embedding": [1.0]}],
    }
    turns = [{}, {"conv_id": 1}] * 2
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, conversations=turns, **tables
    )
    assert len(job(spark, data_dir).collect()) == JOBS[job]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        "".join(executed_plans),
    )


def test_nearest_vectors(spark, sample_dir):
    vectors = brute_force.quantize_embeddings(read_rows(sample_dir, "embeddings"))
    expected = brute_force.top_k_matches(
        [vector for vector in vectors if vector[0] % 50 == 0], vectors, 5
    )
    assert_same_rows(jobs.nearest_vectors(spark, sample_dir), expected)


def test_secret_findings(spark, sample_dir, docs):
    assert_same_rows(
        jobs.secret_findings(spark, sample_dir).drop("spans"),
        brute_force.secret_findings(docs),
    )


def test_token_round_trip(spark, sample_dir, docs):
    assert_same_rows(
        jobs.token_round_trip(spark, sample_dir), brute_force.token_round_trip(docs)
    )


def test_repeated_passages(spark, sample_dir, docs):
    expected = brute_force.remove_repeated_spans(docs, 13)
    for row in expected:
        row["kept_sha256"] = brute_force.digest(row.pop("kept"))
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, docs):
    expected = brute_force.find_near_duplicate_groups(docs, 3, 0.9)
    assert sum(row.pop("n_links") for row in expected)
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir), expected)


def test_minhash_duplicates(spark, sample_dir, docs):
    groups = brute_force.find_near_duplicate_groups(docs, 2, 0.8)
    expected = [row | {"kept": row["doc_id"] == row["component_id"]} for row in groups]
    assert sum(row.pop("n_links") for row in expected)
    assert_same_rows(jobs.minhash_duplicates(spark, sample_dir), expected)


def test_token_alignment(spark, sample_dir, docs):
    assert_same_rows(
        jobs.token_alignment(spark, sample_dir), brute_force.token_alignment(docs)
    )


def test_conversation_prefixes(spark, sample_dir):
    expected = brute_force.prefix_trie(
        brute_force.group_conversations(read_rows(sample_dir, "conversations"))
    )
    assert_same_rows(jobs.conversation_prefixes(spark, sample_dir), expected)


def test_page_texts(spark, sample_dir):
    def extract_article_text(page_html):
        article_html = (
            (page_html or "").partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(fragment).split())
                    for fragment in re.split("<.*?>", article_html)
                ),
            )
        )

    texts = [
        (page, extract_article_text(page.pop("html")))
        for page in read_rows(sample_dir, "pages")
    ]
    expected = [page | {"text": text, "n_chars": len(text)} for page, text in texts]
    assert_same_rows(jobs.page_texts(spark, sample_dir), expected)


def test_source_mix(spark, sample_dir, docs):
    docs_by_id = {doc["doc_id"]: doc for doc in docs}
    targets = brute_force.mix_targets(docs)
    sampled_sizes = Counter()
    for row in collect_rows(jobs.source_mix(spark, sample_dir)):
        doc = docs_by_id.pop(row["doc_id"])
        assert row["size"] == len(brute_force.split_words(doc["text"]))
        assert row["target"] == pytest.approx(targets[doc["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[doc["source"]] += row["taken"]
    assert not docs_by_id and sampled_sizes == pytest.approx(targets, rel=0.05)


@pytest.mark.parametrize(
    ("job", "label", "least_f1"),
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.7)],
)
def test_classifiers_predict_held_out_labels(
    spark, sample_dir, docs, job, label, least_f1
):
    scored_rows = collect_rows(job(spark, sample_dir))
    true_labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    )
    assert len(scored_rows) == len(docs) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= least_f1
    )
