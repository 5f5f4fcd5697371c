"""Tests for the corpus pipeline. All documents, including the password in one of them, are synthetic."""

from __future__ import annotations

import pytest
import tokenizers

import corpus_pipeline
from tests.llm.brute_force import VOCABULARY_PATH, digest
from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows
from wardlake.llm.tables import read_table
from wardlake.session import checkpoint_root, materialize_parquet
from wardlake.storage import Folder

GOOD_TEXTS = [prose(seed) for seed in range(90)]
JUNK_TEXTS = [f"{prose(seed, 2)}### " * 60 for seed in range(30)]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = [
        *GOOD_TEXTS,
        *JUNK_TEXTS,
        GOOD_TEXTS[0],
        f"{GOOD_TEXTS[1]} more",
        f"{prose(99)} password=madeupvalue end.",
    ]
    docs = [
        doc | {"source": f"s{doc['doc_id'] % 3}", "n_chars": len(doc["text"])}
        for doc in make_documents(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < len(GOOD_TEXTS))}
        for doc_id in range(110)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_each_stage_produces_expected_output(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_parquet(stage(spark, docs_df, corpus))
        stage_outputs[name] = sorted(
            collect_rows(docs_df), key=lambda row: row["doc_id"]
        )
    assert [row["doc_id"] for row in stage_outputs["quality"]] == [
        *range(90),
        120,
        121,
        122,
    ]
    assert [row["doc_id"] for row in stage_outputs["near_duplicates"]] == [
        *range(90),
        122,
    ]
    masked_text = f"{prose(99)} [REDACTED] end."
    assert stage_outputs["secrets"] == [
        *stage_outputs["quality"][:90],
        stage_outputs["quality"][-1]
        | {"text": masked_text, "n_chars": len(masked_text)},
    ]

    word_counts = {
        name: sum(len(row["text"].split()) for row in stage_outputs[name])
        for name in ("secrets", "mix")
    }
    assert all(row in stage_outputs["secrets"] for row in stage_outputs["mix"])
    assert word_counts["mix"] == pytest.approx(1.5 * word_counts["secrets"], rel=0.02)
    tokenizer = tokenizers.Tokenizer.from_file(VOCABULARY_PATH)
    assert [row["token_ids"] for row in stage_outputs["tokens"]] == [
        tokenizer.encode(row["text"]).ids for row in stage_outputs["mix"]
    ]
    assert all(
        row["decoded_sha256"] == digest(tokenizer.decode(row["token_ids"]))
        for row in stage_outputs["tokens"]
    )
    checkpoint_dir = Folder(checkpoint_root(spark))
    existing_names = checkpoint_dir.names()
    assert_same_rows(corpus_pipeline.run(spark, corpus), stage_outputs["tokens"])
    # Spark cleans up its own checkpoints.
    assert {
        name.partition("-")[0]
        for name in checkpoint_dir.names()
        if name not in existing_names
    } - {"rdd"} == {"tokens"}


# Minimum and maximum output row counts per stage, for doc_id 0 to 3 and the null doc_id.
EDGE_CASE_ROWS_OUT = {
    "quality": ([0, 0, 2, 0, 1], [1, 1, 2, 1, 2]),
    "near_duplicates": ([1, 1, 1, 1, 2],) * 2,
    "secrets": ([1, 1, 2, 1, 2],) * 2,
    "mix": ([1, 1, 2, 1, 2], [2, 2, 4, 2, 4]),
    "tokens": ([1, 1, 2, 1, 2],) * 2,
}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, corpus, name
):
    rows = [
        *make_documents([None, "", GOOD_TEXTS[0], prose(7, 100_000)]),
        {},
        {"text": GOOD_TEXTS[1]},
        {"doc_id": 2, "text": GOOD_TEXTS[0]},
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows),
        "row",
        "score",
        "secrets",
        "size",
        "copies",
        "digest",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus)
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    output_rows = result_df.select(
        "doc_id", "row", "score", "secrets", "size", "copies", "digest"
    ).collect()
    assert {row[1:] for row in output_rows} == {("mine",) * 6}
    counts = [
        sum(row.doc_id == doc_id for row in output_rows)
        for doc_id in (0, 1, 2, 3, None)
    ]
    assert counts[0] == counts[1] and all(
        min_rows <= count <= max_rows
        for count, min_rows, max_rows in zip(counts, *EDGE_CASE_ROWS_OUT[name])
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
