"""Test merge-path alignment against a reference merge, and its tokens against whole-text encoding."""

from __future__ import annotations

import random
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows
from wardlake.llm import jobs, merge_path, vocabularies
from wardlake.llm.alignment import (
    OUTPUT_TYPES,
    Alignment,
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)

FRAGMENTS = [
    *"  \t\n\r\0\x1c\x85\xa0\u2003\u2028\u3000\ufeff\ufffd'.!1aé日😀ﬁ\u0301—",
    *(
        "  ",
        " the",
        "'s",
        "2026",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        " привет",
        " ですね",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a ",
    "a  ",
    " a",
    "\n",
    "\u2581",
    "one \u2581two three",
    "x" * 5000,
    " " * 500,
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load()


def reference_overlaps(a_ends, b_ends):
    shared_ends = sorted({*a_ends} & {*b_ends})
    return [
        (
            bisect_left(a_ends, end),
            bisect_left(b_ends, end),
            end - start,
            bisect_left(shared_ends, end),
        )
        for start, end in pairwise(sorted({0, *a_ends, *b_ends}))
    ]


@pytest.mark.parametrize("piece_steps", [1, 2, 3, 16, 1000])
def test_merge_path_matches_reference_for_any_partition_size(piece_steps):
    rng = random.Random(piece_steps)
    for total in (1, 2, 5, 40, 300) * 20:
        ends = [
            sorted({total, *rng.choices(range(1, total + 1), k=rng.randrange(total))})
            for _ in "ab"
        ]
        assert list(
            zip(*merge_path.overlaps(*map(np.array, ends), piece_steps))
        ) == reference_overlaps(*ends)


def test_single_group_can_span_all_partitions():
    overlaps = merge_path.overlaps(
        np.array([*range(1, 99, 2), 100]), np.arange(2, 101, 2), piece_steps=4
    )
    assert len(overlaps.group) == 99 and not overlaps.group.any()


@pytest.mark.parametrize("remembered_bytes", [0, 2**23])
def test_per_word_encoding_matches_whole_text_encoding(monkeypatch, remembered_bytes):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(2)
    tokenizers = TokenizerPair.load()
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)
    ]
    for texts in (
        random_texts[:2000] + EDGE_CASE_TEXTS[1:],
        EDGE_CASE_TEXTS[1:] + random_texts[1000:],
        random_texts[:5],
        [""],
        ["\u2581"],
    ):
        alignment, expected = Alignment(
            tokenizers, pa.array(texts)
        ), brute_force.tokenize_with_both(texts)
        assert alignment.a_ids().to_pylist() == [list(a.values()) for a, _ in expected]
        assert alignment.b_ids().to_pylist() == [list(b.values()) for _, b in expected]
        overlaps = [
            [tuple(pair.values()) for pair in pairs]
            for pairs in alignment.overlaps().to_pylist()
        ]
        assert overlaps == [reference_overlaps(list(a), list(b)) for a, b in expected]


def test_aligns_edge_case_duplicate_and_long_texts(spark, tmp_path):
    docs = (
        make_documents([*EDGE_CASE_TEXTS, *FRAGMENTS, prose(1, 100_000)])
        + make_documents([prose(2)] * 2) * 2
    )
    result_df = jobs.token_alignment(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(result_df, brute_force.token_alignment(docs))


def test_overwrites_output_columns_and_preserves_others(spark, tokenizers):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_documents(["in 20"])), "links", "GROUPS", "count"
    )
    (row,) = collect_rows(align_tokens(docs_df, tokenizers, list(OUTPUT_TYPES)))
    (a_in, a_number), (b_in, *b_number) = row["a_ids"], row["b_ids"]
    assert row["groups"] == f"{a_in}|{b_in};{a_number}|{','.join(map(str, b_number))}"
    assert [tuple(pair.values()) for pair in row["overlaps"]] == [
        (0, 0, 3, 0),
        (1, 1, 1, 1),
        (1, 2, 1, 1),
        (1, 3, 1, 1),
    ]
    assert [tuple(link.values()) for link in row["links"]] == [
        (a_in, b_in, 1),
        (a_number, b_number[-1], 1),
    ]
    assert (row["odd.`name"], row["count"], "GROUPS" in row) == ("mine", "mine", False)


def test_invalid_utf8_produces_no_tokens(spark, tokenizers):
    # The invalid byte sequence is synthetic test data.
    invalid_df = spark.sql("select cast(x'61ff62' as string) text")
    assert align_tokens(invalid_df, tokenizers, ["n_a", "n_b"]).drop(
        "text"
    ).first() == (0, 0)


def test_tied_links_all_count_as_best_and_unknown_links_score_zero(spark):
    def make_links_df(*rows):
        return spark.createDataFrame(
            enumerate(rows), f"doc_id int, links {OUTPUT_TYPES['links']}"
        )

    counts = count_links(
        make_links_df([(1, 7, 2), (2, 7, 3)], [(1, 7, 1), (3, 7, 1)], None)
    )
    scored_df = score_links(
        make_links_df([(1, 7, 2), (2, 7, 1), (3, 7, 5)], [(9, 9, 4)], [], None), counts
    )
    assert sorted(scored_df.drop("links").collect()) == [
        (0, 8, 3, 14),
        (1, 4, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
