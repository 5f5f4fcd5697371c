from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import brute_force
from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wardlake.llm import jaccard
from wardlake.llm.components import connected_components
from wardlake.llm.jaccard import drop_near_duplicates, find_similar_groups
from wardlake.llm.prefixes import ShingleSets
from wardlake.llm.shards import ShardingPlan, estimate_row_bytes
from wardlake.llm.substrings import difference_cover, remove_duplicate_spans
from wardlake.llm.words import Words


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaaaaaaaaaab\0é\xa0 \x0b", k=rng.randrange(90)))
        for _ in range(3000)
    ]
    words = [word for text in texts for word in brute_force.split_words(text)]
    hashes = Words.of(pa.array(texts)).hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_difference_cover_generates_every_residue():
    for period in range(1, 120):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(difference_cover(7)) == 3


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_finds_duplicate_spans_at_every_alignment_and_across_shards(spark, window):
    rng = random.Random(window)
    passages = [prose(seed, 3 * window).split() for seed in range(25)]

    def make_text(seed):
        passage = rng.choice(passages)
        start = rng.randrange(window)
        shared_span = passage[start : start + window + rng.randint(-1, 2)]
        boilerplate = passages[0] * (seed % 3 == 0)
        return "\t".join(
            [
                prose(1000 + seed, rng.randrange(9)),
                *shared_span,
                prose(-seed, seed % 5),
                *boilerplate,
            ]
        )

    docs = make_documents(map(make_text, range(400)), -200)
    docs += docs[150:153] * (500 if window == 4 else 1)
    docs += [
        docs[0] | {"doc_id": None},
        *make_documents([None, "", "x " * 200, "x " * window, "X " * 99], 900),
    ]
    deduplicated_df = remove_duplicate_spans(
        with_conflicting_columns(make_dataframe(spark, docs), "_shard"),
        window,
        shard_bytes=20_000,
    )
    assert_same_rows(
        deduplicated_df.drop("removed"), brute_force.remove_repeated_spans(docs, window)
    )


def test_removes_duplicate_span_at_end_of_long_text(spark):
    passage = prose(1, 60)
    docs = make_documents(
        [
            f"{passage} and {passage}",
            f"{prose(2, 500_000)} start {passage} end {passage}",
        ]
    )
    removed = dict(
        remove_duplicate_spans(make_dataframe(spark, docs))
        .select("doc_id", "removed")
        .collect()
    )
    assert removed == {0: [], 1: [(500_001, 500_061), (500_062, 500_122)]}


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (501, 500),
        (501, 500),
        (700, 700),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert sorted(roots_df.collect()) == [
        *((node, -100) for node in range(-99, 100)),
        (501, 500),
    ]


def test_prefix_is_extended_only_while_cheaper_than_verification():
    shingle_sets = ShingleSets(pa.array([" ".join(map(str, range(100)))]), 1)
    uniform_levels = np.full(100, 8, np.uint8)
    skewed_levels = np.where(np.arange(100) < 13, 8, 80).astype(np.uint8)
    prefixes = [
        shingle_sets.prefixes(levels, Fraction(9, 10), 8)
        for levels in (uniform_levels, skewed_levels, 0 * uniform_levels)
    ]
    assert [(prefix["probes"][0], prefix["matches"][0]) for prefix in prefixes] == [
        (11, 8),
        (11, 3),
        (0, 1),
    ]


def make_near_duplicates():
    """Build near-duplicate clusters of varying similarity, one of them large, plus exact duplicates and edge cases."""
    rng, texts = random.Random(3), []
    for seed in range(25):
        cluster = [prose(seed, 90 if seed == 0 else rng.randint(1, 120)).split()]
        for _ in range(120 if seed == 0 else rng.randrange(9)):
            words = list(rng.choice(cluster[:4] if seed == 0 else cluster))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(3)] = rng.choices(
                    "abcdefgh", k=rng.randrange(3)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += [
        None,
        "",
        " ",
        "",
        "A b",
        "a\nB",
        "É",
        "é",
        "x " * 9,
        "x " * 50,
        texts[0].upper(),
        *[texts[-1]] * 60,
    ]
    rng.shuffle(texts)
    return make_documents(texts, -50)


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.35), (2, 1)]
)
def test_every_link_is_counted_once_across_shards_and_blocks(
    spark, shingle_words, threshold
):
    docs = make_near_duplicates()
    input_df = with_conflicting_columns(make_dataframe(spark, docs), "digest", "_shard")
    groups_df = find_similar_groups(
        input_df,
        shingle_words,
        threshold,
        True,
        shard_bytes=30_000,
        block_shingles=2**13,
    )
    assert_same_rows(
        groups_df,
        brute_force.find_near_duplicate_groups(docs, shingle_words, threshold),
    )


@pytest.mark.parametrize("block_shingles", [2**10, 2**13])
def test_components_are_exact_when_already_connected_pairs_are_skipped(
    spark, block_shingles
):
    docs = make_near_duplicates()
    expected = brute_force.find_near_duplicate_groups(docs, 3, 0.9)
    assert max(row.pop("n_links") for row in expected) > 16
    assert_same_rows(
        find_similar_groups(
            make_dataframe(spark, docs), 3, 0.9, block_shingles=block_shingles
        ),
        expected,
    )


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = [f"word{i}" for i in range(100)]
    open_tiles = jaccard._open_tiles
    placements = []
    monkeypatch.setattr(
        jaccard,
        "_open_tiles",
        lambda *args: placements.append(open_tiles(*args)) or placements[-1],
    )
    variants = [
        [*random.Random(seed).sample(words, 95), *(f"own{seed}.{i}" for i in range(5))]
        for seed in range(300)
    ]
    groups_df = find_similar_groups(
        make_dataframe(spark, make_documents(map(" ".join, [*variants, words]))),
        1,
        0.9,
        block_shingles=2**13,
    )
    assert (
        groups_df.where("component_id = 0").count() == 301 and placements[0].isEmpty()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    docs = make_documents(
        [
            make_range_text(0, 180_000),
            make_range_text(0, 200_000),
            make_range_text(20_001, 200_000),
        ]
    )
    docs += [docs[1], {"text": docs[0]["text"]}]
    groups = find_similar_groups(make_dataframe(spark, docs), 1, 0.9).collect()
    expected = [
        (0, 180_000, 0),
        (1, 200_000, 0),
        (1, 200_000, 0),
        (2, 179_999, 2),
        (None, 180_000, None),
    ]
    assert sorted(groups, key=str) == expected


def test_duplicate_rows_that_would_skew_a_shard_are_preaggregated(spark):
    docs_df = make_dataframe(
        spark, make_documents([prose(1), f"{prose(1)} more"]) * 300
    ).select("doc_id", "text")
    row_hash = xxhash64("doc_id", "text")
    sharded_df = ShardingPlan.of(
        docs_df, row_hash, estimate_row_bytes("text"), 10_000
    ).deal(docs_df, row_hash)
    assert [row.times for row in sharded_df.collect()] == [300, 300]
    groups_df = find_similar_groups(docs_df, count_links=True, shard_bytes=10_000)
    assert groups_df.select("component_id", "n_links").collect() == [(0, 599)] * 600


def test_all_shard_passes_reuse_one_text_shuffle(spark):
    deduplicated_df = remove_duplicate_spans(
        make_dataframe(spark, make_documents(map(prose, range(100)))), shard_bytes=1000
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"- Exchange hashpartitioning\(_shard", plan)) == 1


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = make_documents([prose(1), f"{prose(1)} more", prose(2), None, "", prose(1)])
    input_df = with_conflicting_columns(
        make_dataframe(spark, [*docs, *docs[:2], {"text": prose(1)}]), "row", "stays"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        2,
        3,
        4,
        None,
    ]


def test_templated_pages_avoid_shuffling_full_shingle_sets_between_blocks(
    spark, monkeypatch
):
    prefilter = jaccard._sifted
    placement_counts = []
    rng = random.Random(1)
    texts = []

    def prefilter_spy(placements_df, *args):
        filtered_df = prefilter(placements_df, *args)
        placement_counts.append(placements_df.selectExpr("sum(partners)").first()[0])
        placement_counts.append(filtered_df.selectExpr("explode(partners)").count())
        return filtered_df

    monkeypatch.setattr(jaccard, "_sifted", prefilter_spy)
    for _ in range(400):
        edit_positions = rng.sample(range(200), 3)
        texts.append(
            " ".join(
                f"x{rng.randrange(9999)}" if i in edit_positions else f"w{i}"
                for i in range(200)
            )
        )
    docs = make_documents([*texts, *(f"{text} more" for text in texts[:10])])
    expected = brute_force.find_near_duplicate_groups(docs, 3, 0.9)
    assert sum(row.pop("n_links") for row in expected)
    assert_same_rows(
        jaccard.find_similar_groups(
            make_dataframe(spark, docs), 3, 0.9, block_shingles=2**13
        ),
        expected,
    )
    assert placement_counts[1] < placement_counts[0] / 10
