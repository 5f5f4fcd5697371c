"""Test the prefix trie against a brute-force enumeration of prefixes. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.llm import brute_force
from tests.llm.builders import make_dataframe, with_conflicting_columns
from tests.support import assert_same_rows
from wardlake.llm.trie import NODE_KEY, build_prefix_trie, with_ends_digest


def make_turn_rows(conversations: dict[int, list]) -> list[dict]:
    rows = [
        {"conv_id": conv_id, "turn": 3 * index - 5, "role": role, "text": text}
        for conv_id, turns in conversations.items()
        for index, (role, text) in enumerate(turns)
    ]
    return random.Random(0).sample(rows, len(rows))


def build_trie_nodes(spark, conversations, **options):
    ids_df = make_dataframe(
        spark, [{"conv_id": conv_id} for conv_id in conversations], "conversations"
    )
    trie = build_prefix_trie(
        make_dataframe(spark, make_turn_rows(conversations), "conversations"),
        ids_df,
        **options,
    )
    return with_ends_digest(trie).drop(*NODE_KEY)


def test_small_trie_matches_hand_computed_nodes(spark):
    hello = ("user", "héllo")
    assistant_hi = ("assistant", "hi")
    user_hi = ("user", "hi")
    nodes_df = build_trie_nodes(
        spark,
        {
            10: [hello, assistant_hi],
            9: [hello, assistant_hi],
            3: [hello],
            4: [hello, user_hi],
            7: [],
        },
    )
    assert sorted(nodes_df.collect(), key=lambda node: node[:2]) == [
        (3, 0, None, 5, 1, 2, 20, brute_force.digest("7")),
        (3, 1, 3, 4, 2, 2, 20, brute_force.digest("3")),
        (4, 2, 3, 1, 0, 1, 0, brute_force.digest("4")),
        (9, 2, 3, 2, 0, 1, 2, brute_force.digest("9,10")),
    ]


@pytest.mark.parametrize(
    ("segment_turns", "shard_turns"),
    [(1024, 2**15), (1024, 40), (3, 2**15), (4, 60), (1, 8)],
)
def test_trie_is_independent_of_shard_and_segment_size(
    spark, segment_turns, shard_turns
):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "éé"), ("usera", ""), ("", "")]
    conversations = {
        conv_id: rng.choices(turns, [12, 1, 1, 1], k=rng.randrange(14))
        for conv_id in rng.sample(range(-500, 500), 200)
    }
    nodes_df = build_trie_nodes(
        spark, conversations, segment_turns=segment_turns, shard_turns=shard_turns
    )
    assert_same_rows(nodes_df, brute_force.prefix_trie(conversations))


def test_ids_of_duplicate_conversations_are_split_into_bounded_chunks(spark):
    turns_df = spark.range(30_000).selectExpr(
        "id conv_id", "0 turn", "'user' role", "'same' text"
    )
    trie = build_prefix_trie(turns_df, shard_turns=2**13)
    assert trie.ends.agg(F.max(size("conv_ids"))).first()[0] <= 1024
    (leaf,) = with_ends_digest(trie).where("depth = 1").collect()
    assert (leaf.n_convs, leaf.saved_tokens) == (30_000, 4 * 29_999)
    assert leaf.ends_sha256 == brute_force.digest(",".join(map(str, range(30_000))))


def test_long_conversations_share_prefix_across_segments(spark):
    text_expr = "if(id = 20001, 'other', 'abc') text"
    turns_df = spark.range(30_000).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", text_expr
    )
    nodes_df = build_prefix_trie(turns_df).nodes.drop(*NODE_KEY)
    assert nodes_df.count() == 1 + 10_000 + 2 * 5000
    assert sorted(nodes_df.where("depth in (1, 10000, 10001)").collect()) == [
        (0, 1, 0, 2, 1, 2, 30_000),
        (0, 10_000, 0, 2, 2, 2, 3),
        (0, 10_001, 0, 1, 1, 1, 0),
        (1, 10_001, 0, 1, 1, 1, 0),
    ]


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, -7, "", ""),
        (2, 5, "user", long_text),
        (3, 0, None, ""),
        (3, 1, "user", f"{long_text}!"),
        (4, 1, "user", "again"),
        (4, 1, "user", "again"),
        (None, 0, "user", "lost"),
    ]
    rows = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    turns_df = with_conflicting_columns(
        make_dataframe(spark, rows, "conversations"),
        "digest",
        "depth",
        "n_bytes",
        "position",
        *NODE_KEY,
    )
    nodes_df = with_ends_digest(build_prefix_trie(turns_df, turns_df)).drop(*NODE_KEY)
    assert_same_rows(
        nodes_df, brute_force.prefix_trie(brute_force.group_conversations(rows))
    )


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    permutations = [random.Random(seed).sample("abcd", 4) for seed in range(10)]
    rows = [
        {"conv_id": conv_id, "turn": 0, "text": text}
        for conv_id, texts in enumerate(permutations)
        for text in texts
    ]
    assert [
        node.n_convs
        for node in build_prefix_trie(
            make_dataframe(spark, rows, "conversations")
        ).nodes.collect()
    ] == [10] * 5
