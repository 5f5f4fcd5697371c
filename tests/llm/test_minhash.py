"""Test circulant MinHash signatures against their definition, and duplicate groups against all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wardlake.llm import minhash
from wardlake.llm.circulant import (
    CirculantMinHash,
    Tile,
    parity_sketch,
    iter_shingle_sets,
)
from wardlake.llm.minhash import find_minhash_groups


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def expected_groups(docs, shingle_words, threshold):
    rows = brute_force.find_near_duplicate_groups(docs, shingle_words, threshold)
    assert sum(row.pop("n_links") for row in rows)
    return [row | {"kept": row["doc_id"] == row["component_id"]} for row in rows]


def random_shingles(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


@pytest.mark.parametrize("count", [1, 30, 1500])
def test_signature_uses_initial_and_circularly_shifted_permutations(count):
    hasher = CirculantMinHash(bands=5, rows=4, places=2**14)
    shingles = random_shingles(count)
    initial_permutation = hasher.permutation(0).tolist()
    ranks = hasher.permutation(1).tolist()
    assert (
        sorted(initial_permutation) == sorted(ranks) == list(range(2**14))
        and initial_permutation != ranks
    )
    expected = [
        min(
            ranks[initial_permutation[shingle % 2**14] - shift]
            for shingle in shingles.tolist()
        )
        for shift in range(20)
    ]
    assert hasher.signature(shingles).tolist() == expected


def test_signature_and_band_collision_rates_match_theory_at_threshold():
    hasher = CirculantMinHash.reaching(0.8, 1e-6)
    pairs = [
        (union[:90], union[10:]) for union in random_shingles(200_000).reshape(-1, 100)
    ]
    collision_rate = np.mean(
        [hasher.signature(left) == hasher.signature(right) for left, right in pairs]
    )
    shared_bands = np.equal(*map(hasher.buckets, zip(*pairs)))
    assert (
        1 - 0.8**hasher.rows
    ) ** hasher.bands <= 1e-6 and collision_rate == pytest.approx(0.8, abs=0.005)
    assert (
        shared_bands.mean() == pytest.approx(0.8**hasher.rows, abs=0.01)
        and shared_bands.any(axis=1).all()
    )


@pytest.mark.parametrize("size", [5, 35, 130, 1025])
def test_sketch_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(size):
    shingles = random_shingles(size)
    shingle_sets = [shingles, shingles[: size * 4 // 5], random_shingles(size, seed=1)]
    sketch_columns = {
        "n_shingles": list(map(len, shingle_sets)),
        "sketch": list(map(parity_sketch, shingle_sets)),
    }
    table = pa.table(
        {"doc_id": range(3), "root": range(3), "block": [0] * 3} | sketch_columns
    )
    assert sorted(Tile(table, Fraction(4, 5)).promising()["doc_id"].to_pylist()) == [
        0,
        1,
    ]


def test_short_texts_yield_one_shingle_and_only_ascii_is_lowercased():
    shingle_sets = [
        shingles.tolist()
        for shingles in iter_shingle_sets(
            pa.array(["", "a", "A\t", "a b", "É", "é", "a b c a b c a", " "]), 3
        )
    ]
    assert list(map(len, shingle_sets)) == [0, 1, 1, 1, 1, 1, 3, 0]
    assert (
        shingle_sets[1] == shingle_sets[2] != shingle_sets[3]
        and shingle_sets[4] != shingle_sets[5]
    )


@pytest.mark.parametrize(
    ("words", "threshold", "block_shingles"),
    [(2, 0.8, 2**19), (2, 0.8, 2**11), (5, 0.5, 2**12)],
)
def test_groups_match_brute_force(spark, words, threshold, block_shingles):
    edit_chain = [prose(1, 100)]
    for seed in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, seed))
    cluster = [apply_random_edits(prose(2, 100), seed % 9, seed) for seed in range(150)]
    shared_prefix_texts = [
        f"{prose(3, 60)} {prose(seed, seed % 30)}" for seed in range(100, 160)
    ]
    texts = (
        edit_chain
        + cluster
        + shared_prefix_texts
        + [prose(seed) for seed in range(200, 220)]
    )
    docs = make_documents(random.Random(0).sample(texts, len(texts)), first=-20)
    groups_df = find_minhash_groups(
        make_dataframe(spark, docs), words, threshold, block_shingles=block_shingles
    )
    assert_same_rows(groups_df, expected_groups(docs, words, threshold))


def test_candidate_pairs_are_verified_on_full_shingle_sets(spark):
    words = [f"w{i}" for i in range(100_001)]
    texts = [words, words[:80_001], words[20_001:], words[:11], words[:9], words[3:11]]
    groups_df = find_minhash_groups(
        make_dataframe(spark, make_documents(map(" ".join, texts))), shingle_words=2
    )
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


@pytest.mark.parametrize(
    ("changes", "components"),
    [(8, 1), (14, 601)],
    ids=["near the original", "only a template"],
)
def test_large_cluster_assigns_each_text_to_about_one_tile(
    spark, monkeypatch, changes, components
):
    verify, tile_sizes = minhash._verified, []

    def verify_spy(placements_df, *args):
        tile_sizes.extend(
            row["count"]
            for row in placements_df.groupBy(*minhash.TILE_KEY).count().collect()
        )
        return verify(placements_df, *args)

    monkeypatch.setattr(minhash, "_verified", verify_spy)
    original = " ".join(f"w{i}" for i in range(200))
    docs = make_documents(
        [
            *(apply_random_edits(original, changes, seed) for seed in range(600)),
            original,
        ]
    )
    groups_df = find_minhash_groups(
        make_dataframe(spark, docs),
        shingle_words=2,
        threshold=0.82,
        block_shingles=2**13,
    )
    assert groups_df.where("kept").count() == components
    assert sum(tile_sizes) < 1.5 * len(docs) and max(tile_sizes) < 70


def test_handles_nulls_blanks_duplicates_and_conflicting_columns(spark):
    docs = [
        *make_documents(
            [
                None,
                "",
                " \n",
                prose(1),
                prose(1).upper().replace("É", "é").replace("Ö", "ö"),
            ]
        )
        * 2
    ]
    docs += [{"text": prose(1)}, {"doc_id": 9, "text": f"{prose(1)} more"}]
    input_df = with_conflicting_columns(
        make_dataframe(spark, docs),
        "digest",
        "buckets",
        "root",
        "kept",
        "n_shingles",
        "key",
    )
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept)
        for row in find_minhash_groups(input_df).collect()
    ]
    duplicated_rows = [
        (0, 0, 0, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 76, 3, True),
        (4, 76, 3, False),
    ] * 2
    assert sorted(actual, key=str) == sorted(
        [*duplicated_rows, (None, 76, None, True), (9, 77, 3, False)], key=str
    )


@pytest.mark.parametrize(
    "option",
    [{"threshold": 0}, {"threshold": 1.1}, {"miss_rate": 0}, {"shingle_words": 0}],
)
def test_rejects_invalid_options(spark, option):
    with pytest.raises(ValueError):
        find_minhash_groups(make_dataframe(spark, []), **option)
