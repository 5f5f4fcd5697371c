from __future__ import annotations

import re
import struct
from collections import Counter

import pytest
import xxhash

from tests.llm.brute_force import word_ngrams, split_words
from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
)
from wardlake.llm.fingerprints import fingerprint_similarity, with_fingerprint


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer, seeding each value's hash with the previous hash."""
    hash_value = 42
    for value in values:
        hash_value = xxhash.xxh64_intdigest(value, hash_value)
    return hash_value


def reference_fingerprint(text, k=2, tuple_size=2, slots=64):
    words = [word.encode() for word in split_words(text)]
    kmers = [spark_xxhash64(*ngram) for ngram in word_ngrams(words, min(k, len(words)))]
    kmer_counts = Counter()
    occurrence_hashes = []
    for kmer in (kmer >> 31 << 30 for kmer in kmers):
        occurrence_hashes.append(
            spark_xxhash64(
                struct.pack("<Q", kmer), struct.pack("<I", kmer_counts[kmer])
            )
            >> 31
            << 30
        )
        kmer_counts[kmer] += 1
    slot_hashes = []
    for slot in range(slots):
        origin = slot * ((2**63 - 1) // slots)
        ranked_positions = sorted(
            range(len(kmers)), key=lambda i: (occurrence_hashes[i] + i - origin) % 2**63
        )
        selected_positions = sorted((ranked_positions * tuple_size)[:tuple_size])
        slot_hashes.append(
            f"{spark_xxhash64(*(struct.pack('<Q', kmers[i]) for i in selected_positions)) >> 40:06x}"
        )
    return "".join(slot_hashes)


@pytest.mark.parametrize("options", [{}, {"k": 1, "tuple_size": 3, "slots": 7}])
def test_fingerprints_match_reference_implementation(spark, options):
    texts = [
        None,
        "",
        "one",
        "a b",
        "a a a a b a a " * 40,
        *(prose(size, size) for size in (3, 4, 5, 64, 65, 900)),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_documents(texts) * 2),
        "_kmers",
        "_row",
        "fingerprint",
    )
    fingerprints_df = with_fingerprint(docs_df, **options)
    assert fingerprints_df.columns == docs_df.columns
    assert [row.fingerprint for row in fingerprints_df.collect()] == [
        reference_fingerprint(text, **options) for text in texts
    ] * 2


def test_similarity_decreases_with_edits_and_kmer_reordering(spark):
    words = [f"word{i}" for i in range(3000)]
    edited = ["edit" if i % 100 == 0 else word for i, word in enumerate(words)]
    reordered = [
        word for start in range(2900, -1, -100) for word in words[start : start + 100]
    ]
    texts = [
        "\n ".join(words),
        *map(" ".join, (edited, words[1500:] + words[:1500], reordered)),
        prose(2, 3000),
    ]
    pairs_df = spark.createDataFrame(
        [(" ".join(words), text) for text in texts], "text string, other string"
    )
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, slots=256), "other", "second", slots=256
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("fingerprint", "second")
        ).collect()
    ]
    assert similarities[0] == 1 and similarities == pytest.approx(
        [1, 0.92, 0.5, 0.03, 0], abs=0.09
    )


def test_fingerprints_cover_full_text_without_python_udfs_or_shuffles(spark):
    texts = [
        "again " * 100_000 + suffix for suffix in (prose(1, 30_000), prose(2, 30_000))
    ]
    texts += ["".join(map(chr, range(0x4E00, 0x4F00))) + suffix for suffix in "中文"]
    fingerprints_df = with_fingerprint(
        make_dataframe(spark, make_documents(texts))
    ).select("fingerprint")
    slots = [re.findall(".{6}", row.fingerprint) for row in fingerprints_df.collect()]
    assert (
        slots[0] != slots[1]
        and sum(left == right for left, right in zip(*slots[2:])) > 55
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert with_fingerprint(make_dataframe(spark, [])).collect() == []
