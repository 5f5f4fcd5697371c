"""Document fingerprints that track edit distance: Order MinHash (Marçais et al., 2019) as column expressions.

A k-mer is a sequence of ``k`` words, tagged with its occurrence number so that repeats count. Each fingerprint slot
selects the few tagged k-mers with the smallest hashes, restores their text order, and hashes that tuple. Two texts
match in a slot only if they share those k-mers *and* their order, so reordering text also lowers their similarity.

Slot ``s`` of ``m`` orders k-mers by ``(hash - s / m of the hash range)`` modulo that range. Each of these is a uniform
random order, and all are derived from a single sort. No shuffle is needed, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# Scripts written without spaces (Thai, Lao and the CJK blocks) are tokenised as one word per character.
WORD_PATTERN = r"[^\s\u0e00-\u0eff\u2e80-\u9fff]++|\S"
SLOT_DIGITS = 6
# Pack a hash and a position into one long, because arrays of primitive longs sort far faster than arrays of structs.
POSITION_BITS = 30
HASH_BITS = 63 - POSITION_BITS
MAX_INT64 = 2**63 - 1


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def _pack_hash_position(hashed: Column, position: Column) -> Column:
    """Pack a hash and a position into one long. The result is non-nullable, which lets Spark sort without boxing."""
    return coalesce(
        shiftleft(shiftrightunsigned(hashed, 64 - HASH_BITS), POSITION_BITS) + position,
        lit(0),
    )


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(2**POSITION_BITS - 1)


def binary_search_strides(size: Column) -> Column:
    """Return the powers of two up to ``size`` in descending order."""
    exponents = sequence(length(F.bin(size)) - 1, lit(0), lit(-1))
    return transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int"))


def count_below(sorted_array: Column, value: Column, strides: Column) -> Column:
    """Count a sorted array's elements less than ``value``, by binary search with its ``binary_search_strides``."""

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), search_step)


def _kmers(text: Column, k: int) -> Column:
    """Hash every sequence of ``k`` consecutive words. A shorter or empty text produces a single k-mer."""

    def hash_windows(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - k, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + offset) for offset in range(k))
            ),
        )

    return _evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), hash_windows)


def _rehash_with_occurrence(by_kmer: Column, strides: Column) -> Column:
    """Rehash each k-mer with its count of earlier occurrences. Expects sorted, packed hash-position entries."""

    def rehash(entry: Column, index: Column) -> Column:
        kmer = entry - _unpack_position(entry)
        occurrence = when(
            get(by_kmer, index - 1) >= kmer, index - count_below(by_kmer, kmer, strides)
        ).otherwise(0)
        return _pack_hash_position(xxhash64(kmer, occurrence), _unpack_position(entry))

    return transform(by_kmer, rehash)


def _compute_slot_hashes(
    kmers: Column, by_hash: Column, strides: Column, tuple_size: int, slots: int
) -> Column:
    """For each slot, select the first ``tuple_size`` k-mers at or after its origin and hash them in text order."""

    def hash_slot(start: Column) -> Column:
        positions = array(
            *(
                _unpack_position(by_hash[(start + i) % F.size(by_hash)])
                for i in range(tuple_size)
            )
        )
        in_text_order = transform(
            sort_array(positions), lambda position: kmers[position]
        )
        return lpad(
            F.hex(shiftrightunsigned(xxhash64(in_text_order), 64 - 4 * SLOT_DIGITS)),
            SLOT_DIGITS,
            "0",
        )

    origins = sequence(
        lit(0), lit((slots - 1) * (MAX_INT64 // slots)), lit(MAX_INT64 // slots)
    )
    start_indices = transform(
        origins, lambda origin: count_below(by_hash, origin, strides)
    )
    return lower(array_join(transform(start_indices, hash_slot), ""))


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
) -> DataFrame:
    """Add a fingerprint of each row's full text, encoded as ``slots`` groups of six hexadecimal digits.

    Texts that are identical or differ only in whitespace have the same fingerprint; null is treated as empty.
    All rows, including duplicates, and other columns are preserved; an existing column called ``name`` is replaced.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be at least 1")
    # Temporary columns ensure each step is computed once. Names are longer than any existing one to avoid collisions.
    temp_cols = [
        "_" * max(map(len, [name, *docs.columns])) + step
        for step in ("kmers", "strides", "by_kmer", "by_hash")
    ]
    kmers, strides, by_kmer, by_hash = map(col, temp_cols)
    expressions = [
        _kmers(coalesce(text, lit("")), k),
        binary_search_strides(F.size(kmers)),
        sort_array(transform(kmers, _pack_hash_position)),
        sort_array(_rehash_with_occurrence(by_kmer, strides)),
    ]
    for temp_col, expression in zip(temp_cols, expressions):
        docs = docs.withColumn(temp_col, expression)
    return docs.withColumn(
        name, _compute_slot_hashes(kmers, by_hash, strides, tuple_size, slots)
    ).drop(*temp_cols)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint slots: 1 for identical texts and about 0 for unrelated ones."""
    slots = (
        regexp_extract_all(fingerprint, lit(f".{{{SLOT_DIGITS}}}"), 0)
        for fingerprint in (left, right)
    )
    slot_matches = zip_with(
        *slots, lambda left_slot, right_slot: left_slot == right_slot
    )
    return _evaluate_once(
        slot_matches,
        lambda mask: try_divide(
            array_size(F.filter(mask, lambda x: x)), array_size(mask)
        ),
    )
