"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. A single shuffle-free pass assigns each document one bucket per band (see ``circulant``). Documents with identical
   shingle sets are deduplicated to the one with the smallest id, which is a candidate only if it shares a bucket.
2. A bucket's *hub* is its most central member. Each document is verified once, in a bounded block with its most
   frequent hub. This takes linear time and connects most of a group, regardless of its size.
3. Buckets that still span multiple components are searched exhaustively, tile by tile, skipping pairs within the hub's
   component. Tiles are prefiltered on small sketches, so they only receive the texts that cannot be ruled out.

Candidate pairs are never shuffled: each task emits only the components it has merged.
"""

from __future__ import annotations

from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlake.llm.batches import to_list_array, text_or_empty, with_computed_columns
from wardlake.llm.circulant import (
    CirculantMinHash,
    Tile,
    parity_sketch,
    iter_shingle_sets,
)
from wardlake.llm.components import connected_components
from wardlake.operators.joins import join_lookup, checkpoint_with_size, filter_by_keys
from wardlake.operators.rows import first_rows
from wardlake.session import materialize_parquet

BLOCK_SHINGLES = 2**19
# Each pair adds overhead, so a document counts as at least this many shingles when sizing blocks.
MIN_DOC_WEIGHT = 2**8
TILE_KEY = ("group", "low", "high")
SIGNATURE_SCHEMA = (
    "digest binary, n_shingles bigint, buckets array<bigint>, sketch binary"
)


def _compute_signatures(
    rows: DataFrame, minhash: CirculantMinHash, shingle_words: int
) -> DataFrame:
    """Replace ``text`` with the ``digest``, size, LSH ``buckets`` and ``sketch`` of its shingle set."""

    def compute_batch(texts: pa.Array) -> list:
        shingle_sets = list(iter_shingle_sets(texts, shingle_words))
        return [
            [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets],
            [len(shingles) for shingles in shingle_sets],
            to_list_array(
                minhash.buckets(shingle_sets).ravel(),
                np.arange(len(shingle_sets) + 1) * minhash.bands,
            ),
            [parity_sketch(shingles) for shingles in shingle_sets],
        ]

    return with_computed_columns(
        rows, col("text"), compute_batch, SIGNATURE_SCHEMA
    ).drop("text")


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the documents that share ``buckets``, with the total size of those buckets as ``centrality``."""
    entries = signatures.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where(col("count") > 1)
    return (
        join_lookup(entries, shared_buckets, "bucket", "inner")
        .groupBy("doc_id")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _with_hubs(candidates: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with the bucket's ``hub``."""
    entries = candidates.select(
        "doc_id", "weight", "centrality", explode("buckets").alias("bucket")
    )
    hubs = entries.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("centrality"), "doc_id")).alias("hub")
    )
    return join_lookup(entries.drop("centrality"), hubs, "bucket", "inner")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _assign_hub_blocks(entries: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document to one block of its most frequent hub, and replicate each hub to all of its blocks."""
    hub_counts = (
        entries.where(col("hub") != col("doc_id"))
        .groupBy("doc_id", "weight", "hub")
        .count()
    )
    members = first_rows(
        hub_counts, ["doc_id"], [desc("count"), "hub"]
    ).withColumnRenamed("hub", "group")
    groups = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    member_blocks = join_lookup(members, groups, "group", "inner").select(
        "group", "doc_id", _block_id(col("blocks"))
    )
    hub_blocks = groups.select(
        "group", "group", explode(sequence(lit(0), col("blocks") - 1))
    )
    assignments = member_blocks.union(hub_blocks).toDF("group", "doc_id", "block")
    return assignments.withColumns(
        {"root": col("doc_id"), "low": col("block"), "high": col("block")}
    )


def _find_unresolved_members(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components. Buckets with connected hubs form one ``group``."""
    labelled = entries.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("root", coalesce("root", "doc_id"))
    buckets = labelled.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_mixed"),
        F.min(when(col("doc_id") == col("hub"), col("root"))).alias("group"),
    )
    unresolved = join_lookup(labelled, buckets.where("is_mixed"), "bucket", "inner")
    return unresolved.select("group", "doc_id", "root", "weight").distinct()


def _assign_cross_component_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign ``block`` and ``partners`` to cover all pairs in a group, except those within the hub's component."""
    in_hub_component = col("root") == col("group")
    hub_blocks = col("inside")
    other_blocks = col("outside")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / block_shingles)

    groups = members.groupBy("group").agg(
        count_blocks(in_hub_component).alias("inside"),
        count_blocks(~in_hub_component).alias("outside"),
    )
    return join_lookup(members, groups, "group", "inner").select(
        "group",
        "doc_id",
        "root",
        when(in_hub_component, other_blocks + _block_id(hub_blocks))
        .otherwise(_block_id(other_blocks))
        .alias("block"),
        when(in_hub_component, other_blocks)
        .otherwise(other_blocks + hub_blocks)
        .alias("partners"),
    )


def _sifted(
    block_assignments: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each member to the tiles where the sketch prefilter finds a possible match."""
    tiled = (
        block_assignments.join(
            candidates.select("doc_id", "n_shingles", "sketch"), "doc_id"
        )
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
    )
    output_schema = tiled.drop("n_shingles", "sketch").schema

    def prefilter_tile(rows: pa.Table) -> pa.Table:
        return Tile(rows, threshold).promising().select(output_schema.names)

    return tiled.groupBy(*TILE_KEY).applyInArrow(prefilter_tile, output_schema)


def _verified(
    placed: DataFrame, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Verify the pairs in each tile and return its components as edges from a ``node`` to a smaller ``root``."""
    tiled = placed.join(
        candidates.select("doc_id", "n_shingles", "sketch", "text"), "doc_id"
    ).groupBy(*TILE_KEY)
    return tiled.applyInArrow(
        lambda rows: Tile(rows, threshold).links(shingle_words),
        "node bigint, root bigint",
    )


def _get_candidates(rows: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with their texts. Texts of other documents are not shuffled."""
    candidates = materialize_parquet(
        _find_shared_buckets(signatures).join(
            signatures.drop("digest", "buckets"), "doc_id"
        )
    )
    keyed_texts = rows.select(struct("doc_id", "text_hash").alias("key"), "text")
    candidate_keys = checkpoint_with_size(
        candidates.select(struct("doc_id", "text_hash").alias("key"))
    )
    texts = (
        filter_by_keys(keyed_texts, candidate_keys, "key")
        .distinct()
        .select("key.*", "text")
    )
    weight = greatest("n_shingles", lit(MIN_DOC_WEIGHT))
    return texts.join(candidates, ["doc_id", "text_hash"]).withColumn("weight", weight)


def find_minhash_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    A document's shingle set contains the distinct sequences of ``shingle_words`` words in its untruncated ``text``,
    with ASCII letters lowercased; a shorter text yields one shingle. Two documents match if they share a band and the
    Jaccard similarity of their full sets, as 64-bit hashes, is at least ``threshold`` (treated as an exact decimal), so
    there are no false positives. The bands are chosen so that a pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs far less often. ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks the document with that id.

    A null or blank text has an empty set and no matches. A row with a null id has no matches and a null component, and
    is kept. Ids should be unique: duplicate rows are all returned, and different sets with the same smallest id count
    as one document. Other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    if not (0 < exact_threshold <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "The threshold must be in (0, 1], the miss rate in (0, 1), and a shingle at least one word"
        )
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    rows = rows.withColumn("text_hash", xxhash64("text"))
    signatures = materialize_parquet(
        _compute_signatures(
            rows, CirculantMinHash.reaching(threshold, miss_rate), shingle_words
        )
    )
    can_match = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    unique_signatures = materialize_parquet(
        first_rows(signatures.where(can_match), ["digest"], ["doc_id", "text_hash"])
    )
    candidates = materialize_parquet(_get_candidates(rows, unique_signatures))

    entries = materialize_parquet(_with_hubs(candidates))
    roots = connected_components(
        _verified(
            _assign_hub_blocks(entries, block_shingles),
            candidates,
            shingle_words,
            exact_threshold,
        )
    )
    unresolved = materialize_parquet(_find_unresolved_members(entries, roots))
    if not unresolved.isEmpty():
        assignments = _sifted(
            _assign_cross_component_tiles(unresolved, block_shingles),
            candidates,
            exact_threshold,
        )
        roots = connected_components(
            roots.union(
                _verified(assignments, candidates, shingle_words, exact_threshold)
            )
        )

    roots_by_digest = unique_signatures.select(
        "digest", col("doc_id").alias("node")
    ).join(roots, "node", "left")
    component_id = when(can_match, coalesce("root", "node")).otherwise(col("doc_id"))
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return join_lookup(signatures, roots_by_digest, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )
