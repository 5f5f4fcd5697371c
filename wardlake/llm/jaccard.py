"""Near-duplicate document grouping via an exact Jaccard join on word shingles with adaptive multi-match prefixes.

1. Exact duplicates are collapsed to the copy with the smallest id.
2. Shingles are counted across the corpus, and each document's rarest shingles form its prefix (see ``prefixes``). Most
   documents share no prefix shingle with any other and are filtered out here.
3. A shingle's *leader* is the smallest document id with that shingle in its prefix. A document joins the group of each
   of its distinct leaders, so every candidate pair shares a group, and a set is shuffled per group, not per shingle.
4. Groups are split into bounded blocks. A task compares a block with itself or with another block, and emits only the
   smallest connected id for each document, so pairs are never shuffled. Across the blocks of a large group, sketches of
   a few bits per shingle are compared first, and full sets are shuffled only where the sketches allow a match.
5. The resulting links are merged into connected components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.batches import text_or_empty
from wardlake.llm.circulant import Tile
from wardlake.llm.components import connected_components
from wardlake.llm.prefixes import ShingleSets, find_similar_pairs, find_component_ids
from wardlake.llm.shards import (
    REQUEST_SCHEMA,
    ShardingPlan,
    align_responses,
    compute_count_levels,
    map_shards,
    estimate_row_bytes,
)
from wardlake.operators.joins import join_lookup, checkpoint_with_size
from wardlake.operators.rows import first_rows
from wardlake.session import materialize_parquet

BLOCK_SHINGLES = 2**18
# Pairs also cost time and memory, so each document counts as at least this many shingles when sizing a block.
MIN_DOC_WEIGHT = 2**9
MAX_MATCHES = 8
SKETCH_BLOCKS = 8
SHINGLE_SETS_SCHEMA = """
    digest binary, doc_id bigint, copies bigint, n_shingles bigint, probes bigint, matches bigint,
    shingles array<bigint>, sketch binary"""


def _text_digest() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def _attach_selected_texts(rows: pa.Table, selected: pa.Table) -> pa.Table:
    """Look up each selected row's text in the shard by digest and append it, ASCII-lowercased."""
    indices = pc.index_in(selected["digest"], rows["digest"].combine_chunks())
    return selected.append_column("text", pc.ascii_lower(rows["text"].take(indices)))


def _build_prefix_sets(
    rows: DataFrame,
    keys: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    shard_bytes: int | None,
) -> DataFrame:
    """Return one row per distinct text, with its smallest id, copy count and prefix."""
    shard_key = xxhash64("doc_id", "digest")
    sharding = ShardingPlan.of(keys, shard_key, col("weight"), shard_bytes)
    distinct_texts = keys.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("doc_id").alias("copies")
    )
    sharded = sharding.deal(rows, shard_key)
    selected = distinct_texts.select("*", sharding.shard_of(shard_key))

    def request_counts(shard_id: int, rows: pa.Table, selected: pa.Table) -> pa.Table:
        sets = ShingleSets(
            _attach_selected_texts(rows, selected)["text"].combine_chunks(),
            shingle_words,
        )
        doc_freqs = np.bincount(sets.members, minlength=len(sets.hashes))
        return sharding.questions(
            shard_id, sets.hashes, sets.hashes.astype("<u4"), doc_freqs.astype("<u4")
        )

    def build_prefixes(
        shard_id: int, rows: pa.Table, selected: pa.Table, levels: pa.Table
    ) -> pa.Table:
        sets = ShingleSets(
            _attach_selected_texts(rows, selected)["text"].combine_chunks(),
            shingle_words,
        )
        doc_columns = {name: selected[name] for name in ("digest", "doc_id", "copies")}
        return pa.table(
            doc_columns | sets.prefixes(align_responses(levels), threshold, MAX_MATCHES)
        )

    return map_shards(
        sharded,
        build_prefixes,
        SHINGLE_SETS_SCHEMA,
        selected,
        compute_count_levels(
            map_shards(sharded, request_counts, REQUEST_SCHEMA, selected)
        ),
    )


def _build_group_members(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per (document, leader) pair, with the document's smaller leader ids in ``earlier``.

    A shingle has one leader per power-of-two size class, and a document probes only the classes of potential matches
    no larger than itself. This keeps a long document from joining a group for every short document it contains.
    """
    size = col("n_shingles")
    min_match_size = call_function(
        "div", size * threshold.numerator, lit(threshold.denominator)
    )
    size_class = explode(sequence(length(F.bin(min_match_size)), length(F.bin(size))))
    probes = candidates.select(
        "doc_id",
        "n_shingles",
        F.size("shingles").alias("listed"),
        posexplode(F.slice("shingles", 1, col("probes").cast("int"))).alias(
            "place", "shingle"
        ),
    )
    probes = probes.withColumn("size_class", size_class).withColumn(
        "shingle", xxhash64("shingle", "size_class")
    )
    leaders = (
        probes.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("leader"),
            F.max("doc_id").alias("last"),
            F.min("n_shingles").alias("smallest"),
        )
        .where(col("leader") < col("last"))
    )
    # Positional filter: shingles from the first shared one onward must meet the threshold against the smallest set.
    max_overlap = (col("listed") - col("place")).cast("bigint")
    min_union = col("n_shingles") + col("smallest") - max_overlap
    return (
        join_lookup(probes, leaders, "shingle", "inner")
        .where(max_overlap * threshold.denominator >= min_union * threshold.numerator)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("leader")).alias("leaders"),
            greatest(F.max("listed"), lit(MIN_DOC_WEIGHT)).alias("weight"),
            F.min(col("n_shingles") - col("listed")).alias("unshared"),
        )
        .select("*", posexplode("leaders").alias("place", "leader"))
        .select(
            "doc_id",
            "leader",
            "weight",
            "unshared",
            F.slice("leaders", 1, col("place")).alias("earlier"),
        )
    )


def _with_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add each group's block count (``blocks``) and its ``hub``, the member with the fewest unshared shingles."""
    groups = members.groupBy("leader").agg(
        count("*").alias("size"),
        ceil(F.sum("weight") / block_shingles).alias("blocks"),
        F.min(struct("unshared", "doc_id"))["doc_id"].alias("hub"),
    )
    return join_lookup(
        members, groups.where(col("size") > 1).drop("size"), "leader", "inner"
    )


def _block_id(num_blocks: Column, deal: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "leader", lit(deal)), num_blocks)


def _compare_blocks(
    placed: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each member's ``block`` with its ``partners`` blocks and return its root and link count per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = find_similar_pairs(tile, threshold)
        n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = find_component_ids(ids, left, right)
        linked = n_links > 0
        return pa.table(
            {
                "node": ids[linked],
                "root": roots[linked],
                "links": n_links[linked].astype(np.int64),
            }
        )

    tiled = (
        placed.select("doc_id", "leader", "earlier", "block", "partners")
        .join(candidates.drop("sketch"), "doc_id")
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .withColumn("side", (col("block") > col("partner")).cast("int"))
        .drop("block", "partner", "partners")
    )
    return tiled.groupBy("leader", "low", "high").applyInArrow(
        compare_tile, "node bigint, root bigint, links bigint"
    )


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that every pair in a group is compared exactly once."""
    num_blocks = col("blocks")
    return members.withColumns(
        {"block": _block_id(num_blocks), "partners": sequence(lit(0), num_blocks - 1)}
    )


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign members to within-block tiles only. Multi-block groups are hash-partitioned twice so that blocks overlap.

    Near duplicates may be closer to their original than to each other, so the group's ``hub`` is replicated to every
    block of the first partitioning.
    """
    num_blocks = col("blocks")
    hashed_blocks = array(
        _block_id(num_blocks), num_blocks + _block_id(num_blocks, deal=1)
    )
    block_ids = when(
        (num_blocks > 1) & (col("doc_id") != col("hub")), hashed_blocks
    ).otherwise(sequence(lit(0), num_blocks - 1))
    # Multi-block groups cannot defer pairs to earlier groups here, because those also compare only some of their pairs.
    earlier_leaders = when(num_blocks > 1, array()).otherwise(col("earlier"))
    return members.withColumn("block", explode(block_ids)).withColumns(
        {"partners": array("block"), "earlier": earlier_leaders}
    )


def _open_tiles(members: DataFrame, known: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to tiles covering every pair except those within each group's largest known component.

    Here ``partners`` is a count: each member must be compared with blocks 0 to ``partners - 1``.
    """
    labelled = members.join(
        known.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).withColumn("root", coalesce("root", "doc_id"))
    component_weights = labelled.groupBy("leader", "root").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "root"))["root"].alias("core"),
        ceil(F.max("weight") / block_shingles).alias("inside"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("outside"),
    )
    core_blocks = col("inside")
    other_blocks = col("outside")
    in_core = col("root") == col("core")
    return join_lookup(
        labelled, largest_components.where(other_blocks > 0), "leader", "inner"
    ).withColumns(
        {
            "block": when(in_core, other_blocks + _block_id(core_blocks)).otherwise(
                _block_id(other_blocks)
            ),
            "partners": when(in_core, other_blocks).otherwise(
                other_blocks + core_blocks
            ),
        }
    )


def _sifted(placed: DataFrame, candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune each member's ``partners`` to the blocks where the sketches indicate a possible new link.

    Sketches are small, so a task handles several blocks per side, which reduces replication by the same factor.
    """

    def prune_partners(rows: pa.Table) -> pa.Table:
        tile = Tile(rows, threshold)
        row_blocks = tile.rows["own_block"].to_numpy()
        blocks, block_idx = np.unique(row_blocks, return_inverse=True)
        may_match = np.zeros((len(row_blocks), len(blocks)), bool)
        for row, candidate_rows in tile.plausible():
            may_match[row, block_idx[candidate_rows]] = may_match[
                candidate_rows, block_idx[row]
            ] = True
        members, partners = np.nonzero(may_match)
        return (
            tile.rows.select(["leader", "doc_id"])
            .take(members)
            .append_column("partner", pa.array(blocks[partners]))
        )

    def to_sketch_block(block: Column) -> Column:
        return floor(block / SKETCH_BLOCKS)

    tiled = (
        placed.join(candidates.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .withColumns(
            {"own_block": col("block"), "block": to_sketch_block(col("block"))}
        )
        .withColumn(
            "partner", explode(sequence(lit(0), to_sketch_block(col("partners") - 1)))
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            "leader",
            "low",
            "high",
            "block",
            "own_block",
            "doc_id",
            "root",
            "n_shingles",
            "sketch",
        )
    )
    pruned = tiled.groupBy("leader", "low", "high").applyInArrow(
        prune_partners, "leader bigint, doc_id bigint, partner bigint"
    )
    partners = pruned.groupBy("leader", "doc_id").agg(
        collect_list("partner").alias("partners")
    )
    return placed.drop("partners").join(partners, ["leader", "doc_id"])


def _find_components(
    members: DataFrame, candidates: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Find connected components, skipping comparisons between documents that are already connected.

    The within-block pass runs in linear time. It fully resolves single-block groups and connects most of a large group
    of near duplicates. Only documents outside the largest component then need to be compared with all the others.
    """
    known = connected_components(
        _compare_blocks(_assign_diagonal_tiles(members), candidates, threshold)
    )
    large_groups = members.where(col("blocks") > 1)
    if large_groups.isEmpty():
        return known
    assignments = _sifted(
        materialize_parquet(_open_tiles(large_groups, known, block_shingles)),
        candidates,
        threshold,
    )
    new_links = _compare_blocks(assignments, candidates, threshold)
    return connected_components(known.union(new_links.select("node", "root")))


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    shard_bytes: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingle set holds the distinct n-grams of ``shingle_words`` words in its full ASCII-lowercased
    ``text``; a shorter text yields one shingle. Two documents are linked if the Jaccard similarity of their sets of
    64-bit shingle hashes is at least ``threshold``, treated as an exact decimal. There are no false negatives. With
    ``count_links``, ``n_links`` counts the other rows linked to each row, which requires comparing every pair of near
    duplicates.

    A null or blank text has an empty set and no links. A row with a null id has no links and a null component. Ids
    should be unique: duplicate rows are all returned, and distinct texts with the same smallest id count as one
    document. Other columns are ignored.
    """
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle has at least one word"
        )
    rows = docs.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        _text_digest().alias("digest"),
    )
    keys = materialize_parquet(
        rows.select("doc_id", "digest", estimate_row_bytes("text").alias("weight"))
    )
    prefix_sets = materialize_parquet(
        _build_prefix_sets(rows, keys, shingle_words, exact_threshold, shard_bytes)
    )

    candidates = prefix_sets.where(
        (col("probes") > 0) & col("doc_id").isNotNull()
    ).drop("digest")
    members = materialize_parquet(
        _with_blocks(_build_group_members(candidates, exact_threshold), block_shingles)
    )

    texts = prefix_sets.select(
        "digest", col("doc_id").alias("node"), "copies", "n_shingles"
    )
    if count_links:
        links = materialize_parquet(
            _compare_blocks(_assign_all_tiles(members), candidates, exact_threshold)
        )
        texts = texts.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        roots = connected_components(links)
    else:
        roots = _find_components(members, candidates, exact_threshold, block_shingles)
    can_link = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    n_links = when(can_link, zeroifnull("links") + col("copies") - 1).otherwise(0)
    return keys.join(texts.join(roots, "node", "left"), "digest").select(
        "doc_id",
        "n_shingles",
        when(can_link, coalesce("root", "node"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_similar_groups``, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with no words or a null id belong to no group and are kept.
    """
    groups = find_similar_groups(docs, shingle_words, threshold).where(
        col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("component_id") == col("doc_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicates = checkpoint_with_size(
        id_stats.where(~col("stays") | (col("rows") > 1)).drop("rows")
    )
    keyed_docs = docs.select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    deduped = keyed_docs.join(duplicates.join_side, "doc_id", "left_anti")
    if not duplicates.rows.where("stays").isEmpty():
        duplicate_id_rows = keyed_docs.join(
            duplicates.join_side.where("stays"), "doc_id", "left_semi"
        )
        deduped = deduped.union(
            first_rows(
                duplicate_id_rows, ["doc_id", "digest"], [xxhash64(to_json("row"))]
            )
        )
    return deduped.select("row.*")
