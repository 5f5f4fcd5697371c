"""Build a prefix trie over conversations using vertical bitmaps, to estimate the savings from a shared prefix cache.

Conversations are split into size-bounded shards of consecutive ids. Each shard builds an inverted index from
(position, turn) to a bitset of conversations and traverses its local trie depth first: a child is the intersection of
its parent's bitset with one of these postings. A node's key depends only on its turns, so shards are merged by
aggregating on that key, and even a prefix shared by a third of all conversations costs only one row per shard.

Each node is owned by the shard of its smallest member id, which also contains all its ancestors. Subtree sums are
therefore computed per shard and merged the same way, in a number of steps independent of the trie's depth.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    lead,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.llm.arrays import lengths_to_offsets, run_start_mask
from wardlake.llm.batches import text_or_empty
from wardlake.operators.joins import join_lookup, checkpoint_with_size
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import union_all
from wardlake.session import materialize_parquet

# Longer conversations are split into segments of this many turns, which are assigned to different shards.
SEGMENT_TURNS = 1024
SHARD_TURNS = 2**15
# Bitsets grow with the number of conversations in a shard, so each counts as at least this many turns.
MIN_TURNS = 8
# The two halves of a 128-bit key. A node's key is the XOR of the keys of its (position, turn) pairs.
NODE_KEY = ("key_high", "key_low")
SHARD_NODES_SCHEMA = """
    shard bigint, segment bigint, place int, parent_place int, span int, key_high bigint, key_low bigint, depth bigint,
    n_bytes bigint, first bigint, n_convs bigint, ends array<bigint>, going_on array<bigint>"""
SHARD_SUMS_SCHEMA = """
    key_high bigint, key_low bigint, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint,
    n_children bigint, n_leaves bigint, saved_tokens bigint"""


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node. ``ends`` has the ``conv_ids`` that end at each node, in ascending chunks.

    Both include the ``NODE_KEY`` columns.
    """

    nodes: DataFrame
    ends: DataFrame


def _hash_turns(turns: Column, first_position: Column) -> Column:
    """Sort the turns and map each to a hash key of its position and content, plus its size in bytes."""

    def hash_turn(turn: Column, index: Column) -> Column:
        key_parts = (
            xxhash64(lit(part), first_position + index, turn["digest"]).alias(part)
            for part in NODE_KEY
        )
        return struct(*key_parts, turn["n_bytes"].alias("n_bytes"))

    return transform(sort_array(turns), hash_turn).alias("turns")


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per conversation ``segment``, with its ``turns``, the preceding node's key and ``goes_on``."""
    turn_list = collect_list(
        when(col("digest").isNotNull(), struct("turn", "digest", "n_bytes"))
    )
    turn_counts = turns.groupBy("conv_id").agg(count("digest").alias("size"))
    long_ids = checkpoint_with_size(
        turn_counts.where(col("size") > segment_turns).drop("size")
    )
    short_turns = (
        turns.join(long_ids.join_side, "conv_id", "left_anti")
        if long_ids.size_bytes
        else turns
    )
    zero = lit(0).cast("bigint")
    unsplit = short_turns.groupBy("conv_id").agg(_hash_turns(turn_list, zero))
    unsplit = unsplit.withColumns(
        dict.fromkeys(("segment", *NODE_KEY), zero) | {"goes_on": lit(False)}
    )
    if not long_ids.size_bytes:
        return unsplit

    long_turns = turns.dropna(subset="digest").join(
        long_ids.join_side, "conv_id", "left_semi"
    )
    segment = floor((col("position") - 1) / segment_turns).alias("segment")
    numbered = with_position(long_turns, ["conv_id"], ["turn", "digest"]).select(
        "*", segment
    )
    segments = numbered.groupBy("conv_id", "segment").agg(
        _hash_turns(turn_list, col("segment") * segment_turns)
    )
    window = Window.partitionBy("conv_id").orderBy("segment")

    def prefix_key(part: str) -> Column:
        segment_key = aggregate(
            f"turns.{part}", zero, lambda acc, turn_key: acc.bitwiseXOR(turn_key)
        )
        return bit_xor(segment_key).over(window).bitwiseXOR(segment_key)

    link_cols = {part: prefix_key(part) for part in NODE_KEY} | {
        "goes_on": lead("segment").over(window).isNotNull()
    }
    return unsplit.unionByName(segments.withColumns(link_cols))


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _bitset_to_ids(bitset: int, ids: Sequence[int]) -> list[int]:
    member_ids = []
    while bitset:
        member_ids.append(ids[_lowest_set_bit(bitset)])
        bitset &= bitset - 1
    return member_ids


def _traverse_shard(rows: list[dict], segment_turns: int) -> list[dict]:
    """Return ``SHARD_NODES_SCHEMA`` rows in preorder for one segment of conversations sorted by ascending id.

    A node's ``span`` is the size of its subtree. The root nodes of later segments are already counted at the end of the
    previous segment, so their member count is zero here.
    """
    ids = [row["conv_id"] for row in rows]
    segment = rows[0]["segment"]
    postings = defaultdict(int)
    roots = defaultdict(int)
    by_length = defaultdict(int)
    continuing = 0
    for index, row in enumerate(rows):
        bit = 1 << index
        roots[row["key_high"], row["key_low"]] |= bit
        by_length[len(row["turns"])] |= bit
        continuing |= bit * row["goes_on"]
        for turn in row["turns"]:
            postings[turn["key_high"], turn["key_low"]] |= bit

    nodes = []
    stack = [(members, -1, 0, *key, 0) for key, members in roots.items()]
    while stack:
        members, parent, level, high, low, n_bytes = stack.pop()
        exhausted = members & by_length[level]
        is_counted = bool(level or not segment)
        nodes.append(
            {
                "shard": ids[0],
                "segment": segment,
                "place": len(nodes),
                "parent_place": parent,
                "span": 1,
                "key_high": high,
                "key_low": low,
                "depth": segment * segment_turns + level,
                "n_bytes": n_bytes,
                "first": ids[_lowest_set_bit(members)],
                "n_convs": members.bit_count() * is_counted,
                "ends": _bitset_to_ids(exhausted & ~continuing, ids),
                "going_on": _bitset_to_ids(exhausted & continuing, ids),
            }
        )
        remaining = members ^ exhausted
        while remaining:
            turn = rows[_lowest_set_bit(remaining)]["turns"][level]
            child = members & postings[turn["key_high"], turn["key_low"]]
            key = high ^ turn["key_high"], low ^ turn["key_low"]
            stack.append((child, len(nodes) - 1, level + 1, *key, turn["n_bytes"]))
            remaining ^= child
    for node in reversed(nodes):
        if node["parent_place"] >= 0:
            nodes[node["parent_place"]]["span"] += node["span"]
    return nodes


def _build_shard_nodes(
    segments: DataFrame, segment_turns: int, shard_turns: int
) -> DataFrame:
    """Split the sorted segments into shards and traverse each. A shard's id is its smallest conversation id."""
    schema = to_arrow_schema(StructType.fromDDL(SHARD_NODES_SCHEMA))

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = lengths_to_offsets(
                np.maximum(batch["turns"].value_lengths().to_numpy(), MIN_TURNS)
            )[:-1]
            starts = np.flatnonzero(
                run_start_mask(offset // shard_turns)
                | run_start_mask(batch["segment"].to_numpy())
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield pa.RecordBatch.from_pylist(
                    _traverse_shard(batch[start:end].to_pylist(), segment_turns), schema
                )

    return segments.orderBy("segment", "conv_id").mapInArrow(
        traverse_batches, SHARD_NODES_SCHEMA
    )


def _aggregate_node_totals(shard_nodes: DataFrame) -> DataFrame:
    """Compute each node's smallest member id and its own contribution to the subtree sums."""
    member_count = F.sum("n_convs")
    return shard_nodes.groupBy(struct(*NODE_KEY).alias("key")).agg(
        F.min("first").alias("conv_id"),
        F.min("segment").alias("segment"),
        (member_count == F.sum(size("ends"))).cast("bigint").alias("leaves"),
        ((member_count - 1) * F.max("n_bytes")).alias("saved"),
    )


def _compute_carryover_sums(shard_nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """For each conversation that continues past a shard's node, sum over the nodes it owns in all later segments."""
    continuations = shard_nodes.select(
        "shard", "segment", "place", explode("going_on").alias("conv_id")
    )
    sums = (F.sum(name).alias(name) for name in ("leaves", "saved"))
    subtotals = (
        totals.where(col("segment") > 0).groupBy("conv_id", "segment").agg(*sums)
    )
    later = (
        Window.partitionBy("conv_id")
        .orderBy(desc("segment"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carried = union_all([continuations, subtotals]).withColumns(
        {c: F.sum(c).over(later) for c in ("leaves", "saved")}
    )
    return carried.dropna().drop("conv_id")


def _aggregate_shard(rows: pa.Table) -> pa.Table:
    """Compute a shard's ``SHARD_SUMS_SCHEMA`` rows from the nodes it owns and its carryover sums."""
    is_node = rows["span"].is_valid().to_numpy()
    nodes = rows.filter(is_node).sort_by("place")
    carryover = rows.filter(~is_node)
    parents, spans, conv_ids = (
        nodes[name].to_numpy() for name in ("parent_place", "span", "conv_id")
    )
    is_counted = nodes["n_convs"].to_numpy() > 0
    is_owned = is_counted & (nodes["first"].to_numpy() == conv_ids)

    def sum_subtrees(name: str) -> np.ndarray:
        values = nodes[name].to_numpy() * is_owned
        np.add.at(values, carryover["place"].to_numpy(), carryover[name].to_numpy())
        prefix_sums = lengths_to_offsets(values)
        return (
            prefix_sums[np.arange(len(values)) + spans] - prefix_sums[:-1]
        ) * is_counted

    aggregates = {
        "parent_conv_id": pa.array(conv_ids[parents], mask=parents < 0),
        "n_children": np.bincount(
            parents[is_owned & (parents >= 0)], minlength=len(nodes)
        ),
        "n_leaves": sum_subtrees("leaves"),
        "saved_tokens": sum_subtrees("saved"),
    }
    return pa.table(
        {name: nodes[name] for name in (*NODE_KEY, "depth", "conv_id", "n_convs")}
        | aggregates
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns, compared by 128-bit hashes of role and full text, is a node, and the conversations
    that start with it are its members. ``conversations`` may list ids with no turns, which end at the root. Each node
    has ``depth``, ``conv_id`` (its smallest member), ``parent_conv_id`` (its parent's smallest member), ``n_convs``
    (its member count) and ``n_children``. ``n_leaves`` and ``saved_tokens`` cover its subtree, including itself.
    ``saved_tokens`` is the UTF-8 bytes of text saved by storing each node's last turn once instead of once per member.

    A null role or text is treated as empty, and a null turn sorts first. Rows with the same turn, including duplicates,
    all count and are ordered by hash. Rows with a null id are dropped and extra columns are ignored. Texts and
    conversations may be of any length. With no conversations there are no nodes, not even a root.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    content = concat(length(role).cast("string"), lit(":"), role, text)
    conv_id = col("conv_id").cast("bigint")
    digest = substring(unhex(sha2(content, 256)), 1, 16)
    n_bytes = octet_length(text)
    hashed_turns = turns.select(
        conv_id, "turn", digest.alias("digest"), n_bytes.alias("n_bytes")
    )
    if conversations is not None:
        hashed_turns = union_all(
            [hashed_turns, conversations.select(conv_id).distinct()]
        )
    segments = _split_into_segments(
        materialize_parquet(hashed_turns.dropna(subset="conv_id")), segment_turns
    )
    shard_nodes = materialize_parquet(
        _build_shard_nodes(segments, segment_turns, shard_turns)
    )

    totals = _aggregate_node_totals(shard_nodes)
    keyed_nodes = shard_nodes.drop("ends", "going_on", "n_bytes").withColumn(
        "key", struct(*NODE_KEY)
    )
    enriched = join_lookup(keyed_nodes, totals.drop("segment"), "key", "inner").drop(
        "key"
    )
    if not shard_nodes.where(col("segment") > 0).isEmpty():
        enriched = union_all([enriched, _compute_carryover_sums(shard_nodes, totals)])
    shard_sums = enriched.groupBy("segment", "shard").applyInArrow(
        _aggregate_shard, SHARD_SUMS_SCHEMA
    )
    nodes = shard_sums.groupBy(*NODE_KEY).agg(
        *(F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id")),
        *(
            F.sum(name).alias(name)
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
        ),
    )
    return PrefixTrie(
        nodes,
        shard_nodes.where(size("ends") > 0).select(
            *NODE_KEY, col("ends").alias("conv_ids")
        ),
    )


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids that end at each node, if any.

    SHA-256 has no partial aggregation, so all chunks of a node's id list stream through one task, one at a time.
    """
    ddl = "key_high bigint, key_low bigint, ends_sha256 string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*NODE_KEY),
        ):
            digest = sha256(next(chunks)["written"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['written']}".encode())
            yield dict(zip(NODE_KEY, key), ends_sha256=digest.hexdigest())

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in batched(iter_digests(batches), SHARD_TURNS)
        )

    ids_csv = array_join(col("conv_ids").cast("array<string>"), ",").alias("written")
    chunks = trie.ends.select(*NODE_KEY, get("conv_ids", 0).alias("first"), ids_csv)
    digests = (
        chunks.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "first")
        .mapInArrow(hash_batches, ddl)
    )
    return trie.nodes.join(digests, list(NODE_KEY), "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )
