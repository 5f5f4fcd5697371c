"""Corpus-wide hash lookups, for operators that need a lookup for nearly every word.

Documents are partitioned into shards of bounded size. Each shard deduplicates its hashes before looking them up, so a
passage that occurs in a third of all documents costs only one entry per shard. Requests are shuffled as packed arrays
to the bucket for their hash range, and responses come back as one byte per hash, in request order. A shard's requests
depend only on its rows, so they are deterministic across passes and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct

from wardlake.llm.arrays import lengths_to_offsets, run_start_mask
from wardlake.llm.batches import ROW_BYTES
from wardlake.operators.rows import union_all

# Minimum and maximum bytes of text per shard. A task needs roughly 30 times as much memory.
SHARD_BYTES_RANGE = (3 * 2**20, 64 * 2**20)
SHARDS_PER_BUCKET = 2
SHARDS_PER_TASK = 8
SHARD_COLUMN = "_shard"
REQUEST_SCHEMA = f"{SHARD_COLUMN} bigint, bucket bigint, keys binary, values binary"


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def estimate_row_bytes(text: Column | str) -> Column:
    """Estimate how many bytes a row contributes to its shard."""
    return octet_length(text).cast("bigint") + ROW_BYTES


@dataclass(frozen=True)
class ShardingPlan:
    """Shard and bucket counts for a corpus, and whether any row has enough duplicates to overflow a shard."""

    shards: int
    buckets: int
    has_hot_row: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        shard_key: Column,
        row_bytes: Column,
        shard_bytes: int | None = None,
    ) -> ShardingPlan:
        """Build a plan from the size and skew of a corpus.

        By default, shard size grows with the square root of the corpus size, which keeps packed requests large.
        """
        key_sizes_df = df.groupBy(shard_key).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_dup_bytes = (
            key_sizes_df.agg(F.sum("all"), F.max(col("all") - col("one")))
            .fillna(0)
            .first()
        )
        shard_bytes = shard_bytes or int(
            np.clip(10 * math.sqrt(total_bytes), *SHARD_BYTES_RANGE)
        )
        num_shards = max(1, math.ceil(total_bytes / shard_bytes))
        return cls(
            num_shards,
            math.ceil(num_shards / SHARDS_PER_BUCKET),
            max_dup_bytes > shard_bytes,
        )

    def shard_of(self, shard_key: Column) -> Column:
        """Return the shard id column. To avoid skew, ``shard_key`` must differ between copies of the same text."""
        return pmod(shard_key, lit(self.shards)).alias(SHARD_COLUMN)

    def deal(self, df: DataFrame, shard_key: Column) -> DataFrame:
        """Add a shard id and a ``times`` count to each row. If any row is hot, duplicate rows are collapsed first."""
        counted_df = df.withColumn("times", lit(1).cast("bigint"))
        if self.has_hot_row:
            counted_df = df.groupBy(*df.columns).agg(count("*").alias("times"))
        sharded_df = counted_df.select("*", self.shard_of(shard_key))
        num_partitions = self.shards // SHARDS_PER_TASK
        needs_repartition = (
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            < num_partitions
        )
        return (
            sharded_df.repartition(num_partitions, SHARD_COLUMN)
            if needs_repartition
            else sharded_df
        )

    def questions(
        self, shard_id: int, hashes: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pack keys and values into per-bucket requests. ``hashes`` must be ascending and only select the bucket."""
        buckets = (
            (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).view(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        routing_columns = {
            SHARD_COLUMN: np.full(len(offsets) - 1, shard_id),
            "bucket": buckets[offsets[:-1]],
        }
        return pa.table(
            routing_columns
            | {
                "keys": _pack_binary(keys, offsets),
                "values": _pack_binary(values, offsets),
            }
        )


def _resolve_requests(
    requests_df: DataFrame,
    key_dtype: str,
    value_dtype: str,
    reducer: np.ufunc,
    respond: Callable[..., np.ndarray],
) -> DataFrame:
    """Reduce values by key across all shards, and return ``respond(shard value, reduced value)`` for each lookup."""

    def resolve_bucket(requests: pa.Table) -> pa.Table:
        keys = _unpack_binary(requests["keys"], key_dtype)
        values = _unpack_binary(requests["values"], value_dtype)
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        values = values[order]
        responses = np.empty(len(keys), np.uint8)
        responses[order] = respond(
            values,
            np.repeat(
                reducer.reduceat(values, starts), np.diff(starts, append=len(keys))
            ),
        )
        offsets = lengths_to_offsets(
            pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
        )
        return requests.select([SHARD_COLUMN, "bucket"]).append_column(
            "answers", _pack_binary(responses, offsets)
        )

    return requests_df.groupBy("bucket").applyInArrow(
        resolve_bucket, f"{SHARD_COLUMN} bigint, bucket bigint, answers binary"
    )


def compute_count_levels(requests_df: DataFrame) -> DataFrame:
    """Sum 32-bit counts by 32-bit key and return log-scale levels: 0 for a total of one, plus 4 per doubling.

    Keys within a bucket collide roughly once in a few thousand. A collision can only raise a level, and affects all
    shards equally.
    """
    return _resolve_requests(
        requests_df,
        "<u4",
        "<u4",
        np.add,
        lambda value, total: np.ceil(4 * np.log2(total)),
    )


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert levels from ``compute_count_levels`` back to approximate counts."""
    return 2 ** (levels / 4)


def flag_smaller_in_other_shard(requests_df: DataFrame) -> DataFrame:
    """For each 64-bit key and value, return 1 if another shard has a smaller value for that key, otherwise 0."""
    return _resolve_requests(
        requests_df,
        "<u8",
        "<i8",
        np.minimum,
        lambda value, min_value: min_value < value,
    )


def align_responses(responses: pa.Table) -> np.ndarray:
    """Return one shard's responses in the order of its requested hashes."""
    return _unpack_binary(responses.sort_by("bucket")["answers"], "u1")


def map_shards(
    sharded_df: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
    *side_inputs: DataFrame,
) -> DataFrame:
    """Call ``func(shard_id, rows, *side_tables)`` for each shard, passing that shard's rows from each side input.

    Multiple passes over the same ``sharded_df`` within one query reuse a single shuffle.
    """
    if not side_inputs:
        return sharded_df.groupBy(SHARD_COLUMN).applyInArrow(
            lambda key, rows: func(key[0].as_py(), rows), schema
        )
    side_columns = [f"extra_{i}" for i in range(len(side_inputs))]
    side_df = union_all(
        df.select(
            col(SHARD_COLUMN).alias("_for"),
            struct(*df.drop(SHARD_COLUMN).columns).alias(name),
        )
        for name, df in zip(side_columns, side_inputs)
    )

    def apply_with_side_inputs(
        key: tuple, rows: pa.Table, side_rows: pa.Table
    ) -> pa.Table:
        side_tables = (
            pa.Table.from_struct_array(side_rows[name].combine_chunks().drop_null())
            for name in side_columns
        )
        return func(key[0].as_py(), rows, *side_tables)

    return (
        sharded_df.groupBy(SHARD_COLUMN)
        .cogroup(side_df.groupBy("_for"))
        .applyInArrow(apply_with_side_inputs, schema)
    )
