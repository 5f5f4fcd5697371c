"""Joins that tolerate key skew and unexpectedly large inputs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.session import materialize

BROADCAST_BYTES = 16 * 2**20
BITMAP_WORDS = 2**20


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame and its size in bytes when serialized as JSON."""

    rows: DataFrame
    size_bytes: int

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    def where(self, condition: Column) -> SizedDataFrame:
        """Filter the rows, keeping the original size as an upper bound."""
        return SizedDataFrame(self.rows.where(condition), self.size_bytes)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, to avoid shuffling the other side, else sort-merge."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def checkpoint_with_size(rows: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    observation = Observation()
    total_bytes = zeroifnull(F.sum(octet_length(to_json(struct(*rows.columns)))))
    return SizedDataFrame(
        materialize(rows.observe(observation, total_bytes.alias("bytes"))),
        observation.get["bytes"],
    )


def filter_by_keys(rows: DataFrame, keys: SizedDataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` without shuffling the unmatched rows, which may be large.

    If the keys are too large to broadcast, the rows are first prefiltered with a fixed-size bitmap of the key hashes.
    """
    if not keys.is_small:
        word_index = pmod(xxhash64(key), lit(BITMAP_WORDS))
        bit_mask = call_function("shiftleft", lit(1).cast("long"), F.hash(key))
        bitmap = keys.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )
        rows = rows.join(broadcast(bitmap), may_match, "left_semi")
    return rows.join(keys.join_side, key, "left_semi")


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that was just aggregated to one row per key.

    AQE splits a skewed join key across tasks only when both sides come directly from a shuffle. Spark would reuse the
    lookup table's existing partitioning, so its key is recomputed to hide that partitioning and force a new shuffle.
    """
    rekeyed = with_columns_evaluated_once(
        table.withColumnRenamed(key, "_key"), **{key: col("_key")}
    ).drop("_key")
    return rows.join(rekeyed, key, how)
