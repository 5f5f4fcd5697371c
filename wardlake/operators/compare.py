"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from wardlake.functions.names import quoted
from wardlake.operators.rows import LOSSLESS_JSON_OPTIONS, union_all


class Checksum(NamedTuple):
    """A table's number of rows and the sum of their 64-bit hashes, neither of which depends on row order."""

    rows: int
    total: Decimal | None


def _flatten_value(value: Column, data_type: DataType) -> list[Column]:
    """A value as plain columns, with a flag for each place that can be null, because hashes pass over nulls."""
    if isinstance(data_type, StructType):
        inner = [
            leaf
            for field in data_type
            for leaf in _flatten_value(value[field.name], field.dataType)
        ]
    else:
        inner = [
            (
                to_json(value, LOSSLESS_JSON_OPTIONS)
                if isinstance(data_type, (ArrayType, MapType))
                else value
            )
        ]
    return [value.isNull(), *inner]


def _flatten_row(rows: DataFrame) -> list[Column]:
    return [
        leaf
        for field in rows.schema
        for leaf in _flatten_value(col(quoted(field.name)), field.dataType)
    ]


def _checksum_aggregates(rows: DataFrame) -> list[Column]:
    return [count("*"), F.sum(xxhash64(*_flatten_row(rows)).cast("decimal(28,0)"))]


def checksum(rows: DataFrame) -> Checksum:
    """Sum up a table where its rows lie, so that showing two tables to be equal takes no shuffle."""
    return Checksum(*rows.agg(*_checksum_aggregates(rows)).first())


def compute_partition_checksums(
    rows: DataFrame, partition_column: str
) -> dict[str | None, Checksum]:
    """The checksum of each partition, by its value as text. A task sends on one row for each that it meets."""
    totals = rows.groupBy(col(quoted(partition_column)).cast("string")).agg(
        *_checksum_aggregates(rows)
    )
    return {value: Checksum(*sums) for value, *sums in totals.collect()}


def differing_rows(one: DataFrame, other: DataFrame) -> int:
    """How many rows, repeats included, only one of two tables holds. This shuffles both."""

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            struct(*_flatten_row(rows)).alias("row"), lit(sign).alias("sign")
        )

    balances = (
        signed(one, 1)
        .union(signed(other, -1))
        .groupBy("row")
        .agg(F.sum("sign").alias("balance"))
    )
    return balances.agg(zeroifnull(F.sum(F.abs("balance")))).first()[0]


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each ``row`` that two tables do not hold equally often, with the ``times`` that it was ``added`` or ``removed``.

    A column that one table lacks is null there. Tasks add up their own repeats before the shuffle.
    """
    columns = union_all([old.limit(0), new.limit(0)])

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return union_all([columns, rows]).select(
            struct("*").alias("row"), lit(sign).alias("sign")
        )

    balances = (
        signed(old, -1)
        .union(signed(new, 1))
        .groupBy("row")
        .agg(F.sum("sign").alias("balance"))
    )
    change = when(col("balance") > 0, "added").otherwise("removed")
    return balances.where(col("balance") != 0).select(
        change.alias("change"), F.abs("balance").alias("times"), "row"
    )
