"""Join each value to the first range that contains it, using only equi-joins.

The range endpoints split the value domain into numbered *segments*. As in a segment tree, each range is a run of
segments that decomposes into at most two aligned buckets of each power-of-two size. Every bucket is reduced to its
first range before any join, and a segment looks up the one bucket of each size that contains it. Value-range pairs are
never enumerated, so the cost is the same whether the ranges are disjoint or all overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from wardlake.functions.names import quoted
from wardlake.operators.joins import join_lookup
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import union_all

# Tie-break order for equal points, which makes both range bounds inclusive.
LOW, VALUE, HIGH = range(3)


def _levels(index_col: str) -> Column:
    return explode(sequence(lit(0), length(F.bin(index_col)) - 1)).alias("level")


def _shift_to_level(index: Column) -> Column:
    return call_function("shiftright", index, col("level"))


def _bucket_key(index: Column) -> Column:
    return struct("level", index.alias("number"))


def _get_first_range_per_bucket(endpoints: DataFrame) -> DataFrame:
    """Return the first ``range`` covering each ``bucket``. An endpoint's ``segment`` is the one that starts at it."""
    runs = endpoints.groupBy("range").agg(
        F.min("segment").alias("start"), F.max("segment").alias("stop")
    )
    start = _shift_to_level(col("start") - 1) + 1
    stop = _shift_to_level(col("stop"))
    # All other buckets at this level merge pairwise into their parent buckets.
    unpaired = array(
        when(start % 2 == 1, _bucket_key(start)),
        when(stop % 2 == 1, _bucket_key(stop - 1)),
    )
    buckets = (
        runs.select("*", _levels("stop"))
        .where(start < stop)
        .select("range", explode(unpaired).alias("bucket"))
    )
    return (
        buckets.dropna(subset="bucket")
        .groupBy("bucket")
        .agg(F.min("range").alias("range"))
    )


def join_first_range(
    df: DataFrame,
    ranges: DataFrame,
    value: Column,
    low: Column,
    high: Column,
    order: Sequence[str],
) -> DataFrame:
    """Left-join each row to the first range, sorted by ``order``, that satisfies ``low <= value <= high``.

    The three expressions must have the same type, which can be any orderable type. Nulls sort first, and the remaining
    columns break ties. A null value matches no range, and a range with a null bound or reversed bounds is empty. The
    two tables may be of any size, and must not share a column name.
    """
    range_struct = struct(*map(quoted, [*order, *ranges.drop(*order).columns]))
    bounds = {LOW: low, HIGH: high}
    bounds_array = array(
        *(
            struct(bound.alias("at"), lit(kind).alias("kind"))
            for kind, bound in bounds.items()
        )
    )
    endpoints = (
        ranges.where(low <= high)
        .distinct()
        .select(range_struct.alias("range"), inline(bounds_array))
    )
    values = (
        df.select(value.alias("at")).dropna().distinct().withColumn("kind", lit(VALUE))
    )
    points = with_position(
        union_all([endpoints, values]), [], ["at", "kind"]
    ).withColumnRenamed("position", "overall")
    points = with_position(
        points.withColumn("is_end", col("kind") != VALUE), ["is_end"], ["overall"]
    )
    endpoint_count = when(col("is_end"), col("position")).otherwise(
        col("overall") - col("position")
    )
    points = points.withColumn("segment", endpoint_count)

    segmented = points.where(~col("is_end")).select("at", "segment")
    probes = (
        segmented.select("segment").distinct().select("segment", _levels("segment"))
    )
    probes = probes.select(
        "segment", _bucket_key(_shift_to_level(col("segment"))).alias("bucket")
    )
    candidates = join_lookup(
        probes, _get_first_range_per_bucket(points.where("is_end")), "bucket", "inner"
    )
    matches = join_lookup(
        segmented,
        candidates.groupBy("segment").agg(F.min("range").alias("range")),
        "segment",
        "inner",
    )
    joined = df.select(value.alias("at"), struct("*").alias("row")).join(
        matches, "at", "left"
    )
    return joined.select(
        "row.*", *(col("range")[name].alias(name) for name in ranges.columns)
    )
