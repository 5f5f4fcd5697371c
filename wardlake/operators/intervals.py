"""Aggregate events over time intervals without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)


def sum_events_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    owner: str,
    measures: Sequence[str],
    bucket_seconds: int = 600,
) -> DataFrame:
    """For each ``owner``, sum the measures of the events that fall within its intervals and match on ``key``.

    Intervals have inclusive ``start`` and ``end`` columns, and events have ``at``. An interval's total is the key's
    running total at its end minus the one just before its start, so the cost is linear regardless of overlap.
    Running totals are computed in two stages, within time buckets and then across them, so that a hot key is spread
    over multiple tasks. Measures should be integers or decimals so that the subtraction is exact.
    """
    bounds = array(
        struct((unix_micros("start") - 1).alias("micros"), lit(-1).alias("sign")),
        struct(unix_micros("end").alias("micros"), lit(1).alias("sign")),
    )
    endpoints = intervals.where(col("start") <= col("end")).select(
        owner, key, inline(bounds)
    )
    timeline = (
        events.where(col(key).isNotNull())
        .groupBy(key, unix_micros("at").alias("micros"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .unionByName(endpoints, allowMissingColumns=True)
        .withColumn("bucket", expr(f"micros div {bucket_seconds * 1_000_000}"))
    )
    bucket_window = Window.partitionBy(key, "bucket").orderBy("micros")
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(bucket_window) for name in measures}
    )

    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = timeline.groupBy(key, "bucket").agg(
        *(
            F.sum(F.sum(name)).over(preceding_buckets).alias(f"carried_{name}")
            for name in measures
        )
    )
    totals = (
        F.sum(col("sign") * (zeroifnull(name) + zeroifnull(f"carried_{name}"))).alias(
            name
        )
        for name in measures
    )
    return (
        running_totals.where(col("sign").isNotNull())
        .join(carryover, [key, "bucket"])
        .groupBy(owner)
        .agg(*totals)
    )
