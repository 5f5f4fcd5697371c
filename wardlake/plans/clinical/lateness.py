"""Measure late-arriving visit records and their effect on a load schedule with overlapping lookback windows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    last_day,
    percentile_approx,
    trunc,
)

from wardlake.functions.dates import seconds_between
from wardlake.functions.text import fill_null
from wardlake.operators.rows import dimension_or_total_label
from wardlake.sources.raw import read_raw

PERCENTILES = (50, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def late_rows_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 3,
    load_hours: Sequence[int] = (2, 14),
    monthly_hour: int = 2,
) -> DataFrame:
    """Count records, ingested copies, records ingested only by a monthly load, and missed records per creation date.

    Regular loads use a lookback window, and a load on the first of each month covers the previous month. Only a few
    loads after a row's creation date can therefore ingest it, so they are derived from the row itself without a join.
    """
    created_date = col("created_at").cast("date")
    arrival_offset = greatest("created_at", "received_at") - created_date.cast(
        "timestamp_ntz"
    )

    def count_matching_loads(hours_after_midnight: Iterable[Column | int]) -> Column:
        return sum(
            (arrival_offset <= expr("interval 1 hour") * hours).cast("int")
            for hours in hours_after_midnight
        )

    regular_loads = count_matching_loads(
        24 * days + hour for days in range(lookback_days + 1) for hour in load_hours
    )
    month_starts = (trunc(created_date, "month"), date_add(last_day(created_date), 1))
    monthly_loads = count_matching_loads(
        24 * datediff(start, created_date) + monthly_hour for start in month_starts
    )
    load_counts = (
        read_raw(spark, data_dir, "visit_records")
        .select(
            "row_id",
            created_date.alias("created_date"),
            regular_loads.alias("regular"),
            (regular_loads + monthly_loads).alias("loads"),
        )
        .distinct()
    )
    return load_counts.groupBy("created_date").agg(
        count("*").alias("records"),
        F.sum("loads").alias("copies"),
        count_if((col("regular") == 0) & (col("loads") > 0)).alias("monthly_only"),
        count_if(col("loads") == 0).alias("missed"),
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the delay from creation to arrival, per unit and overall (``ALL``).

    Use these to size a load's lookback window. Delays are in seconds, and each quantile is an observed value.
    """
    delays = read_raw(spark, data_dir, "visit_records").select(
        fill_null("id_cnes", "?").alias("unit"),
        seconds_between(col("created_at"), col("received_at")).alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        delays.rollup("unit")
        .agg(
            dimension_or_total_label("unit").alias("id_cnes"),
            count("*").alias("records"),
            F.max("delay").alias("max_seconds"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
        .drop("unit")
    )
