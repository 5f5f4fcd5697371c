"""Date spines and time windows that jobs use to detect gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from wardlake.functions.dates import add_seconds, timestamp_ntz_lit


def explode_date_range(start: date, end: date) -> Column:
    """Explode an inclusive date range into one row per day. A reversed range produces no rows."""
    return explode(when(lit(start <= end), sequence(lit(start), lit(end))))


def create_dates_df(
    spark: SparkSession, days: Sequence[date], name: str = "day"
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(days)).cast("array<date>")).alias(name)
    )


def generate_time_windows(
    spark: SparkSession, start: datetime, end: datetime, hours: float
) -> DataFrame:
    """Generate tumbling windows, each ending one second before the next starts. A partial last window is dropped."""
    seconds = round(hours * 3600)
    if seconds < 1:
        raise ValueError(f"A window cannot last {hours} hours")
    n_windows = max((end - start) // timedelta(seconds=seconds), 0)
    offset = col("id") * seconds
    return spark.range(n_windows, numPartitions=n_windows // 1_000_000 + 1).select(
        add_seconds(timestamp_ntz_lit(start), offset).alias("window_start"),
        add_seconds(timestamp_ntz_lit(start), offset + seconds - 1).alias("window_end"),
    )
