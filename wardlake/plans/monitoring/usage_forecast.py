"""Weekly seasonality model of app usage, providing an alert baseline that accounts for nights and weekends.

The hourly forecast is the mean hourly count for that day of the week times an hour-of-day factor for the day type
(weekday or weekend). Pooling the hourly profile by day type needs far fewer parameters than one per hour of the week,
which makes the model robust to a short, sparse history or a single outage.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    lit,
    try_divide,
    weekday,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardlake.clock import HISTORY_START, start_of_day, resolve_date
from wardlake.functions.dates import add_seconds, timestamp_ntz_lit
from wardlake.operators.calendar import generate_time_windows
from wardlake.run import Run
from wardlake.sinks.tables import WriteMode, Table
from wardlake.sources.raw import read_raw

MODEL_SCHEMA = "weekday int, hour int, predicted double, hours bigint, events bigint"


def count_hourly_events(events: DataFrame, first: date, until: date) -> DataFrame:
    """Return the ``actual`` event count per hour for dates in ``[first, until)``, filling empty hours with zero."""
    start = start_of_day(first)
    end = start_of_day(until)
    created_at = col("created_at")
    hour_start = add_seconds(
        created_at.cast("date").cast("timestamp_ntz"), hour(created_at) * 3600
    )
    hourly_counts = (
        events.where(
            (created_at >= timestamp_ntz_lit(start))
            & (created_at < timestamp_ntz_lit(end))
        )
        .groupBy(hour_start.alias("window_start"))
        .count()
    )
    return (
        generate_time_windows(events.sparkSession, start, end, hours=1)
        .join(hourly_counts, "window_start", "left")
        .select(
            col("window_start").alias("hour_start"),
            weekday("window_start").alias("weekday"),
            hour("window_start").alias("hour"),
            zeroifnull("count").alias("actual"),
        )
    )


def fit_seasonal_model(hourly_counts: DataFrame) -> DataFrame:
    """Fit the model, returning the ``predicted`` count and training hour and event totals for each hour of the week."""
    hour_of_week_totals = hourly_counts.groupBy("weekday", "hour").agg(
        count("*").alias("hours"), F.sum("actual").alias("events")
    )
    is_weekend = col("weekday") >= 5
    weekday_mean, hour_mean, day_type_mean = (
        F.sum("events").over(window) / F.sum("hours").over(window)
        for window in (
            Window.partitionBy(is_weekend, *keys)
            for keys in (["weekday"], ["hour"], [])
        )
    )
    predicted = weekday_mean * coalesce(try_divide(hour_mean, day_type_mean), lit(1.0))
    return hour_of_week_totals.select(
        "weekday", "hour", predicted.alias("predicted"), "hours", "events"
    )


def predict(hourly_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Add predictions and a global mean baseline to hourly counts. Hours unseen in training fall back to the baseline."""
    global_mean = model.agg(zeroifnull(F.sum("events") / F.sum("hours"))).scalar()
    joined = hourly_counts.withColumn("flat_baseline", global_mean).join(
        model, ["weekday", "hour"], "left"
    )
    return joined.select(
        "hour_start",
        "actual",
        "flat_baseline",
        coalesce("predicted", "flat_baseline").alias("predicted"),
    )


def _get_model_table(run: Run) -> Table:
    return run.table("models", "usage_rhythm", folders=())


def usage_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    train_from: str | date = HISTORY_START,
    first: str | date = "D-7",
    days: int = 7,
    reuse_model: bool = False,
) -> DataFrame:
    """Train the seasonal model on data before ``first``, save it, and forecast ``days`` days of hourly usage from then.

    If ``reuse_model`` is set and a saved model exists, it is used without retraining.
    """
    run = run or Run.trial(spark)
    events = read_raw(spark, data_dir, "usage_events")
    first = resolve_date(first, run.today)
    model_table = _get_model_table(run)
    if not (reuse_model and model_table.exists()):
        model_table.write(
            fit_seasonal_model(
                count_hourly_events(events, resolve_date(train_from, run.today), first)
            ),
            WriteMode.REPLACE,
            rebalance=False,
        )
    model = model_table.read(StructType.fromDDL(MODEL_SCHEMA))
    return predict(
        count_hourly_events(events, first, first + timedelta(days=days)), model
    )
