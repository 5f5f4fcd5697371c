"""Streaming counts of the app's events and users. Late events are counted in their event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    unix_date,
    window,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardlake.operators.rows import union_all
from wardlake.plans.monitoring.usage import count_by_page
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import WriteMode, Table
from wardlake.streaming.deliveries import process_available_batches, open_stream

COUNT_COLUMNS = ("events", "users")


def _window_start(duration: str) -> Column:
    return window("created_at", duration, "30 minutes")["start"].alias("window_start")


def _open_windows_table(run: Run, stream_name: str, columns_ddl: str) -> KeyedTable:
    """Open a table of window aggregates, sharded by week.

    The table is stored alongside the stream's checkpoint because it depends on that checkpoint's batch IDs.
    """
    schema = StructType.fromDDL(f"window_start timestamp_ntz, {columns_ddl}")
    week = floor(unix_date(col("window_start").cast("date")) / 7)
    return KeyedTable(
        run.spark, run.path("streams", stream_name, "windows"), schema, week
    )


def _sum_counts(rows: DataFrame) -> DataFrame:
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in rows.columns
        if name in COUNT_COLUMNS
    )
    return rows.groupBy(*rows.drop(*COUNT_COLUMNS).columns).agg(*totals)


def stream_usage_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
) -> DataFrame:
    """Incrementally update and return event counts per 30-minute window, type, status and page.

    ``deliveries`` is a landing directory for Parquet files. If omitted, the stored raw table is replayed.
    """
    run = run or Run.trial(spark)
    counts_table = _open_windows_table(
        run,
        "usage_counts",
        "tipo_evento string, resultado string, page string, events bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = count_by_page(
            batch_df.select("*", _window_start("30 minutes")), "window_start"
        )
        counts_table.merge(materialize(batch_counts_df), _sum_counts, batch_id)

    process_available_batches(
        run,
        "usage_counts",
        open_stream(run, "usage_counts", data_dir, "usage_events", deliveries),
        process_batch,
    )
    return counts_table.read()


def _record_and_count_new_users(
    seen_users_table: Table,
    user_events_df: DataFrame,
    windows_df: DataFrame,
    shards: list[int],
    batch_id: int,
) -> DataFrame:
    """Append (window, user) pairs that are not yet stored and return the new ``users`` count per window.

    Rows are tagged with their batch ID and counted from the stored table, so replaying a batch is idempotent.
    """
    tagged_df = user_events_df.distinct().withColumn(
        "batch_no", lit(batch_id).cast("long")
    )

    def read_seen_users() -> DataFrame:
        return seen_users_table.read(tagged_df.schema).where(col("shard").isin(shards))

    # The windows are safe to broadcast: a batch has at most one per half hour of event time.
    # Use a sort-merge join for the seen users, which are far larger than their file sizes suggest.
    existing_df = (
        read_seen_users()
        .join(broadcast(windows_df), "window_start", "left_semi")
        .hint("merge")
    )
    seen_users_table.write(
        tagged_df.join(existing_df, user_events_df.columns, "left_anti"),
        WriteMode.APPEND,
        rebalance=False,
    )
    return (
        read_seen_users()
        .where(col("batch_no") == batch_id)
        .groupBy("window_start")
        .agg(count("*").alias("users"))
    )


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
) -> DataFrame:
    """Incrementally update and return event counts and exact distinct user counts per one-hour sliding window.

    An append-only table tracks the users seen in each window, so each batch adds only users new to that window.
    """
    run = run or Run.trial(spark)
    counts_table = _open_windows_table(
        run, "active_users", "events bigint, users bigint"
    )
    seen_users_table = Table(
        spark, run.path("streams", "active_users", "seen"), folders=("shard",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.select(_window_start("1 hour"), "autor_cpf")
        event_counts_df = materialize(
            events_df.groupBy("window_start").agg(count("*").alias("events"))
        )
        shards = counts_table.shards_of(event_counts_df)
        new_user_counts_df = _record_and_count_new_users(
            seen_users_table,
            events_df.dropna().select("*", counts_table.shard),
            event_counts_df,
            shards,
            batch_id,
        )
        counts_table.replace(
            shards,
            _sum_counts(
                union_all(
                    [counts_table.read(shards), event_counts_df, new_user_counts_df]
                )
            ),
            batch_id,
        )

    process_available_batches(
        run,
        "active_users",
        open_stream(run, "active_users", data_dir, "usage_events", deliveries),
        process_batch,
    )
    return counts_table.read()
