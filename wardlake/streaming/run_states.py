"""Maintain the current state of each scheduled run from a stream of state changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct

from wardlake.plans.monitoring.runs import FAILED_STATES, state_order
from wardlake.run import Run
from wardlake.sinks.keyed import KeyedTable
from wardlake.streaming.deliveries import process_available_batches, open_stream

# Run ids increase monotonically, so a batch mostly affects the few shards that hold the latest id ranges.
IDS_PER_RANGE = 1_000_000


def to_run_summaries(state_changes: DataFrame) -> DataFrame:
    """Convert each state change into a single-event run summary."""
    return state_changes.select(
        "run_id",
        "state_name",
        col("occurrence").alias("first_seen"),
        col("occurrence").alias("last_seen"),
        col("state_name").isin(*FAILED_STATES).alias("ever_failed"),
    )


def combined(summaries: DataFrame) -> DataFrame:
    """Aggregate to one summary per run. Row order and duplicates have no effect, so late rows and replays are safe."""
    return summaries.groupBy("run_id").agg(
        F.max(struct(*state_order("last_seen")))["state_name"].alias("state_name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        bool_or("ever_failed").alias("ever_failed"),
    )


def stream_run_states(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
) -> DataFrame:
    """Upsert state changes into ``current/runs``, one row per run, and return the table.

    A late-arriving change never overwrites a newer state. ``ever_failed`` stays true after a successful retry.
    """
    run = run or Run.trial(spark)
    summaries = to_run_summaries(
        open_stream(run, "run_states", data_dir, "run_states", deliveries)
    )
    runs_table = KeyedTable(
        spark,
        run.path("current", "runs"),
        summaries.schema,
        expr(f"run_id div {IDS_PER_RANGE}"),
    )
    process_available_batches(
        run, "run_states", summaries, lambda batch, _: runs_table.merge(batch, combined)
    )
    return runs_table.read()
