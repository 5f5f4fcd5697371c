"""Maintain the current state of each visit by upserting batches of visit versions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wardlake.operators.rows import get_latest_records
from wardlake.run import Run
from wardlake.sinks.keyed import KeyedTable
from wardlake.sources.database import TimeWindow
from wardlake.sources.raw import SCHEMAS, read_raw

# Visit IDs are sequential, so a batch mostly touches the few shards that hold the latest ID ranges.
IDS_PER_RANGE = 1_000_000


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each visit, regardless of duplicates, replays or arrival order."""
    return get_latest_records(versions, ["id"], ["created_at", "row_id"])


def merge_visit_batches(run: Run, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert batches of visit versions sequentially into ``current/visits``, and return that table."""
    schema = StructType.fromDDL(SCHEMAS["visit_records"])
    table = KeyedTable(
        run.spark,
        run.path("current", "visits"),
        schema,
        expr(f"id div {IDS_PER_RANGE}"),
    )
    for batch in batches:
        table.merge(batch, newest_versions)
    return table.read()


def current_visits_merge(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    since: str | date | None = None,
) -> DataFrame:
    """Upsert all visit versions, or only those received since a given date, into the current visits table.

    The most recently created version is kept, so late-arriving older versions are ignored and the merge is idempotent.
    """
    run = run or Run.trial(spark)
    versions = read_raw(spark, data_dir, "visit_records")
    if since:
        versions = versions.where(
            TimeWindow.resolve("received_at", run.now, since=since).condition()
        )
    return merge_visit_batches(run, [versions])
