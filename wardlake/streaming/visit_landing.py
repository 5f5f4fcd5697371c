"""Ingest overlapping deliveries of visit versions into the landing table, writing each version exactly once.

Spark's state store deduplicates recently arrived versions. Duplicates always fall on the same day, so if a day's first
row arrived within the state retention period, every row emitted for that day is new. Only rows for older days are
checked against the stored table, and a batch with no such rows skips that read.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from wardlake.operators.rows import union_all
from wardlake.run import Run
from wardlake.sinks.tables import DAY, WriteMode, Table, with_date_partitions
from wardlake.sinks.versions import parse_partition_values
from wardlake.streaming.deliveries import (
    ARRIVAL_COLUMN,
    computed_once,
    process_available_batches,
    open_stream,
    get_stream_id,
    with_arrival_watermark,
)

STREAM_NAME = "visit_versions"
# Loads use a three-day lookback, so duplicates of a version arrive within four days.
STATE_RETENTION_HOURS = 96


def _drop_existing_versions(
    batch: DataFrame, table: Table, days: Collection[str]
) -> DataFrame:
    """Drop versions already stored for ``days``. Only those days' ids are read, and only their rows are shuffled."""
    needs_lookup = coalesce(col(DAY).isin(*days), lit(None in days))
    partitions = {
        partition: writes
        for partition, writes in table.partitions().items()
        if parse_partition_values(partition)[-1] in days
    }
    existing_ids = union_all(
        scan.select("row_id")
        for scan in table.scans(partitions, batch.select("row_id").schema)
    )
    min_id, max_id = (
        batch.where(needs_lookup).agg(F.min("row_id"), F.max("row_id")).first()
    )
    new_versions = batch.where(needs_lookup).join(
        existing_ids.where(col("row_id").between(min_id, max_id)), "row_id", "left_anti"
    )
    return batch.where(~needs_lookup).unionByName(new_versions)


def append_new_versions(
    table: Table, batch: DataFrame, stream_id: str, batch_id: int, retention: timedelta
) -> None:
    """Append a batch already deduplicated by the state store, skipping it if it was previously committed.

    The table version's metadata records the batch id and each day's first arrival time. A commit by any other writer
    discards that metadata, in which case all stored days are treated as expired and checked against the table.
    """
    version = table.history.start()
    metadata = (
        version.notes
        if version.notes.get("stream") == stream_id
        else {"batch_no": -1, "first_arrivals": []}
    )
    arrivals_by_day = dict(
        batch.groupBy(DAY).agg(unix_micros(F.min(ARRIVAL_COLUMN)) / 1e6).collect()
    )
    if batch_id <= metadata["batch_no"] or not arrivals_by_day:
        return
    retention_cutoff = max(arrivals_by_day.values()) - retention.total_seconds()
    retained_arrivals = {
        day: arrived_at
        for day, arrived_at in metadata["first_arrivals"]
        if arrived_at > retention_cutoff
    }
    stored_days = {
        parse_partition_values(partition)[-1] for partition in version.partitions
    }
    rows = batch.drop(ARRIVAL_COLUMN)
    if expired_days := stored_days.intersection(arrivals_by_day).difference(
        retained_arrivals
    ):
        rows = _drop_existing_versions(rows, table, expired_days)
    retained_arrivals |= {
        day: arrived_at
        for day, arrived_at in arrivals_by_day.items()
        if day not in stored_days
    }
    metadata = {
        "stream": stream_id,
        "batch_no": batch_id,
        "first_arrivals": list(retained_arrivals.items()),
    }
    table.write(rows, WriteMode.APPEND, notes=metadata)


def stream_visits_landing(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
    memory_hours: float = STATE_RETENTION_HOURS,
) -> DataFrame:
    """Stream visit versions into ``landing/visits``, partitioned by day, dropping duplicates however late they arrive.

    ``deliveries`` is a folder of incoming Parquet files. If omitted, the stored raw table is replayed. The state
    store retains each version id for at least ``memory_hours``; this setting does not affect the results.
    """
    run, retention = run or Run.trial(spark), timedelta(hours=memory_hours)
    stream = open_stream(run, STREAM_NAME, data_dir, "visit_records", deliveries)
    versions = with_date_partitions(
        stream.withColumnRenamed("id", "gid"), col("created_at")
    )
    table = run.table("landing", "visits")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as rows:
            # Ids stored under a shorter retention are evicted sooner, so the retention is part of the stream id.
            append_new_versions(
                table,
                rows,
                f"{get_stream_id(run, STREAM_NAME)} {retention}",
                batch_id,
                retention,
            )

    process_available_batches(
        run,
        STREAM_NAME,
        with_arrival_watermark(versions, retention).dropDuplicatesWithinWatermark(
            ["row_id"]
        ),
        process_batch,
    )
    return table.read(versions.schema).select(
        "row_id",
        "gid",
        "id_cnes",
        "situacao",
        "created_at",
        "received_at",
        col(DAY).cast("date"),
    )
