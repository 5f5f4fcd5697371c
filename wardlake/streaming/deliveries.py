"""Helpers for streaming delivered Parquet files and processing all available micro-batches."""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, current_timestamp, lit

from wardlake.run import Run
from wardlake.session import scratch_folder
from wardlake.sources.raw import SCHEMAS, raw_path, read_raw
from wardlake.storage import Folder

FILES_PER_BATCH = 1000
# Minimum number of batches when replaying a stored table, so an interruption loses only part of the work.
REPLAY_BATCHES = 3
# Records a replay's initial file layout. Written only after that layout is complete.
REPLAY_MANIFEST = "replay.json"
ARRIVAL_COLUMN = "arrived_at"


def read_deliveries(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in a folder using a raw table's declared schema.

    Overrides ``maxFileAge``: by default Spark skips files a week older than the newest, which can include moved files.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def _files_per_batch(file_count: int) -> int:
    return min(max(math.ceil(file_count / REPLAY_BATCHES), 1), FILES_PER_BATCH)


def _split_for_replay(df: DataFrame, stream_folder: Folder) -> dict:
    """Copy a table into smaller files if it has too few to batch. Return the source ``files`` and target ``folder``."""
    if len(df.inputFiles()) >= REPLAY_BATCHES:
        return {"files": []}
    row_count, files = df.agg(count("*"), collect_set("_metadata.file_path")).first()
    folder = f"replay-{uuid.uuid4().hex}"
    num_splits = REPLAY_BATCHES * df.sparkSession.sparkContext.defaultParallelism
    df.write.option("maxRecordsPerFile", math.ceil(row_count / num_splits)).parquet(
        stream_folder.location(folder)
    )
    return {"files": files, "folder": folder}


def open_stream(
    run: Run,
    stream_name: str,
    data_dir: str,
    table: str,
    deliveries: str | None,
    predicate: Column | None = None,
) -> DataFrame:
    """Stream rows matching ``predicate`` from ``deliveries``, or replay the raw table in batches if no folder is given.

    A replay always includes the table's own path, so each restart picks up newly added files. If the table had too few
    files on the first start, just those files are read from a copy split into smaller files.
    """
    spark = run.spark
    predicate = lit(True) if predicate is None else predicate
    if deliveries:
        return read_deliveries(spark, deliveries, table).where(predicate)
    stream_folder = Folder(run.path("streams", stream_name))
    raw_df = read_raw(spark, data_dir, table).where(predicate)
    if not stream_folder.has(REPLAY_MANIFEST):
        stream_folder.write(
            REPLAY_MANIFEST,
            json.dumps(_split_for_replay(raw_df, stream_folder)).encode(),
        )
    manifest = json.loads(stream_folder.read(REPLAY_MANIFEST))
    path = raw_path(data_dir, table)
    files = raw_df.inputFiles()
    if list(map(posixpath.basename, files)) == [posixpath.basename(path)]:
        # The table is a single file, which the streaming file source only accepts as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    stream = read_deliveries(spark, path, table, _files_per_batch(len(files)))
    if manifest["files"]:
        files_per_batch = _files_per_batch(len(stream_folder.names(manifest["folder"])))
        replay_stream = read_deliveries(
            spark, stream_folder.location(manifest["folder"]), table, files_per_batch
        )
        stream = stream.where(
            ~col("_metadata.file_path").isin(manifest["files"])
        ).unionByName(replay_stream)
    return stream.where(predicate)


def with_arrival_watermark(stream: DataFrame, retention: timedelta) -> DataFrame:
    """Add the batch timestamp as a watermarked arrival time, which bounds state without treating any row as late.

    Spark checkpoints the timestamp with the batch, so a retried batch gets the same value.
    """
    return stream.withColumn(ARRIVAL_COLUMN, current_timestamp()).withWatermark(
        ARRIVAL_COLUMN, f"{retention.total_seconds()} seconds"
    )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize a batch in scratch storage, so stateful operators run once however often it is read."""
    with scratch_folder(batch.sparkSession, "batch") as scratch_path:
        batch.write.parquet(scratch_path, mode="append")
        yield batch.sparkSession.read.schema(batch.schema).parquet(scratch_path)


def get_stream_id(run: Run, stream_name: str) -> str:
    """Return the query id of a stream that has already started. The id is stable for the life of its checkpoint."""
    return json.loads(
        Folder(run.path("streams", stream_name, "progress")).read("metadata")
    )["id"]


def process_available_batches(
    run: Run,
    stream_name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all batches available since the last checkpoint, then stop.

    An interrupted batch is retried with the same batch id, so ``batch_handler`` must be idempotent.
    """
    writer = (
        stream.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", run.path("streams", stream_name, "progress")
    ).start()
    query.awaitTermination()
    if any(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ):
        raise RuntimeError(
            f"The clock went back by more than the memory of the stream {stream_name}, which dropped rows"
        )
