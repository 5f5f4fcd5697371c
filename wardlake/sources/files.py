"""Read files as rows of ``file_path``, ``size_bytes``, ``modified_at`` and ``payload``.

Landed files are either rows of the ``landed_files`` table or files in storage under ``<data_dir>/landed_files/``. Files
in storage are only listed: their payload is null, and readers fetch content on demand from each file's ``location``.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, timedelta
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    sha2,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake import storage
from wardlake.clock import start_of_day, resolve_date
from wardlake.functions.arrays import offsets
from wardlake.functions.dates import timestamp_lit
from wardlake.operators.joins import SizedDataFrame, filter_by_keys
from wardlake.operators.rows import create_small_df, repartition_if_few_files, union_all
from wardlake.session import materialize
from wardlake.sinks.files import write_files
from wardlake.sources.raw import read_raw

CONTENT_COLUMNS = ("size_bytes", "location", "payload")
BLOCK_BYTES = 2**20
# Target minimum and maximum bytes per task for byte-range reads.
TASK_BYTES_RANGE = (2**17, 2**26)
# Maximum total size of a selected-paths DataFrame to inline as an IN filter.
FILTER_BYTES = 2**22
ENTRY_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, is_folder boolean"
)


def landed_files(
    spark: SparkSession, data_dir: str, folder: str = "", pattern: str | None = None
) -> DataFrame:
    """Return landed files whose path starts with ``folder`` and whose remainder fully matches the regex ``pattern``."""
    landing_zone = storage.qualify_path(spark, f"{data_dir}/landed_files")
    if storage.Folder(landing_zone).entries():
        files = list_files_recursive(spark, landing_zone, folder.rpartition("/")[0])
    else:
        files = read_raw(spark, data_dir, "landed_files")
    files = files.where(col("file_path").startswith(folder))
    return (
        files.where(col("file_path").rlike(rf"(?s)^\Q{folder}\E(?:{pattern})\z"))
        if pattern
        else files
    )


def _estimate_num_tasks(spark: SparkSession, total_bytes: int) -> int:
    max_tasks, min_tasks = (
        total_bytes // bytes_per_task + 1 for bytes_per_task in TASK_BYTES_RANGE
    )
    return max(min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism))


def list_files_recursive(
    spark: SparkSession, root: str, subfolder: str = ""
) -> DataFrame:
    """List all files under ``subfolder``, including empty and hidden ones, without opening them.

    Paths are relative to ``root``. The listing runs breadth-first on the executors.
    """
    root_folder = storage.Folder(storage.qualify_path(spark, root))

    def list_entries(folder: str) -> Iterator[tuple]:
        for entry in root_folder.entries(folder):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield posixpath.join(
                    folder, entry.base_name
                ), entry.size, entry.mtime, not entry.is_file

    folders = create_small_df(spark, [(subfolder,)], "folder string")
    num_pending = 1
    levels = []
    total_bytes = 0
    while num_pending:
        repartitioned = folders.repartition(
            min(num_pending, spark.sparkContext.defaultParallelism)
        )
        observation = Observation()
        metrics = count_if("is_folder").alias("folders"), zeroifnull(
            F.sum("size_bytes")
        ).alias("bytes")
        levels.append(
            materialize(
                fetch_from_storage(
                    repartitioned, ["folder"], list_entries, ENTRY_SCHEMA
                ).observe(observation, *metrics)
            )
        )
        folders = levels[-1].where("is_folder").select(col("file_path").alias("folder"))
        num_pending = observation.get["folders"]
        total_bytes = total_bytes + observation.get["bytes"]
    files = union_all(levels).where(~col("is_folder")).drop("is_folder")
    files_with_location = files.withColumn(
        "location", concat(lit(f"{root_folder.root}/"), "file_path")
    )
    return with_content_columns(
        files_with_location.repartition(_estimate_num_tasks(spark, total_bytes))
    )


def modified_between(start_date: date, end_date: date) -> Column:
    """Return a pushdown-friendly predicate for files modified within an inclusive UTC date range."""
    start, end = (
        timestamp_lit(start_of_day(day), "UTC")
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (col("modified_at") >= start) & (col("modified_at") < end)


def matches_glob(path: Column, glob: str) -> Column:
    """Check whether a path matches a glob, where ``*`` matches any text and ``?`` any single character."""
    return path.like(
        re.sub(r"[%_\\]", r"\\\g<0>", glob).replace("*", "%").replace("?", "_")
    )


def filter_files(
    files: DataFrame, glob: str, since: str | date | None, today: date
) -> DataFrame:
    """Keep files whose path matches ``glob`` and, if ``since`` is set, that were modified on or after that UTC date."""
    if glob != "*":
        files = files.where(matches_glob(col("file_path"), glob))
    return (
        files.where(
            col("modified_at")
            >= timestamp_lit(start_of_day(resolve_date(since, today)), "UTC")
        )
        if since
        else files
    )


def filter_by_paths(files: DataFrame, selected_paths: SizedDataFrame) -> DataFrame:
    """Filter files by ``file_path``. A short path list is pushed down so the scan can skip other payloads."""
    if not selected_paths.is_small or selected_paths.size_bytes > FILTER_BYTES:
        return filter_by_keys(files, selected_paths, "file_path")
    path_literals = [
        f"string(x'{hex_path}')"
        for (hex_path,) in selected_paths.rows.select(F.hex("file_path")).collect()
    ]
    return files.where(f"file_path in ({', '.join(path_literals) or 'null'})")


def with_content_columns(files: DataFrame) -> DataFrame:
    """Add ``location`` and ``payload`` as null columns if missing. At least one of the two is null for each file."""
    defaults = {
        "location": lit(None).cast("string"),
        "payload": lit(None).cast("binary"),
    }
    return files.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in files.columns
        }
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Balance files across tasks and apply ``with_content_columns``. Listings are already partitioned based on size."""
    return with_content_columns(
        files
        if "location" in files.columns
        else repartition_if_few_files(files, "file_path")
    )


def spill_to_storage(files: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``location``, writing inline payloads to ``scratch_dir`` first."""
    if "location" in files.columns:
        return files.select("file_path", "size_bytes", "location")
    files_to_write = files.dropna(subset="payload").withColumn(
        "target_path", sha2("file_path", 256)
    )
    location = concat(lit(f"{scratch_dir}/"), "target_path")
    return write_files(files_to_write, scratch_dir).select(
        "file_path", "size_bytes", location.alias("location")
    )


def fetch_from_storage(
    df: DataFrame,
    input_columns: Sequence[str],
    fetch: Callable[..., Iterable],
    result_ddl: str,
) -> DataFrame:
    """Call ``fetch`` on each row's ``input_columns`` and replace them with the ``result_ddl`` rows read from storage.

    A batch of small input rows can expand to a lot of data, so results are streamed rather than buffered per batch.
    """
    passthrough_schema = df.drop(*input_columns).schema
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types

    def fetch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_output_batch(
            batch: pa.RecordBatch, results: list[tuple]
        ) -> pa.RecordBatch:
            row_indices, *values = zip(*results)
            passthrough_arrays = [
                batch[name].take(pa.array(row_indices))
                for name in passthrough_schema.names
            ]
            return pa.record_batch(
                [*passthrough_arrays, *map(pa.array, values, arrow_types)],
                passthrough_schema.names + result_schema.names,
            )

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, args in enumerate(batch.select(input_columns).to_pylist()):
                for result in fetch(*args.values()):
                    buffer.append((row_index, *result))
                    buffered_bytes += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (bytes, str))
                    )
                    if buffered_bytes >= BLOCK_BYTES:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return df.mapInArrow(fetch_rows, StructType([*passthrough_schema, *result_schema]))


class Split(NamedTuple):
    """Files split into ``small`` (up to ``share_bytes``) and ``large``, with a task count for the large ones."""

    small: DataFrame
    large: DataFrame | None
    share_bytes: int
    tasks: int


def split_by_size(files: DataFrame, max_bytes: int) -> Split:
    """Separate files that would cause straggler tasks: those exceeding the average bytes per core or ``max_bytes``."""

    def fetch_size(location: str) -> Iterator[tuple]:
        with storage.open_file(location) as file:
            yield location, file.size()

    if "size_bytes" not in files.columns and "location" in files.columns:
        files = materialize(
            fetch_from_storage(
                files, ["location"], fetch_size, "location string, size_bytes bigint"
            )
        )
    size = (
        col("size_bytes")
        if "size_bytes" in files.columns
        else zeroifnull(F.length("payload"))
    )
    total_bytes, largest_bytes = files.agg(F.sum(size), F.max(size)).fillna(0).first()
    threshold = min(
        max(
            total_bytes // files.sparkSession.sparkContext.defaultParallelism,
            TASK_BYTES_RANGE[0],
        ),
        max_bytes,
    )
    if largest_bytes <= threshold:
        return Split(files, None, threshold, 0)
    small_files = files.where((size <= threshold) | size.isNull())
    return Split(
        small_files,
        files.where(size > threshold),
        threshold,
        _estimate_num_tasks(files.sparkSession, total_bytes),
    )


def split_into_chunks(
    files: DataFrame, splitter: Callable[[BinaryIO], Iterable[tuple[int, bytes]]]
) -> DataFrame:
    """Split files into chunks, each with a ``payload`` and a ``rows_before`` offset.

    Files in storage are split while streaming, so they can be any size. An inline payload becomes a single chunk.
    """
    if "location" not in files.columns:
        return files.withColumn("rows_before", lit(0).cast("long"))

    def read_chunks(location: str) -> Iterator[tuple[int, bytes]]:
        with storage.open_file(location) as stream:
            yield from splitter(stream)

    return fetch_from_storage(
        files.drop("payload"),
        ["location"],
        read_chunks,
        "rows_before bigint, payload binary",
    )


def with_payload(files: DataFrame) -> DataFrame:
    """Load each file's full content into ``payload``. Intended for files known to be small."""
    return split_into_chunks(files, lambda stream: [(0, stream.read())]).drop(
        "rows_before"
    )


def resolve_locations(listing: DataFrame, root: str, path_column: str) -> DataFrame:
    """Replace a column of paths relative to ``root`` with each file's full ``location``.

    The listing is tiny compared to the files it references, so it is repartitioned to parallelize the reads.
    """
    repartitioned = listing.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, path_column
    )
    return repartitioned.withColumn(
        "location", concat(lit(f"{root}/"), path_column)
    ).drop(path_column)


def read_exactly(file: pa.NativeFile, offset: int, length: int) -> bytes:
    return file.read_at(length, offset)


def read_blocks(
    files: DataFrame,
    block_bytes: Column,
    read: Callable[[pa.NativeFile, int, int], bytes] = read_exactly,
    skipped_bytes: Column | int = 0,
) -> DataFrame:
    """Read files of any size as rows of ``offset`` and ``block``, replacing ``location`` and ``size_bytes``.

    Only the byte ranges are shuffled. Each task fetches its own, so a large file is read in parallel by the cluster.
    A small file may have an inline ``payload`` instead of a location. Sizes and offsets exclude ``skipped_bytes``.
    """
    num_tasks = _estimate_num_tasks(
        files.sparkSession, files.agg(F.sum("size_bytes")).first()[0] or 0
    )
    ranges = (
        with_content_columns(files)
        .withColumn("offset", explode(offsets(col("size_bytes"), block_bytes)))
        .withColumn("start", col("offset") + skipped_bytes)
        .withColumn("length", least(block_bytes, col("size_bytes") - col("offset")))
        .drop("size_bytes")
        .repartition(num_tasks)
    )

    def fetch_block(
        location: str | None, payload: bytes | None, offset: int, length: int
    ) -> Iterator[tuple]:
        with storage.open_content(location, payload) as file:
            yield (read(file, offset, length),)

    return fetch_from_storage(
        ranges, ["location", "payload", "start", "length"], fetch_block, "block binary"
    )
