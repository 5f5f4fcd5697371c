"""Staging table maintenance: compact the small files left by appends, and restore earlier versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
)
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.clock import resolve_date
from wardlake.operators.compare import checksum
from wardlake.operators.joins import SizedDataFrame, checkpoint_with_size
from wardlake.operators.rows import create_small_df, union_all
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sinks.tables import DAY, WriteMode, Table
from wardlake.sinks.versions import (
    ConcurrentWriteError,
    Partitions,
    parse_partition_values,
)

MAX_FILE_ROWS = 500_000
RESULT_SCHEMA = """
    partition_folder string, rewritten boolean, files_before bigint, files_after bigint, row_count bigint"""


class CompactionResult(NamedTuple):
    partition_folder: str
    rewritten: bool
    files_before: int
    files_after: int
    row_count: int


def _infer_merged_schema(table: Table, partitions: Partitions) -> StructType:
    """Merge the schemas of all files. Partition columns are typed as strings, so a month stays ``05``."""
    data_schema = union_all(
        scan.drop(*table.folders) for scan in table.scans(partitions)
    ).schema
    return StructType(
        [*data_schema, *(StructField(name, StringType()) for name in table.folders)]
    )


def _read_with_file_positions(
    table: Table, partitions: Partitions, schema: StructType
) -> DataFrame:
    """Read rows with their file path (``_file``) and row index (``_place``). A mismatched CSV header is an error."""
    file_path = col("_metadata.file_path")
    scans = table.scans(partitions, schema, enforceSchema=False)
    if not table.csv_separator:
        return union_all(
            scan.withColumns({"_file": file_path, "_place": col("_metadata.row_index")})
            for scan in scans
        )
    df = union_all(
        scan.withColumns({"_file": file_path, "_place": monotonically_increasing_id()})
        for scan in scans
    )
    return df.withColumn(
        "_place", row_number().over(Window.partitionBy("_file").orderBy("_place")) - 1
    )


def _files(table: Table, partitions: Partitions, schema: StructType) -> DataFrame:
    """Return each data file's row count (``_rows``) and starting row offset within its partition (``_earlier``)."""
    file_counts = (
        _read_with_file_positions(table, partitions, schema)
        .groupBy(*table.folders, "_file")
        .agg(count("*").alias("_rows"))
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy(*table.folders).orderBy("_file")
    )
    return file_counts.withColumn("_earlier", running_total - col("_rows"))


def _count_files_and_rows(
    file_stats: DataFrame, table: Table, partitions: Partitions
) -> dict[str, tuple[int, int]]:
    """Return the file count and row count of each non-empty partition."""
    partition_by_values = {
        parse_partition_values(partition): partition for partition in partitions
    }
    totals = (
        file_stats.groupBy(*table.folders).agg(count("*"), F.sum("_rows")).collect()
    )
    return {
        partition_by_values[tuple(values)]: (file_count, row_count)
        for *values, file_count, row_count in totals
    }


def _rewrite_partitions(
    table: Table,
    partitions: Partitions,
    schema: StructType,
    file_stats: SizedDataFrame,
    max_rows: int,
) -> Table:
    """Rewrite partitions to a draft table using as few files as possible, and verify the result by checksum.

    A row's index within its partition is its file's offset plus its index in that file. This splits a partition into
    files of exact row counts without a sort, and lets each file be written by a separate task.
    """
    df = _read_with_file_positions(table, partitions, schema)
    with_offsets_df = df.join(file_stats.join_side.select("_file", "_earlier"), "_file")
    repartitioned_df = with_offsets_df.repartition(
        *table.folders, expr(f"(_earlier + _place) div {max_rows}")
    )
    draft = replace(table.draft(), max_file_rows=max_rows)
    draft.write(repartitioned_df.to(schema), WriteMode.APPEND, rebalance=False)
    source_checksum, draft_checksum = run_concurrently(
        table.spark,
        lambda: checksum(df.to(schema)),
        lambda: checksum(draft.read(schema)),
    )
    if source_checksum != draft_checksum:
        raise ConcurrentWriteError(
            f"The rows of {table.path} changed while its files were being merged"
        )
    return draft


def compact_table(
    table: Table, max_rows: int = MAX_FILE_ROWS, since: date | None = None
) -> list[CompactionResult]:
    """Compact only the daily partitions that have more files than needed at ``max_rows`` rows per file.

    All rewritten partitions are published atomically, and their old files remain part of the table until then.
    Concurrent appends are preserved. If one of the partitions is concurrently overwritten, nothing is published.
    """
    if max_rows < 1:
        raise ValueError("A file must be allowed at least one row")
    if not (existing_partitions := table.partitions()):
        return []
    table = replace(
        table,
        folders=tuple(
            folder.partition("=")[0]
            for folder in next(iter(existing_partitions)).split("/")
        ),
    )
    if table.folders[-1] != DAY:
        raise ValueError(f"{table.path} is not a table by day")
    partitions = table.history.start().partitions
    partitions = {
        part: writes
        for part, writes in partitions.items()
        if not since or (parse_partition_values(part)[-1] or "") >= str(since)
    }
    if not partitions:
        return []

    schema = _infer_merged_schema(table, partitions)
    file_stats = checkpoint_with_size(_files(table, partitions, schema))
    before, after = _count_files_and_rows(file_stats.rows, table, partitions), {}
    if to_compact := {
        part: partitions[part]
        for part, (file_count, row_count) in before.items()
        if file_count > -(-row_count // max_rows)
    }:
        draft = _rewrite_partitions(table, to_compact, schema, file_stats, max_rows)
        after = _count_files_and_rows(
            _files(draft, draft.partitions(), schema), table, to_compact
        )
        table.swap(draft, to_compact)
    return [
        CompactionResult(
            part,
            part in to_compact,
            file_count,
            *after.get(part, (file_count, row_count)),
        )
        for part, (file_count, row_count) in before.items()
    ]


def staging_table_compact(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table: str,
    dataset: str = "databases",
    max_rows: int = MAX_FILE_ROWS,
    since: str | date | None = None,
    csv_separator: str | None = None,
) -> DataFrame:
    """Compact a staging table's small files, optionally from a given date; log and return one result per partition.

    Values and partition assignments are unchanged. Old files stay in storage until ``lake_expiry_plan`` lists them.
    """
    run = run or Run.trial(spark)
    staging_table = run.table(dataset, table, csv_separator=csv_separator)
    results = compact_table(
        staging_table, max_rows, resolve_date(since, run.today) if since else None
    )
    partition_date = substring_index("partition_folder", "=", -1).try_cast("date")
    report = create_small_df(spark, results, RESULT_SCHEMA)
    report = report.withColumns(
        {"table_name": lit(f"{dataset}.{table}"), "day": partition_date}
    )
    return run.append(run.table("logs", "compactions"), report)


def table_restore(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table: str,
    dataset: str = "databases",
    version: int | None = None,
) -> DataFrame:
    """Return a lake table's version history, first restoring ``version`` as the latest version if it is given.

    No data is copied and intermediate versions are retained, so a restore can itself be rolled back.
    """
    history = (run or Run.trial(spark)).table(dataset, table).history
    if version is not None:
        history.restore(version)
    snapshots = map(history.version, history.numbers())
    summaries = (
        (
            snapshot.number,
            len(snapshot.partitions),
            sum(map(len, snapshot.partitions.values())),
        )
        for snapshot in snapshots
    )
    return create_small_df(spark, summaries, "version int, partitions int, folders int")
