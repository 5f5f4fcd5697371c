"""Idempotent, incremental loading of source files into staging tables.

Every row stores its source file's path and *stamp* (size and modification time). The table therefore tracks its own
load state, which stays consistent after an interruption, compaction or restore. Files are partitioned by the date in
their path, so a load scans only the partitions of the listed files and rewrites only the directories that contain rows
from a changed file.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    regexp_extract,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardlake.functions.dates import parse_iso_date
from wardlake.operators.joins import SizedDataFrame, checkpoint_with_size
from wardlake.operators.rows import union_all
from wardlake.session import materialize
from wardlake.sinks.tables import (
    DAY_FOLDERS,
    WriteMode,
    Table,
    day_folder,
    create_empty_df,
)
from wardlake.sinks.versions import NULL_FOLDER, WRITE, WRITES, Partitions
from wardlake.sources.files import filter_by_paths

DELIVERY_SCHEMA = StructType().add("file_path", "string").add("file_stamp", "string")
UNDATED_PARTITION = "/".join(f"{name}={NULL_FOLDER}" for name in DAY_FOLDERS)


class IfChanged(Enum):
    """Policy for a file that was already loaded with a different stamp."""

    REPLACE = "replace"
    SKIP = "skip"
    FAIL = "fail"


class FileChangedError(RuntimeError):
    """Raised under ``IfChanged.FAIL`` when a previously loaded file has changed. Nothing is written."""


class FileContents(NamedTuple):
    """Parsed ``rows`` with the ``DELIVERY_SCHEMA`` columns, plus a ``file_path`` and ``error`` per unreadable file."""

    rows: DataFrame
    failures: DataFrame


def _parse_file_date() -> Column:
    return parse_iso_date(regexp_extract("file_path", r"\d{4}-\d\d-\d\d", 0))


def _derive_partition() -> Column:
    return coalesce(
        day_folder(_parse_file_date().cast("string")), lit(UNDATED_PARTITION)
    ).alias("partition")


def _get_loaded_files(table: Table, partitions: Partitions) -> DataFrame:
    """Return the stamp (``held_stamp``), row count (``held_rows``) and ``writes`` per source file in the partitions."""
    data_file_path = col("_metadata.file_path").alias("stored_in")
    scans = [
        scan.select(*DELIVERY_SCHEMA.names, data_file_path)
        for scan in table.scans(partitions, DELIVERY_SCHEMA)
    ]
    df = union_all(
        scans
        or [
            create_empty_df(table.spark, DELIVERY_SCHEMA).withColumn(
                "stored_in", lit("")
            )
        ]
    )
    write_dir = regexp_extract("stored_in", rf"/({WRITES}/{WRITE}=[0-9a-f]{{32}})/", 1)
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy("file_path")
        .agg(
            F.max("file_stamp").alias("held_stamp"),
            F.sum("count").alias("held_rows"),
            collect_set(write_dir).alias("writes"),
        )
    )


def _plan_load(
    listing_df: DataFrame, loaded_df: DataFrame, if_changed: IfChanged
) -> SizedDataFrame:
    """Determine the load action for each listed file."""
    action = (
        when(col("held_stamp").isNull(), "added")
        .when(col("held_stamp") == col("file_stamp"), "unchanged")
        .otherwise("replaced" if if_changed is IfChanged.REPLACE else "skipped")
    )
    rows_before = zeroifnull("held_rows").alias("rows_before")
    joined_df = listing_df.join(loaded_df, "file_path", "left")
    plan = checkpoint_with_size(
        joined_df.select("file_path", action.alias("action"), rows_before, "writes")
    )
    if if_changed is IfChanged.FAIL and (
        changed_file := plan.rows.where(col("action") == "skipped").first()
    ):
        raise FileChangedError(
            f"{changed_file.file_path} has changed since it was loaded"
        )
    return plan


def _copy_retained_rows(
    table: Table, draft: Table, replaced_files: SizedDataFrame
) -> Partitions:
    """Copy the affected directories to the draft, excluding rows from replaced files, and return those directories."""
    writes_by_partition = defaultdict(list)
    for partition, write_dir in (
        replaced_files.rows.select(_derive_partition(), explode("writes"))
        .distinct()
        .collect()
    ):
        writes_by_partition[partition].append(write_dir)
    if writes_by_partition:
        existing_df = union_all(
            scan.drop(*DAY_FOLDERS) for scan in table.scans(writes_by_partition)
        )
        draft.stage(
            existing_df.join(
                replaced_files.join_side.select("file_path"), "file_path", "left_anti"
            ),
            _parse_file_date(),
            WriteMode.APPEND,
        )
    return writes_by_partition


def load_by_file(
    table: Table,
    files_df: DataFrame,
    read_files: Callable[[DataFrame], FileContents],
    if_changed: IfChanged = IfChanged.REPLACE,
) -> DataFrame:
    """Incrementally load a listing of distinct files into a date-partitioned Parquet table.

    Nothing else may add rows to the table. Only new and changed files are passed to ``read_files``. The commit is
    atomic and fails if a concurrent writer has modified a target partition. Rows from files that are no longer listed
    are retained, and files without a valid date in their path go to the null partition.

    Return each listed file with its ``rows_before``, ``rows_after`` and ``action``: ``added``, ``unchanged``,
    ``replaced``, ``skipped``, ``empty`` (a new file with no rows) or ``failed`` (an unreadable file, which has an
    ``error`` and keeps its existing rows). Empty and failed files are not recorded, so the next load retries them.
    """
    if table.csv_separator or table.folders != DAY_FOLDERS:
        raise ValueError(f"{table.path} is not a Parquet table by day")
    files_df = files_df.withColumn(
        "file_stamp", concat_ws("@", "size_bytes", unix_micros("modified_at"))
    )
    listing_df = materialize(files_df.select(*DELIVERY_SCHEMA.names))
    current_partitions = table.history.start().partitions

    def get_partitions(df: DataFrame) -> Partitions:
        return {
            partition: current_partitions.get(partition, [])
            for (partition,) in df.select(_derive_partition()).distinct().collect()
        }

    plan = _plan_load(
        listing_df, _get_loaded_files(table, get_partitions(listing_df)), if_changed
    )
    action = col("action")
    files_to_load = plan.where(action.isin("added", "replaced"))
    draft = table.draft()
    outcomes_df = plan.rows.withColumn("error", lit(None).cast("string"))
    if target_partitions := get_partitions(files_to_load.rows):
        records_df, failures_df = read_files(filter_by_paths(files_df, files_to_load))
        draft.stage(records_df, _parse_file_date(), WriteMode.APPEND)
        statuses = plan.rows.join(failures_df, "file_path", "left")
        statuses = checkpoint_with_size(
            statuses.withColumn(
                "action", when(col("error").isNull(), action).otherwise("failed")
            )
        )
        rewritten = _copy_retained_rows(
            table, draft, statuses.where(action == "replaced")
        )
        outcomes_df = statuses.rows
        if rewritten or draft.partitions():
            table.swap(draft, rewritten, relied_on=target_partitions)

    written_df = _get_loaded_files(draft, draft.partitions()).select(
        "file_path", "held_rows"
    )
    rows_after = when(
        action.isin("added", "replaced"), zeroifnull("held_rows")
    ).otherwise(col("rows_before"))
    return outcomes_df.join(written_df, "file_path", "left").select(
        "file_path",
        when((action == "added") & (rows_after == 0), "empty")
        .otherwise(action)
        .alias("action"),
        "rows_before",
        rows_after.alias("rows_after"),
        "error",
    )
