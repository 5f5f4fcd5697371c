"""Identify expired data lake folders for a retention policy to remove. The library never deletes them itself."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    from_json,
    lag,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from wardlake.clock import TRIAL_RUN_TIME
from wardlake.functions.dates import timestamp_lit
from wardlake.operators.rows import get_latest_records, union_all
from wardlake.sinks.keyed import COMMIT_FILE_PATTERN, SHARD_FOLDER_PATTERN
from wardlake.sinks.versions import VERSIONS, WRITE, WRITES
from wardlake.sources.files import list_files_recursive, with_payload

# Match a table's version files and data folders. Both patterns capture the table's root path.
VERSION_FILE_PATTERN = rf"^(.+)/{VERSIONS}/\d{{12}}\.json\z"
DATA_FOLDER_PATTERN = (
    rf"^(.+?)(?:/{WRITES}/{WRITE}=[0-9a-f]{{32}}(?:/.*)?|(?:/[^/]+=[^/]*)*)\z"
)


def _build_file_aggregates() -> list[Column]:
    return [
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("written"),
    ]


def _summarize_folders(files: DataFrame, pattern: str) -> DataFrame:
    """Aggregate file statistics for each folder matching ``pattern``, whose first group captures the ``table`` path."""
    prefix_pattern = rf"^({pattern})/"
    folder, table = (
        regexp_extract("file_path", prefix_pattern, group) for group in (1, 2)
    )
    grouped = files.where(col("file_path").rlike(prefix_pattern)).groupBy(
        folder.alias("folder"), table.alias("table")
    )
    return grouped.agg(*_build_file_aggregates())


def _find_shards_in_use(files: DataFrame, cutoff: Column) -> DataFrame:
    """Return the ``folder`` of each shard referenced by its keyed table at any time since ``cutoff``."""
    commits = files.where(col("file_path").rlike(COMMIT_FILE_PATTERN))
    commits = commits.withColumn(
        "table", regexp_extract("file_path", COMMIT_FILE_PATTERN, 1)
    )
    is_recent = col("modified_at") >= cutoff
    retained_commits = commits.where(is_recent).unionByName(
        get_latest_records(commits.where(~is_recent), ["table"], ["file_path"])
    )
    # Fail the job on an unreadable commit; otherwise all of its shards would be reported as unused.
    shards = from_json(col("payload").cast("string"), "map<string,string>")
    parse_error = raise_error(concat(lit("Unreadable commit: "), "file_path"))
    referenced_shards = with_payload(retained_commits).select(
        "table", explode(coalesce(shards, parse_error)).alias("shard", "merge")
    )
    return referenced_shards.select(
        format_string("%s/data/%s/shard=%s", "table", "merge", "shard").alias("folder")
    )


def _find_published_folders(files: DataFrame, cutoff: Column) -> DataFrame:
    """Return each ``folder`` referenced by a table version, flagged as ``needed`` if any such version is retained.

    A version is retained if it was current at any time since ``cutoff`` or is one of the table's two latest versions.
    """
    version_window = Window.partitionBy("table").orderBy(desc("file_path"))
    is_retained = (row_number().over(version_window) <= 2) | (
        lag("modified_at").over(version_window) >= cutoff
    )
    versions = files.withColumn(
        "table", regexp_extract("file_path", VERSION_FILE_PATTERN, 1)
    ).where(col("table") != "")
    partitions = from_json(
        col("payload").cast("string"), "partitions map<string,array<string>>"
    )["partitions"]
    parse_error = raise_error(concat(lit("Unreadable version: "), "file_path"))
    referenced_partitions = with_payload(
        versions.withColumn("needed", is_retained)
    ).select(
        "table",
        "needed",
        explode(coalesce(partitions, parse_error)).alias("partition", "writes"),
    )
    folder = concat_ws(
        "/", "table", *(nullif(col(name), lit("")) for name in ("write", "partition"))
    )
    grouped = referenced_partitions.withColumn("write", explode("writes")).groupBy(
        folder.alias("folder")
    )
    return grouped.agg(bool_or("needed").alias("needed"))


def _find_unreferenced_data(files: DataFrame, cutoff: Column) -> DataFrame:
    """Return data folders that no retained version references, with the ``reason``.

    Files directly under a table's root folder are listed individually, because the root must not be deleted.
    """
    data_files = files.where(~col("file_path").rlike(r"(?:^|/)[._][^/]*\z"))
    data_files = data_files.withColumn(
        "folder", regexp_replace("file_path", r"/[^/]*\z", "")
    )
    joined = data_files.join(_find_published_folders(files, cutoff), "folder", "left")
    is_unpublished = col("needed").isNull() & col("folder").contains(
        f"/{WRITES}/{WRITE}="
    )
    reason = when(is_unpublished, "unpublished draft").when(
        ~col("needed"), "replaced contents"
    )
    is_table_root = col("folder") == regexp_extract("folder", DATA_FOLDER_PATTERN, 1)
    path = when(is_table_root, col("file_path")).otherwise(col("folder"))
    return (
        joined.where(reason.isNotNull())
        .groupBy(path.alias("folder"), reason.alias("reason"))
        .agg(*_build_file_aggregates())
    )


def lake_expiry_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = TRIAL_RUN_TIME,
    keep_days: float = 7,
) -> DataFrame:
    """List the folders that a retention policy may delete from the lake rooted at ``data_dir``.

    Includes shards and overwritten data that no table has referenced for ``keep_days``, and unpublished writes older
    than that. Each table's previous version is retained for rollback. This job is read-only.
    """
    files = list_files_recursive(spark, data_dir)
    cutoff = timestamp_lit(now - timedelta(days=keep_days))
    unused_shards = _summarize_folders(files, SHARD_FOLDER_PATTERN).join(
        _find_shards_in_use(files, cutoff), "folder", "left_anti"
    )
    candidates = union_all(
        [
            unused_shards.withColumn("reason", lit("superseded shard")),
            _find_unreferenced_data(files, cutoff),
        ]
    )
    return candidates.where(col("written") < cutoff).select(
        "folder", "reason", "files", "size_bytes", "written"
    )
