"""Resolve full file paths for a shared drive whose API lists only one folder's children at a time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit

from wardlake.clock import TRIAL_RUN_TIME, resolve_date
from wardlake.functions import json
from wardlake.functions.dates import parse_iso_timestamp
from wardlake.operators.graphs import find_simple_paths
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.session import materialize
from wardlake.sources.files import modified_between
from wardlake.sources.responses import is_successful, read_feed, with_parsed_document


def build_folder_edges(responses: DataFrame) -> DataFrame:
    """Return non-trashed entries as edges from parent folder (``source``) to entry ID (``target``) with a ``label``."""
    raw_entries = with_parsed_document(responses.where(is_successful())).select(
        col("endpoint").alias("source"),
        explode(json.elements("document", "$.files")).alias("entry"),
    )
    entries = with_columns_evaluated_once(
        raw_entries.where(~json.is_true("entry", "$.trashed")),
        target=json.text("entry", "$.id"),
        label=json.text("entry", "$.name"),
        is_folder=json.text("entry", "$.mimeType").eqNullSafe("folder"),
        modified_at=parse_iso_timestamp(json.text("entry", "$.modifiedTime")),
    )
    return entries.drop("entry").dropna(subset=["target", "label"])


def drive_tree_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str = "root",
    first: str | date = "M-0",
    last: str | date = "D-0",
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Return every path from the root to a file modified within a UTC date range, along with its folder depth.

    Only folders are traversed; files, which make up most of the entries, are joined once at the end.
    """
    in_date_range = modified_between(
        resolve_date(first, now.date()), resolve_date(last, now.date())
    )
    edges = build_folder_edges(read_feed(spark, data_dir, "drive")).where(
        col("is_folder") | in_date_range
    )
    edges = materialize(edges.drop("modified_at").distinct())
    root_df = spark.range(1, numPartitions=1).select(
        lit(root).alias("node"), lit(root).alias("path")
    )
    return (
        find_simple_paths(root_df, edges.where("is_folder"))
        .join(edges.where(~col("is_folder")), col("node") == col("source"))
        .groupBy(
            col("target").alias("file_id"),
            concat_ws("/", "path", "label").alias("relative_path"),
        )
        .agg(F.min("depth").alias("depth"))
    )
