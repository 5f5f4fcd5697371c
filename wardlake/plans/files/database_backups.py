"""Build restore and retention plans from database backup listings, without executing them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substring_index,
    unix_micros,
    weekday,
    when,
)

from wardlake.functions import paths
from wardlake.functions.dates import timestamp_lit, local_date
from wardlake.functions.text import extract
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sources.files import landed_files

UNIT_BACKUP_PATTERN = r"^([a-z_]+_(\d+))_(\d{8}_\d{6})(?:_old)?\.bak\z"
VACCINE_BACKUP_PATTERN = r"^(vaccine_historic)()_(\d{8}_\d{6})\.bak\z"
DAILY_FOLDER = "mysql/daily/"
WEEKLY_FOLDER = "mysql/weekly/"


def parse_backup_names(listing: DataFrame) -> DataFrame:
    """Parse ``database_name``, ``cnes`` and the timestamp (``taken``) from backup names. Invalid names yield nulls."""
    backup_type = substring_index(substring_index("file_path", "/", 2), "/", -1)
    name = lower(paths.file_name("file_path"))
    is_unit_backup = col("backup_type") == "units"
    backups = with_columns_evaluated_once(
        listing.select("file_path"), backup_type=backup_type, name=name
    )

    def extract_group(group: int) -> Column:
        return when(
            is_unit_backup, extract("name", UNIT_BACKUP_PATTERN, group)
        ).otherwise(extract("name", VACCINE_BACKUP_PATTERN, group))

    backup_time = replace(extract_group(3), lit("_")).cast("long")
    return with_columns_evaluated_once(
        backups,
        database_name=extract_group(1),
        cnes=extract_group(2),
        taken=backup_time,
    ).drop("name")


def restore_plan(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Select each unit's latest backup and the latest vaccine backup, and log the plan and any invalid names.

    Backups are ranked by the timestamp in the file name, as copying changes the modification time. Nothing is restored.
    """
    run = run or Run.trial(spark)
    backups = parse_backup_names(
        landed_files(spark, data_dir, "restore/", "(?:units|vaccine)/.*")
    )
    is_valid = col("taken").isNotNull()
    latest_backups = (
        backups.where(is_valid)
        .groupBy("backup_type", "cnes")
        .agg(F.min(struct(-col("taken"), "file_path", "database_name")).alias("winner"))
        .select("winner.file_path", "backup_type", "cnes", "winner.database_name")
    )

    def log_plan() -> DataFrame:
        plan = with_position(latest_backups, ["backup_type"], ["file_path"])
        return run.append(
            run.table("logs", "restore_plan"),
            plan.withColumn("position", col("position").cast("int")),
        )

    invalid_backups = backups.where(~is_valid).select("file_path", "backup_type")
    plan, _ = run_concurrently(
        spark, log_plan, lambda: run.log("restore_invalid_names", invalid_backups)
    )
    return plan


def evaluate_retention(listing: DataFrame, now: datetime, keep_days: int) -> DataFrame:
    """Flag expired daily dumps and Monday dumps that are missing their weekly copy."""
    path = col("file_path")
    weekly_name = regexp_replace(paths.file_name(path), "^daily", "weekly")
    is_monday = weekday(local_date("modified_at")) == 0
    daily = listing.where(path.startswith(DAILY_FOLDER)).select(
        path,
        (
            unix_micros(timestamp_lit(now)) - unix_micros("modified_at")
            > keep_days * 86_400 * 10**6
        ).alias("expired"),
        when(is_monday, concat(lit(WEEKLY_FOLDER), weekly_name)).alias("weekly_path"),
    )
    weekly = listing.where(path.startswith(WEEKLY_FOLDER)).select(path.alias("copy"))
    # Avoid skew on null join keys: non-Monday dumps join on their own path, which never matches a weekly path.
    joined = daily.join(weekly, coalesce("weekly_path", path) == col("copy"), "left")
    return joined.withColumn(
        "needs_copy", col("weekly_path").isNotNull() & col("copy").isNull()
    ).drop("copy")


def backup_retention_plan(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, keep_days: int = 90
) -> DataFrame:
    """Report which daily database dumps have expired and which still need a weekly copy.

    Monday's dump is retained as the weekly backup. Nothing is copied or deleted.
    """
    run = run or Run.trial(spark)
    plan = evaluate_retention(
        landed_files(spark, data_dir, "mysql/"), run.now, keep_days
    )
    return run.append(run.table("reports", "backup_retention_plan"), plan)
