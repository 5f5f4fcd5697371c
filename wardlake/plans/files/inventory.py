"""List landed files and partition them into folders by date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    lit,
    octet_length,
    regexp_extract,
    right,
    sha1,
    when,
)

from wardlake.clock import TRIAL_RUN_TIME, resolve_date
from wardlake.functions import paths
from wardlake.functions.dates import parse_iso_date
from wardlake.functions.humanize import size_label
from wardlake.run import Run
from wardlake.sinks.files import write_files
from wardlake.sinks.tables import day_folder, month_folder
from wardlake.sources.files import (
    landed_files,
    matches_glob,
    modified_between,
    repartition_files,
)

# File names are limited to 255 bytes, of which the SHA-1 prefix and its dash use 41.
MAX_NAME_BYTES = 255 - 41


def describe_files(listing: DataFrame) -> DataFrame:
    """Return each file's path components and human-readable size without reading its contents."""
    path_functions = (
        paths.bucket,
        paths.folder,
        paths.file_name,
        paths.stem,
        paths.extension,
    )
    return listing.select(
        "file_path",
        *(func("file_path").alias(func.__name__) for func in path_functions),
        "size_bytes",
        size_label(col("size_bytes")).alias("size_label"),
    )


def file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    pattern: str = "*",
    first: str | date = "Y-0",
    last: str | date = "D-0",
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """List the files in a folder that match a glob, such as ``*.csv``, and were modified within a UTC date range.

    Each row includes the path components and a human-readable size. File contents are not read.
    """
    in_date_range = modified_between(
        resolve_date(first, now.date()), resolve_date(last, now.date())
    )
    return describe_files(
        landed_files(spark, data_dir, folder).where(
            in_date_range & matches_glob(col("file_path"), pattern)
        )
    )


def partition_folder(path: Column, level: str, day: date | None = None) -> Column:
    """Return the day or month partition folder for ``day``, defaulting to the first date in the path, if valid."""
    if level == "day":
        path_date = regexp_extract(path, r"\d{4}-\d\d-\d\d", 0)
        format_folder = day_folder
    elif level == "month":
        path_date = concat(regexp_extract(path, r"\d{4}-\d\d", 0), lit("-01"))
        format_folder = month_folder
    else:
        raise ValueError(f"The level must be 'day' or 'month', not {level!r}")
    return format_folder(
        (lit(day) if day else parse_iso_date(path_date)).cast("string")
    )


def files_partition_by_name(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    levels: Sequence[str] = ("day", "month"),
    day: str | date | None = None,
    suffix: str = ".csv",
) -> DataFrame:
    """Copy files into day or month partitions by the date in their path, or by ``day``, and log files without a date.

    Target names are prefixed with a hash of the source path to avoid collisions. Names that would then exceed
    the length limit are truncated from the left.
    """
    run = run or Run.trial(spark)
    path, day = col("file_path"), day and resolve_date(day, run.today)
    files = repartition_files(
        landed_files(spark, data_dir).where(path.endswith(suffix))
    )
    folders = create_map(
        *(
            part
            for level in levels
            for part in (lit(level), partition_folder(path, level, day))
        )
    )
    files_to_copy = files.dropna("all", subset=["payload", "location"]).select(
        path, explode(folders).alias("level", "partition_folder"), "payload", "location"
    )
    slash, name = lit("/"), paths.file_name(path)
    truncated_name = when(octet_length(name) <= MAX_NAME_BYTES, name).otherwise(
        right(name, lit(MAX_NAME_BYTES // 4))
    )
    target_path = concat(
        "level", slash, "partition_folder", slash, sha1(path), lit("-"), truncated_name
    )
    copied = write_files(
        files_to_copy.withColumn("target_path", target_path), run.path("partitioned")
    )

    problem = when(col("partition_folder").isNull(), "no date in the path").otherwise(
        col("write_error")
    )
    run.log(
        "files_not_placed",
        copied.select(path, "level", problem.alias("problem")).dropna(),
    )
    return copied.select(
        path, "level", "partition_folder", problem.isNull().alias("placed")
    )
