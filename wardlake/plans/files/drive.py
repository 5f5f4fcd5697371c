"""Copy files from a shared drive to the lake, extracting ZIP archives in place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from wardlake.clock import resolve_date
from wardlake.functions.text import fill_null
from wardlake.run import Run
from wardlake.session import scratch_folder
from wardlake.sinks.files import write_files
from wardlake.sources.archives import make_spill_extractor, extract_zip_members
from wardlake.sources.files import landed_files, modified_between, repartition_files

# Members above this size spill to scratch storage so they do not have to fit in a row.
INLINE_BYTES = 16 * 2**20


def expand_archives(files: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per plain file or archive member, with its ``target_path`` or an ``error``.

    Target paths omit the drive's top-level folder. Members are placed in the same folder as their archive.
    """
    is_archive = col("file_path").rlike(r"(?i)\.zip\z")
    relative_path = regexp_replace("file_path", "^[^/]*/", "")
    plain_files = repartition_files(files.where(~is_archive)).select(
        "file_path",
        lit("").alias("member_path"),
        relative_path.alias("target_path"),
        "payload",
        "location",
        when(col("payload").isNull() & col("location").isNull(), "no content").alias(
            "error"
        ),
    )
    extracted = extract_zip_members(
        files.where(is_archive),
        take=make_spill_extractor(scratch_dir, INLINE_BYTES),
        refuse_parent_paths=True,
    )
    member_path = btrim(translate("member_name", "\\", "/"), lit("/"))
    members = extracted.select(
        "file_path",
        fill_null(member_path).alias("member_path"),
        concat(regexp_extract(relative_path, "(?s)^.*/", 0), member_path).alias(
            "target_path"
        ),
        "payload",
        "location",
        "error",
    )
    return plain_files.unionByName(members)


def drive_files_migrate(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    folder: str = "drive/",
    first: str | date = "M-0",
    last: str | date = "D-0",
) -> DataFrame:
    """Copy a folder's files modified within a UTC date range to ``drive/`` in the lake, and log each result.

    ZIP archives are replaced by their members. Each result includes the written file's size and hash for verification.
    """
    run = run or Run.trial(spark)
    in_date_range = modified_between(
        resolve_date(first, run.today), resolve_date(last, run.today)
    )
    with scratch_folder(spark, "unpacked") as scratch_dir:
        contents = expand_archives(
            landed_files(spark, data_dir, folder).where(in_date_range), scratch_dir
        )
        written = write_files(contents, run.path("drive"))
    error = coalesce("error", "write_error")
    results = written.select(
        "file_path",
        "member_path",
        when(error.isNull(), col("target_path")).alias("target_path"),
        when(error.isNull(), "success").otherwise("failed").alias("status"),
        "size_bytes",
        "sha256",
        error.alias("error_message"),
    )
    run.log("drive_migration", results, problem=col("status") == "failed")
    return results.drop("error_message")
