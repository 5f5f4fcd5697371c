"""Read CSV exports of any size, delivered as standalone files or in ZIP archives."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from wardlake.operators.rows import union_all
from wardlake.session import materialize, scratch_folder
from wardlake.sources.archives import make_spill_extractor, extract_zip_members
from wardlake.sources.delimited import Dialect, read_csv_chunks

CSV_SUFFIXES = tuple(map("".join, itertools.product(".", "cC", "sS", "vV")))


def read_archive_chunks(
    archives: DataFrame,
    dialect: Dialect,
    inline_bytes: int,
    suffix: str | tuple = ".csv",
) -> DataFrame:
    """Read the archives' CSV members as chunks, with an ``error`` row for each unreadable archive.

    Members larger than ``inline_bytes`` are spilled to scratch storage so that they can be split in parallel.
    """
    with scratch_folder(archives.sparkSession, "members") as scratch_dir:
        members = materialize(
            extract_zip_members(
                archives, suffix, make_spill_extractor(scratch_dir, inline_bytes)
            ).drop("rows_before")
        )
        spilled_members = members.where(col("location").isNotNull())
        chunks = read_csv_chunks(
            members.where(col("location").isNull()).drop("location"), dialect
        )
        return (
            chunks
            if spilled_members.isEmpty()
            else chunks.unionByName(
                materialize(read_csv_chunks(spilled_members, dialect))
            )
        )


def read_export_chunks(
    files: DataFrame, dialect: Dialect, inline_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks of standalone and archived CSVs, and the ``file_path`` and ``error`` of each unreadable file.

    ``member_name`` is null for standalone files.
    """
    is_archive = lower("file_path").endswith(".zip")
    has_content = col(
        "location" if "location" in files.columns else "payload"
    ).isNotNull()
    chunk_dfs = [
        read_csv_chunks(files.where(~is_archive & has_content), dialect).withColumn(
            "member_name", lit(None)
        )
    ]
    error_dfs = [
        files.where(~is_archive & ~has_content).withColumn("error", lit("no content"))
    ]
    if not files.where(is_archive).isEmpty():
        members = read_archive_chunks(
            files.where(is_archive), dialect, inline_bytes, CSV_SUFFIXES
        )
        chunk_dfs.append(members.where(col("error").isNull()))
        error_dfs.append(members.dropna(subset="error"))
    return (
        union_all(
            df.select("file_path", "member_name", "rows_before", "payload")
            for df in chunk_dfs
        ),
        union_all(df.select("file_path", "error") for df in error_dfs),
    )
