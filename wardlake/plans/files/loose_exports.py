"""Read and load standalone exports, each delivered as a single CSV file or ZIP archive of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import date
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, to_json

from wardlake.functions.names import (
    Names,
    make_names_unique,
    zip_to_map,
    apply_naming_rule,
    safe_names,
)
from wardlake.operators.joins import checkpoint_with_size
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sinks.by_file import (
    DELIVERY_SCHEMA,
    FileContents,
    IfChanged,
    load_by_file,
)
from wardlake.sources.archives import extract_zip_members
from wardlake.sources.csv_exports import read_export_chunks
from wardlake.sources.delimited import (
    PIECE_BYTES,
    Dialect,
    read_csv_rows,
    unnamed_cells,
)
from wardlake.sources.files import filter_files, landed_files


def _clean_names(raw: list[str]) -> Names:
    return make_names_unique(safe_names(raw))


def csv_files_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "exports/",
    separator: str = ",",
    backslash_escapes: bool = False,
) -> DataFrame:
    """Read a folder's CSV files with row numbers, using each file's own header. Large files are split across tasks.

    ``fields`` maps sanitized column names to raw values. ``unnamed_cells`` holds any other values by position.
    """
    files = landed_files(spark, data_dir, folder, r"(?i).*\.csv")
    rows = read_csv_rows(
        files,
        Dialect(separator, backslash_escapes),
        rename=lambda header: apply_naming_rule(header, _clean_names),
    )
    fields = zip_to_map(col("header"), col("cells"))
    return rows.select(
        "file_path",
        "row_no",
        fields.alias("fields"),
        unnamed_cells().alias("unnamed_cells"),
    )


def build_export_envelopes(files: DataFrame, dialect: Dialect) -> FileContents:
    """Serialize each row of the delivered files to a ``json`` column, alongside any ``unnamed_cells``."""
    chunks, failures = read_export_chunks(files, dialect, PIECE_BYTES)
    chunks_with_metadata = chunks.join(
        checkpoint_with_size(files.select(*DELIVERY_SCHEMA.names)).join_side,
        "file_path",
    )
    rows = read_csv_rows(
        chunks_with_metadata,
        dialect,
        rename=lambda header: apply_naming_rule(header, _clean_names),
    )
    row_json = to_json(zip_to_map(col("header"), col("cells"))).alias("json")
    envelopes = rows.select(
        *DELIVERY_SCHEMA.names,
        "member_name",
        "row_no",
        row_json,
        unnamed_cells().alias("unnamed_cells"),
    )
    return FileContents(envelopes, failures)


def csv_files_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table: str,
    folder: str = "exports/",
    files: str = "*",
    since: str | date | None = None,
    separator: str = ",",
    backslash_escapes: bool = False,
    if_changed: str = "replace",
) -> DataFrame:
    """Stage a folder's new and changed CSV files, plain or zipped, exactly once, and log the result for each file.

    Rows go to ``deliveries/<table>`` as JSON envelopes, partitioned by the date in the file path. If a loaded file's
    size or modification time changes, ``if_changed`` applies: ``replace`` its rows, ``skip`` it, or ``fail`` the load.
    A corrupt archive never replaces valid rows. The load is idempotent and safe to interrupt at any point.
    """
    run, dialect = run or Run.trial(spark), Dialect(separator, backslash_escapes)

    def read_envelopes(files_to_load: DataFrame) -> FileContents:
        rows, failures = build_export_envelopes(files_to_load, dialect)
        return FileContents(run.stamp(rows), failures)

    listing = filter_files(
        landed_files(spark, data_dir, folder, r"(?i).*\.(?:csv|zip)"),
        files,
        since,
        run.today,
    )
    results = materialize(
        load_by_file(
            run.table("deliveries", table),
            listing,
            read_envelopes,
            IfChanged(if_changed),
        )
    )
    run.log(
        "export_files",
        results.withColumn("table_name", lit(table)),
        col("action") == "failed",
    )
    return results


def _hash_content(_: str, content: BinaryIO) -> Iterator[dict]:
    yield {"payload": hashlib.file_digest(content, "sha256").digest()}


def archive_manifest(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """List every member of a folder's ZIP archives with its size and SHA-256, to verify a delivery without storing it.

    Large archives are split across tasks. An archive with any corruption produces a single row with its ``error``.
    """
    members = extract_zip_members(
        landed_files(spark, data_dir, folder, r"(?i).*\.zip"), take=_hash_content
    )
    return members.select(
        "file_path",
        "member_name",
        "size_bytes",
        lower(F.hex("payload")).alias("sha256"),
        "error",
    )
