"""Load exported spreadsheets from ``sheets/BOOK/SHEET.csv``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    exists,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
)

from wardlake.functions.names import lower_safe_names, apply_naming_rule, safe_names
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.plans.files.rosters import read_roster_files
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sinks.files import write_lines
from wardlake.sources.delimited import (
    COMMA,
    SEMICOLON,
    read_csv_headers,
    read_csv_rows,
    unnamed_cells,
)
from wardlake.sources.files import landed_files, resolve_locations, matches_glob

_NAME_PATTERN = r"(?!\.\.?(?:/|\.csv\z))[^/]+"


def read_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed sheet files, with ``book`` and ``sheet`` parsed from each path."""
    book, sheet = (
        regexp_extract("file_path", r"^sheets/([^/]+)/([^/]+)\.csv\z", group)
        for group in (1, 2)
    )
    files = landed_files(
        spark, data_dir, "sheets/", rf"{_NAME_PATTERN}/{_NAME_PATTERN}\.csv"
    )
    return files.drop("size_bytes", "modified_at").withColumns(
        {"book": book, "sheet": sheet}
    )


def validate_sheet_headers(files: DataFrame) -> DataFrame:
    """Add each sheet's normalized column ``names`` and its rejection reason (``refusal``), which is null if valid.

    Headers are edited by hand, so name collisions are rejected and left for the sheet's editors to fix.
    """
    names = col("names")
    rejection_reason = (
        when(names.isNull(), "no header")
        .when(exists(names, Column.isNull), "blank column name")
        .when(size(array_distinct(names)) < size(names), "clashing column names")
    )
    normalized = with_columns_evaluated_once(
        read_csv_headers(files, COMMA),
        names=apply_naming_rule("header", lower_safe_names),
    )
    return normalized.withColumn("refusal", rejection_reason).drop("header")


def build_table_lines(files: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build each sheet's output CSV lines: the normalized header, then its rows padded or truncated to that width.

    Cells beyond the last header column are returned in ``unnamed_cells``.
    """
    path_columns = ["file_path", "target_path"]
    aligned_cells = transform("header", lambda _, index: get("cells", index))
    rows = read_csv_rows(files.join(sheets.select(path_columns), "file_path"), COMMA)
    lines = rows.select(
        *path_columns, "row_no", SEMICOLON.line(aligned_cells), unnamed_cells()
    )
    headers = sheets.select(
        *path_columns, lit(0), SEMICOLON.line(col("names")), lit(None)
    )
    return lines.union(headers).toDF(*path_columns, "line_no", "line", "unnamed_cells")


def read_sheet_tables(sheets: DataFrame, root: str) -> DataFrame:
    """Read the stored tables of the given sheets from ``root``."""
    tables = resolve_locations(
        sheets.select("file_path", "book", "sheet", "target_path"), root, "target_path"
    )
    fields = map_from_arrays("header", "cells")
    return read_csv_rows(tables, SEMICOLON).select(
        "book", "sheet", "row_no", fields.alias("fields")
    )


def sheets_load(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, pattern: str = "*"
) -> DataFrame:
    """Overwrite each sheet's table, a ``;``-delimited CSV with normalized column names, and return the stored rows.

    ``pattern`` is a glob matched against ``BOOK/SHEET``. Rejected sheets are logged and their existing tables are left
    unchanged. Cells beyond the last header column are also logged.
    """
    run = run or Run.trial(spark)
    files = read_sheet_files(spark, data_dir).where(
        matches_glob(col("file_path"), f"sheets/{pattern}.csv")
    )
    root = run.path("sheets")
    sheets = materialize(validate_sheet_headers(files))
    is_rejected = col("refusal").isNotNull()
    accepted = sheets.where(~is_rejected).withColumn(
        "target_path", concat_ws("/", "book", "sheet", lit("data.csv"))
    )
    lines = materialize(build_table_lines(files, accepted))
    extra_cells = lines.select(
        "file_path", col("line_no").alias("row_no"), "unnamed_cells"
    ).dropna()
    run_concurrently(
        spark,
        lambda: write_lines(lines, root),
        lambda: run.log("sheets_unnamed_cells", extra_cells),
        lambda: run.log(
            "sheets_refused",
            sheets.where(is_rejected).select("book", "sheet", "refusal"),
        ),
    )
    return read_sheet_tables(accepted, root)


def column_names_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header cell in the rosters and sheets to its warehouse column name.

    ``clean_name`` is the cell normalized to ASCII. ``column_name`` is also lowercased and unique within its file.
    """
    sheets = landed_files(spark, data_dir, "sheets/", r".*\.csv")
    all_headers = read_csv_headers(sheets, COMMA).unionByName(
        read_csv_headers(read_roster_files(spark, data_dir), SEMICOLON)
    )
    headers = all_headers.select("file_path", col("header").alias("raw_name"))
    normalized = with_columns_evaluated_once(
        headers,
        clean_name=apply_naming_rule("raw_name", safe_names),
        column_name=apply_naming_rule("raw_name"),
    )
    cells = posexplode(arrays_zip("raw_name", "clean_name", "column_name"))
    return normalized.select("file_path", cells.alias("position", "cell")).select(
        "file_path", "position", "cell.*"
    )
