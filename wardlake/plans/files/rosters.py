"""Load appointment rosters, handling schema drift: columns added, dropped, reordered or respelled between exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_filter

from wardlake.functions.names import (
    Names,
    column_names,
    make_names_unique,
    zip_to_map,
    apply_naming_rule,
)
from wardlake.operators.widen import expand_map_to_columns
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sources.delimited import SEMICOLON, read_csv_rows, unnamed_cells
from wardlake.sources.files import filter_files, landed_files

MAIN_COLUMNS = (
    "cod_escala",
    "cnes_executante",
    "nome_profissional",
    "vagas_1a_vez",
    "situacao",
    "observacao",
)


def read_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_files(spark, data_dir, "roster/", r".*\.csv")


def roster_names(raw: Sequence[str]) -> Names:
    """Normalize headers to unique column names, collapsing double underscores to match the roster table."""
    return make_names_unique(
        name and name.replace("__", "_") for name in column_names(raw)
    )


def parse_roster_rows(files: DataFrame) -> DataFrame:
    return read_csv_rows(
        files, SEMICOLON, rename=lambda header: apply_naming_rule(header, roster_names)
    )


def deduplicate_roster_rows(files: DataFrame) -> DataFrame:
    """Deduplicate rows within each file, keeping the first occurrence.

    Return ``file_path``, ``row_no``, ``fields`` and ``unnamed_cells``.
    """
    fields = zip_to_map(col("header"), col("cells"))
    return (
        parse_roster_rows(files)
        .groupBy("file_path", "header", "cells")
        .agg(F.min("row_no").alias("row_no"))
        .select(
            "file_path",
            "row_no",
            fields.alias("fields"),
            unnamed_cells().alias("unnamed_cells"),
        )
    )


def roster_export_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    files: str = "*",
    since: str | date | None = None,
) -> DataFrame:
    """Deduplicate each roster export and append it to a single staging table, merging schemas by column name.

    ``files`` is a path glob. Files modified before ``since`` are skipped. Cells without a column name
    are logged.
    """
    run = run or Run.trial(spark)
    rows = materialize(
        deduplicate_roster_rows(
            filter_files(read_roster_files(spark, data_dir), files, since, run.today)
        )
    )
    table = run.table("rosters", "escala")
    run_concurrently(
        spark,
        lambda: run.land(
            table, expand_map_to_columns(rows.drop("unnamed_cells"), table)
        ),
        lambda: run.log(
            "roster_unnamed_cells",
            rows.select("file_path", "row_no", "unnamed_cells").dropna(),
        ),
    )
    return rows.select(
        "file_path",
        "row_no",
        *(col("fields")[name].alias(name) for name in MAIN_COLUMNS),
        map_filter("fields", lambda name, _: ~name.isin(*MAIN_COLUMNS)).alias(
            "other_fields"
        ),
    )
