"""Smoke tests, run in scratch space, that check staging tables do not lose or alter rows on this cluster's storage."""

from __future__ import annotations

import functools
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from wardlake.clock import start_of_day, resolve_date
from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.operators.rows import union_all
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sinks.tables import DAY_FOLDERS, WriteMode, TableExistsError
from wardlake.sources.raw import read_raw

log = logging.getLogger(__name__)


def staging_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits to a CSV and a Parquet table in every write mode, and count rows per partition after each step.

    The steps append rows from before this year, append all rows, overwrite with this month's rows, overwrite with an
    empty DataFrame, and try the two modes that must not modify an existing table. The table's files are listed after
    every step. Data files are immutable, so rows are recounted only when the file list changes.
    """
    run = Run.trial(spark)
    visits = read_raw(spark, data_dir, "visit_records")
    created_at = col("created_at")
    year_start, month_start = (
        timestamp_ntz_lit(start_of_day(resolve_date(start, run.today)))
        for start in ("Y-0", "M-0")
    )
    steps = [
        (visits.where(created_at < year_start), WriteMode.APPEND),
        (visits, WriteMode.APPEND),
        (visits.where(created_at >= month_start), WriteMode.REPLACE),
        (visits.where(lit(False)), WriteMode.REPLACE),
        (visits, WriteMode.SKIP),
        (visits, WriteMode.FAIL),
    ]

    def run_write_steps(file_format: str, separator: str | None) -> DataFrame:
        table = run.table("rehearsal", file_format, csv_separator=separator)
        step_counts = []
        counts_cache = {}
        table.history.start()
        partition_path = concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in DAY_FOLDERS)
        )
        for step, (df, mode) in enumerate(steps, start=1):
            try:
                table.stage(df, created_at, mode)
            except TableExistsError as error:
                log.error("Step %d was refused: %s", step, error)
            staged_df = table.read_text([*visits.columns, *DAY_FOLDERS])
            files = frozenset(staged_df.inputFiles())
            if files not in counts_cache:
                counts_cache[files] = materialize(
                    staged_df.groupBy(*DAY_FOLDERS).count()
                )
            step_counts.append(counts_cache[files].withColumn("step", lit(step)))
        return union_all(step_counts).select(
            lit(file_format).alias("file_format"),
            "step",
            partition_path.alias("partition_folder"),
            col("count").alias("row_count"),
        )

    formats = {"csv": ";", "parquet": None}
    return union_all(
        run_concurrently(
            spark,
            *(functools.partial(run_write_steps, *args) for args in formats.items()),
        )
    )


def staged_day_read(
    spark: SparkSession, data_dir: str, *, day: str | date = "D-0"
) -> DataFrame:
    """Stage visits as CSV in two appends, urgent visits first, and read back three columns from one date partition.

    This shows that free text round-trips through CSV unchanged, and that reading one date scans no other partition.
    """
    run = Run.trial(spark)
    visits = read_raw(spark, data_dir, "visit_records")
    is_urgent = col("urgente").eqNullSafe(True)
    table = run.table("rehearsal", "visits", csv_separator=",")
    for condition in (is_urgent, ~is_urgent):
        table.stage(visits.where(condition), col("created_at"), WriteMode.APPEND)
    return table.read_text(visits.columns, resolve_date(day, run.today)).select(
        "row_id", "situacao", "queixa"
    )
