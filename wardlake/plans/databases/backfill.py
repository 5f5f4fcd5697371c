"""Backfill a long date range in slices, so that an interrupted load can resume where it left off."""

from __future__ import annotations

import functools
import itertools
import json
import operator
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, date_sub, datediff, lit

from wardlake.clock import (
    HISTORY_START,
    add_months,
    split_date_range,
    start_of_day,
    resolve_date,
)
from wardlake.run import Run
from wardlake.session import run_concurrently, materialized
from wardlake.sinks.tables import DAY, WriteMode, Table
from wardlake.sources.database import (
    Database,
    ExportedDatabase,
    TimeWindow,
    open_database,
)
from wardlake.storage import Folder

DateRange = tuple[date, date]

MAX_CONCURRENT_RANGES = 4


@dataclass(frozen=True)
class Backfill:
    """A resumable, idempotent backfill. Each slice overwrites its own date partitions and is then marked complete."""

    run: Run
    source: Database
    table: str
    time_column: str
    first: date
    last: date
    days_per_slice: int

    @property
    def slices(self) -> list[DateRange]:
        return list(split_date_range(self.first, self.last, self.days_per_slice))

    @property
    def target(self) -> Table:
        return self.run.table("backfill", self.table.replace(".", "__"))

    @property
    def _progress(self) -> Folder:
        return Folder(
            self.run.path(
                "backfill_progress",
                self.table,
                f"{self.first}_{self.last}_{self.days_per_slice}",
            )
        )

    def pending(self) -> list[DateRange]:
        completed = set(self._progress.names("slices"))
        return [
            (start, end)
            for start, end in self.slices
            if f"{start}.json" not in completed
        ]

    def _window(self, start: date, end: date) -> TimeWindow:
        return TimeWindow(
            self.time_column, start_of_day(start), datetime.combine(end, time.max)
        )

    def _rows_of(self, slices: Sequence[DateRange]) -> DataFrame:
        """Read multiple slices in a single scan, filtering out any days between them."""
        df = self.source.read(self.table, self._window(min(slices)[0], max(slices)[1]))
        return df.where(
            functools.reduce(
                operator.or_,
                (self._window(*date_range).condition() for date_range in slices),
            )
        )

    def write_slice(
        self, start: date, end: date, batch_df: DataFrame | None = None
    ) -> None:
        window = self._window(start, end)
        df = (
            self.source.read(self.table, window)
            if batch_df is None
            else batch_df.where(window.condition())
        )
        self.target.stage(
            df, col(self.time_column), WriteMode.REPLACE_PARTITIONS, rebalance=False
        )

    def attempt(
        self, slices: Sequence[DateRange], max_concurrency: int = MAX_CONCURRENT_RANGES
    ) -> None:
        """Write slices concurrently and mark each one complete. Attempts are numbered from 1.

        A live database filters each slice at the source. An export may need a full scan, so each batch of slices shares
        one scan. Slices are still written separately, so a task only sorts the rows of a single slice.
        """
        spark = self.run.spark
        attempt_number = len(self._progress.names("attempts")) + 1
        self._progress.write(f"attempts/{attempt_number}", self.run.id.encode())

        def process_slice(
            start: date, end: date, batch_df: DataFrame | None = None
        ) -> None:
            self.write_slice(start, end, batch_df)
            marker = {
                "slice_start": str(start),
                "slice_end": str(end),
                "finished_in_run": attempt_number,
            }
            self._progress.write(f"slices/{start}.json", json.dumps(marker).encode())

        def process_batch(batch: Sequence[DateRange]) -> None:
            with (
                materialized(self._rows_of(batch)) if len(batch) > 1 else nullcontext()
            ) as batch_df:
                run_concurrently(
                    spark,
                    *(
                        functools.partial(process_slice, *date_range, batch_df)
                        for date_range in batch
                    ),
                    limit=max_concurrency,
                )

        if isinstance(self.source, ExportedDatabase):
            batches = itertools.batched(slices, max_concurrency)
            run_concurrently(
                spark,
                *(functools.partial(process_batch, batch) for batch in batches),
                limit=1,
            )
        else:
            run_concurrently(
                spark,
                *(
                    functools.partial(process_slice, *date_range)
                    for date_range in slices
                ),
                limit=max_concurrency,
            )

    def summary(self, key: str) -> DataFrame:
        """Return the attempt number, stored row count and distinct key count for each completed slice."""
        completed_slices = self.run.spark.read.json(
            f"{self._progress.root}/slices",
            schema="slice_start date, slice_end date, finished_in_run int",
        )
        day = col(DAY).cast("date")
        target_counts = (
            self.target.read_text([key, DAY])
            .where(day.between(self.first, self.last))
            .groupBy(
                date_sub(
                    day, datediff(day, lit(self.first)) % self.days_per_slice
                ).alias("slice_start")
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct(key).alias("distinct_rows"),
            )
        )
        return completed_slices.join(target_counts, "slice_start", "left").fillna(
            0, ["row_count", "distinct_rows"]
        )


def table_backfill(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table: str,
    key: str,
    time_column: str = "created_at",
    first: str | date | None = None,
    last: str | date = "D-0",
    days_per_slice: int = 5,
    slices_at_once: int = MAX_CONCURRENT_RANGES,
) -> DataFrame:
    """Backfill a table over a date range (default: the last year), skipping slices completed by earlier runs.

    Rows are partitioned by the date of ``time_column``. Returns the row count and distinct key count of each slice, for
    reconciliation with the source.
    """
    run = run or Run.trial(spark)
    last = resolve_date(last, run.today)
    first = resolve_date(first, run.today) if first else add_months(last, -12)
    backfill = Backfill(
        run,
        open_database(spark, data_dir),
        table,
        time_column,
        first,
        last,
        days_per_slice,
    )
    backfill.attempt(backfill.pending(), slices_at_once)
    return backfill.summary(key)


def visits_backfill_resume(
    spark: SparkSession, data_dir: str, *, finished_slices: int = 4
) -> DataFrame:
    """In a trial run, simulate a failure between writing a slice and marking it complete, then resume the backfill."""
    run = Run.trial(spark)
    interrupted = Backfill(
        run,
        open_database(spark, data_dir),
        "visit_records",
        "created_at",
        HISTORY_START,
        run.today,
        5,
    )
    interrupted.attempt(interrupted.slices[:finished_slices])
    interrupted.write_slice(*interrupted.pending()[0])
    return table_backfill(
        spark,
        data_dir,
        run.at(run.now),
        table="visit_records",
        key="row_id",
        first=HISTORY_START,
    )
