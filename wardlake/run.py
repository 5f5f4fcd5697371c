"""Context for a single job run: its target lake, logical run time and run ID."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from wardlake import storage
from wardlake.clock import TRIAL_RUN_TIME
from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.session import scratch_path
from wardlake.sinks.tables import DAY_FOLDERS, WriteMode, Table, with_date_partitions

logger = logging.getLogger(__name__)


class Run:
    """Context shared by the steps of a job. ``now`` is local wall-clock time.

    Bad input is logged and never stops a job. ``problems`` lists each affected log with its number of new entries.
    """

    def __init__(
        self, spark: SparkSession, lake: str, now: datetime, run_id: str | None = None
    ):
        self.spark = spark
        self.lake = storage.qualify_path(spark, lake)
        self.now = now
        self.id = run_id or uuid.uuid4().hex
        self.problems: list[tuple[str, int]] = []

    @classmethod
    def trial(cls, spark: SparkSession) -> Run:
        """Create a run against a new, empty lake in the shared scratch space. Jobs default to this if given no run."""
        return cls(spark, scratch_path(spark, "lake"), TRIAL_RUN_TIME)

    def at(self, now: datetime) -> Run:
        """Create a new run against the same lake at the given time."""
        return Run(self.spark, self.lake, now)

    @property
    def today(self) -> date:
        return self.now.date()

    def path(self, *names: str) -> str:
        """Build a path within the lake. Each name must be a single path segment, to prevent path traversal."""
        for name in names:
            if name in ("", ".", "..") or "/" in name:
                raise ValueError(f"{name!r} is not a valid dataset or table name")
        return "/".join((self.lake, *names))

    def table(
        self,
        dataset: str,
        name: str,
        folders: Sequence[str] = DAY_FOLDERS,
        csv_separator: str | None = None,
    ) -> Table:
        return Table(
            self.spark, self.path(dataset, name), tuple(folders), csv_separator
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the ``loaded_at`` and ``load_id`` audit columns, which identify the rows written by this run."""
        return df.withColumns(
            {"loaded_at": timestamp_ntz_lit(self.now), "load_id": lit(self.id)}
        )

    def by_load_day(self, df: DataFrame) -> DataFrame:
        return with_date_partitions(df, lit(self.today))

    def land(
        self, table: Table, df: DataFrame, mode: WriteMode = WriteMode.APPEND
    ) -> None:
        """Add audit columns and write the rows as strings to a staging table's load date partition."""
        table.write(self.by_load_day(self.stamp(df)), mode, rebalance=False, text=True)

    def landed(
        self, table: Table, columns: Sequence[str], by_load_day: bool = True
    ) -> DataFrame:
        """Read the given columns of the rows this run staged, from the load date partition or from all partitions."""
        staged_df = table.read_text(
            [*columns, "load_id"], self.today if by_load_day else None
        )
        return staged_df.where(col("load_id") == self.id).drop("load_id")

    def _append(self, table: Table, df: DataFrame) -> StructType:
        output_df = self.by_load_day(self.stamp(df))
        table.write(output_df, WriteMode.APPEND, rebalance=False)
        return output_df.schema

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append typed rows with audit columns to the load date partition, then read back and return those rows."""
        extra_partition_columns = [
            name for name in table.folders if name not in DAY_FOLDERS
        ]
        schema = self._append(table, df.hint("rebalance", *extra_partition_columns))
        return (
            table.read(schema, self.today)
            .where(col("load_id") == self.id)
            .select(*df.columns)
        )

    def log(self, name: str, df: DataFrame, problem: Column | None = None) -> None:
        """Append typed rows to ``logs/<name>`` by load date, counting those matching ``problem`` (all by default)."""
        observation = Observation()
        problem_count = F.count("*") if problem is None else count_if(problem)
        self._append(
            self.table("logs", name),
            df.hint("rebalance").observe(observation, problem_count.alias("problems")),
        )
        self.count_problems(name, observation.get["problems"])

    def count_problems(self, log_name: str, count: int) -> None:
        if count:
            logger.warning(
                "Run %s logged problems: %d in logs/%s", self.id, count, log_name
            )
            self.problems.append((log_name, count))

    def deliver(self, name: str, df: DataFrame) -> None:
        """Append a report to ``reports/<name>`` for an external notifier. This library does not send messages."""
        self._append(self.table("reports", name), df.hint("rebalance"))
