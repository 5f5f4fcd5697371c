"""Read source databases over JDBC or from folders of exported Parquet or CSV tables."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake import storage
from wardlake.clock import start_of_day, resolve_date
from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.functions.names import quoted
from wardlake.sources.delimited import SEMICOLON, read_uniform_csv

DEFAULT_LOOKBACK = timedelta(days=7)
# Spark settings with this prefix become connection properties, which keeps passwords out of URLs and command lines.
JDBC_CONF_PREFIX = "spark.wardlake.jdbc."


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range filter on a timestamp column, in local time."""

    column: str
    start: datetime
    end: datetime

    @classmethod
    def resolve(
        cls,
        column: str,
        now: datetime,
        start: datetime | None = None,
        end: datetime | None = None,
        since: str | date | None = None,
    ) -> TimeWindow:
        """Build a window from job parameters. ``since`` is an ISO or relative date and overrides ``start``."""
        end = end or now
        start = (
            start_of_day(resolve_date(since, now.date()))
            if since
            else start or end - DEFAULT_LOOKBACK
        )
        if start > end:
            raise ValueError(f"The window starts at {start}, after its end at {end}")
        return cls(column, start, end)

    def condition(self) -> Column:
        return col(self.column).between(
            timestamp_ntz_lit(self.start), timestamp_ntz_lit(self.end)
        )

    def predicates(self, num_partitions: int) -> list[str]:
        """Return SQL predicates that partition the window into ranges with no overlaps or gaps."""
        step = timedelta(
            seconds=(self.end - self.start) // timedelta(seconds=num_partitions)
        )
        lower_bounds = sorted({self.start + step * i for i in range(num_partitions)})
        half_open_predicates = [
            f"{self.column} >= '{low}' AND {self.column} < '{high}'"
            for low, high in itertools.pairwise(lower_bounds)
        ]
        return [
            *half_open_predicates,
            f"{self.column} >= '{lower_bounds[-1]}' AND {self.column} <= '{self.end}'",
        ]


class Database(Protocol):
    def read(self, table: str, window: TimeWindow | None = None) -> DataFrame:
        """Read a table in parallel, optionally filtered to a time window."""


def _read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``;``-delimited CSV with schema inference. Timestamps stay local regardless of the session time zone."""
    inferred_dtypes = read_uniform_csv(spark, path, SEMICOLON, inferSchema=True).dtypes
    column_defs = (
        f"{quoted(name)} {'timestamp_ntz' if dtype == 'timestamp' else dtype}"
        for name, dtype in inferred_dtypes
    )
    return read_uniform_csv(spark, path, SEMICOLON, schema=", ".join(column_defs))


@dataclass(frozen=True)
class ExportedDatabase:
    """Reads tables from ``<folder>/<table>.parquet``, partitioned by file split, with the window filter pushed down.

    A table may instead be exported as a ``;``-delimited ``<table>.csv``, in which case its schema is inferred.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str, window: TimeWindow | None = None) -> DataFrame:
        folder = storage.Folder(storage.qualify_path(self.spark, self.folder))
        name = table.rpartition(".")[2]
        if folder.has(f"{name}.csv"):
            df = _read_typed_csv(self.spark, folder.location(f"{name}.csv"))
        else:
            df = self.spark.read.parquet(folder.location(f"{name}.parquet"))
        return df.where(window.condition()) if window else df


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. Windowed reads are partitioned by time range, and full reads by the integer ``split_column``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batches: int = 16
    split_column: str | None = None

    def read(self, table: str, window: TimeWindow | None = None) -> DataFrame:
        if window:
            return self._read(table, predicates=window.predicates(self.batches))
        if partition_col := self.split_column:
            low, high = self._read(
                f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) bounds"
            ).first()
            if low is not None:
                return self._read(
                    table,
                    column=partition_col,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.batches,
                )
        return self._read(table)

    def _read(self, table: str, **partition_options: object) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, properties=properties, **partition_options
        )


def open_database(
    spark: SparkSession, location: str, split_column: str | None = None
) -> Database:
    """Return a ``Database`` for a JDBC URL or an export folder."""
    if not location.startswith("jdbc:"):
        return ExportedDatabase(spark, location)
    settings = spark.conf.getAll.items()
    properties = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_CONF_PREFIX)
    }
    return JdbcDatabase(spark, location, properties, split_column=split_column)
