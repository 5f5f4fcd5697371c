"""Copy a database table, or a time window of it, into a staging table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.run import Run
from wardlake.sinks.tables import DAY, WriteMode
from wardlake.sources.database import TimeWindow, open_database


class NoRowsError(RuntimeError):
    """Raised when an extraction that requires rows returns none."""


def table_window_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table: str,
    time_column: str = "created_at",
    start: datetime | None = None,
    end: datetime | None = None,
    since: str | None = None,
    partition_column: str | None = None,
    require_rows: bool = False,
    dataset: str = "databases",
) -> DataFrame:
    """Append a time window of a source table to its staging table, and return the appended rows.

    ``data_dir`` may be a JDBC URL. The window is the last 7 days unless a range or a relative date is given. Windows
    overlap by design to capture late-arriving rows, so duplicates are kept. An ``id`` column is renamed to ``gid``.
    Rows are partitioned by the date in ``partition_column`` if given, falling back to the load date.
    """
    run = run or Run.trial(spark)
    window = TimeWindow.resolve(time_column, run.now, start, end, since)
    df = (
        open_database(spark, data_dir)
        .read(table, window)
        .withColumnRenamed("id", "gid")
    )
    df = df.withColumn("datalake_loaded_at", timestamp_ntz_lit(run.now))
    target = run.table(dataset, table.replace(".", "__"))
    load_date = lit(run.today)
    if not df.isEmpty():
        partition_date = (
            coalesce(col(partition_column).try_cast("date"), load_date)
            if partition_column
            else load_date
        )
        target.stage(
            run.stamp(df),
            partition_date,
            WriteMode.APPEND,
            rebalance=bool(partition_column),
        )
    elif require_rows:
        raise NoRowsError(f"{table} has no rows from {window.start} to {window.end}")
    return run.landed(target, [*df.columns, DAY], by_load_day=not partition_column)


def table_copy(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    schema: str,
    table: str,
    since: str | None = None,
    time_column: str = "created_at",
    split_column: str | None = None,
    dataset: str = "databases",
) -> DataFrame:
    """Overwrite the staging table ``<schema>__<table>`` with a full source table, or its rows since a given date.

    ``data_dir`` may be a JDBC URL. An empty or failed extraction keeps the previous copy. Return the stored copy.
    """
    run = run or Run.trial(spark)
    window = TimeWindow.resolve(time_column, run.now, since=since) if since else None
    df = open_database(spark, data_dir, split_column).read(f"{schema}.{table}", window)
    target = run.table(dataset, f"{schema}__{table}")
    run.land(target, df, WriteMode.REPLACE)
    return target.read_text([*df.columns, "loaded_at", DAY])


def visits_window_load(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, since: str = "D-3"
) -> DataFrame:
    """Append recently created visit versions (default: the last three days) to their staging table.

    Load windows overlap by design because versions arrive late; ``late_rows_audit`` reports any that are still missed.
    """
    return table_window_load(spark, data_dir, run, table="visit_records", since=since)


def usage_table_copy(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run yesterday's windowed load of the app's usage events, then overwrite it with today's full load.

    This covers the switch from windowed to full loads. The earlier copy is removed, including its date partition.
    """
    run = run or Run.trial(spark)
    table_copy(
        spark,
        data_dir,
        run.at(run.now - timedelta(days=1)),
        schema="app",
        table="usage_events",
        since="D-1",
    )
    return table_copy(spark, data_dir, run, schema="app", table="usage_events")
