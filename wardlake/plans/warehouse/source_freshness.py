"""Daily freshness checks on the latest load of each warehouse source."""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    split,
    substring,
    when,
)

from wardlake.clock import HISTORY_START, resolve_date
from wardlake.functions.dates import seconds_between, to_local_time, timestamp_ntz_lit
from wardlake.operators.rows import create_small_df, union_all
from wardlake.plans.warehouse.checks import (
    READ_ERRORS,
    load_declarations,
    named_table,
    store_results,
)
from wardlake.run import Run
from wardlake.session import run_concurrently, summarize_error, materialize

CHECK_TIME = time(6, 30)
SECONDS_PER_DAY = 24 * 3600


def parse_threshold_seconds(threshold: str) -> int:
    if not (match := re.fullmatch(r"(\d+) (minute|hour|day)", threshold)):
        raise ValueError(
            f"A limit is a number and minute, hour or day, not {threshold!r}"
        )
    return int(timedelta(**{f"{match[2]}s": int(match[1])}).total_seconds())


@dataclass(frozen=True)
class Source:
    """Freshness settings for a raw table or ``dataset.table``. ``loaded_at`` names its load timestamp column.

    Only rows matching the SQL predicate ``where`` count as loads. If the SQL expression ``per`` is set, each of its
    values is checked as a separate source named ``name/value``.
    """

    name: str
    table: str
    loaded_at: str
    where: str = "true"
    per: str | None = None
    warn_after: str = "1 day"
    error_after: str = "2 day"


SOURCES = (
    Source(
        "visit_records",
        "visit_records",
        "received_at",
        warn_after="1 hour",
        error_after="12 hour",
    ),
    Source(
        "usage_events",
        "usage_events",
        "created_at",
        warn_after="1 hour",
        error_after="12 hour",
    ),
    Source("api", "api_responses", "fetched_at", "status_code = 200", per="feed"),
    Source(
        "portal", "portal_pages", "fetched_at", "status_code = 200", per="page_kind"
    ),
    Source(
        "files", "landed_files", "modified_at", per="substring_index(file_path, '/', 1)"
    ),
)


def get_latest_loads(
    df: DataFrame, source: Source, first: datetime, last: datetime
) -> DataFrame:
    """Bucket loads by the next daily ``check`` (0-based) and return the latest ``loaded`` per source and check."""
    raw_time = col(source.loaded_at)
    local_time = (
        to_local_time(raw_time)
        if df.select(raw_time).dtypes[0][1] == "timestamp"
        else raw_time.try_cast("timestamp_ntz")
    )
    source_name = concat_ws(
        "/", lit(source.name), expr(source.per or "null").cast("string")
    )
    loaded_at = when(
        expr(source.where) & (local_time <= timestamp_ntz_lit(last)), local_time
    )
    days_after_first = -floor(
        seconds_between(col("loaded"), timestamp_ntz_lit(first)) / SECONDS_PER_DAY
    )
    return (
        df.select(source_name.alias("source_name"), loaded_at.alias("loaded"))
        .groupBy("source_name", greatest(days_after_first, lit(0)).alias("check"))
        .agg(F.max("loaded").alias("loaded"))
    )


def evaluate_freshness(
    loads_df: DataFrame, source: Source, first: datetime, last: datetime
) -> DataFrame:
    """Compute each source's load age and status at every check, given the output of ``get_latest_loads``."""
    check_index = explode(sequence(lit(0), lit((last - first).days)))
    cumulative_window = Window.partitionBy("source_name").orderBy("check")
    age = seconds_between(col("last_loaded"), col("check_at"))

    def map_severity(error_value: str, warn_value: str) -> Column:
        is_error = age.isNull() | (age >= parse_threshold_seconds(source.error_after))
        return when(is_error, error_value).when(
            age >= parse_threshold_seconds(source.warn_after), warn_value
        )

    return (
        loads_df.select("source_name")
        .distinct()
        .withColumn("check", check_index)
        .withColumn(
            "check_at", timestamp_ntz_lit(first) + expr("interval 1 day") * col("check")
        )
        .unionByName(loads_df, allowMissingColumns=True)
        .select(
            "check_at",
            "source_name",
            F.max("loaded").over(cumulative_window).alias("last_loaded"),
        )
        .dropna(subset="check_at")
        .withColumn("age_seconds", age)
        .withColumn("status", map_severity("error", "warn").otherwise("pass"))
        .withColumn(
            "criterion",
            map_severity(f">={source.error_after}", f">={source.warn_after}"),
        )
    )


def source_freshness_check(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    sources: str | Sequence[Source] | None = None,
    check_at: datetime | None = None,
    first: str | date = HISTORY_START,
    last: str | date = "D-0",
) -> DataFrame:
    """Classify each source's freshness as ``pass``, ``warn`` or ``error`` for the build report.

    Runs one check at ``check_at`` if given, otherwise one at 06:30 each day from ``first`` to ``last``. ``sources`` is
    a JSON file that lists each source's name, table, loaded_at, where, per, warn_after and error_after; by default the
    raw tables are checked. An unreadable or never-loaded source is reported as an error without stopping the others.
    """
    run = run or Run.trial(spark)
    start, end = (
        check_at or datetime.combine(resolve_date(day, run.today), CHECK_TIME)
        for day in (first, last)
    )
    if start > end:
        raise ValueError("The first check comes after the last")

    def check_source(source: Source) -> DataFrame:
        placeholder_rows = [] if source.per else [(source.name,)]
        message = None
        try:
            load_dfs = [
                materialize(
                    get_latest_loads(
                        named_table(run, data_dir, source.table), source, start, end
                    )
                )
            ]
        except READ_ERRORS as error:
            load_dfs, placeholder_rows, message = (
                [],
                [(source.name,)],
                summarize_error(error),
            )
        placeholder_df = create_small_df(
            spark,
            placeholder_rows,
            "source_name string, check bigint, loaded timestamp_ntz",
        )
        metadata_columns = {
            "dataset_id": lit(source.table),
            "message": lit(message).cast("string"),
        }
        return evaluate_freshness(
            union_all([placeholder_df, *load_dfs]), source, start, end
        ).withColumns(metadata_columns)

    tasks = (
        functools.partial(check_source, source)
        for source in load_declarations(run, sources or SOURCES, Source)
    )
    results_df = materialize(union_all(run_concurrently(spark, *tasks)))
    threshold_parts = split(substring("criterion", 3, 99), " ")
    report_df = results_df.withColumns(
        dict.fromkeys(("model_name", "relation_name"), col("source_name"))
        | {"result_kind": lit("freshness"), "result_status": col("status")}
        | {
            "limit_count": threshold_parts[0].cast("int"),
            "limit_period": threshold_parts[1],
        }
    )
    store_results(run, report_df, col("check_at"))
    run.count_problems(
        "model_results", results_df.where(col("status") == "error").count()
    )
    return results_df.drop("dataset_id", "message")
