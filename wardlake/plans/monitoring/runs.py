"""Monitor scheduled runs using their state transition log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    nullif,
    regexp_replace,
    struct,
    substring,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardlake.functions import dates, json
from wardlake.functions.arrays import case_when
from wardlake.functions.humanize import format_duration
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.plans.feeds import periods
from wardlake.plans.files import hospital_backups
from wardlake.run import Run
from wardlake.sinks.tables import DAY, DAY_FOLDERS, WriteMode, with_date_partitions
from wardlake.sources.raw import SCHEMAS, read_raw

OPEN_STATES = ("PENDING", "RUNNING")
FAILED_STATES = ("FAILED", "CRASHED")
# (failure cause, database error substring) pairs, matched in order.
FAILURE_CAUSES = (
    ("missing_table", "Invalid object name"),
    ("missing_database", "Cannot open database"),
    ("missing_database", "requested by the login"),
    ("login", "Login failed"),
)
# Age thresholds in seconds: the minimum for listing an open run, then the "warning" and "long" limits (exclusive).
LISTED_FROM = 5 * 60
WARNING_ABOVE = 12 * 3600
LONG_ABOVE = 24 * 3600

RUN_LOG_SCHEMA = f"""{SCHEMAS["run_states"]},
    local_time timestamp_ntz, weekday int, weekday_name string, working_hours boolean, label string,
    loaded_at timestamp_ntz, load_id string, {", ".join(f"{name} string" for name in DAY_FOLDERS)}"""


def state_order(timestamp_col: str = "occurrence") -> list[Column]:
    """Return the sort keys for a run's states. Timestamp ties follow lifecycle order: pending, running, terminal."""
    lifecycle_rank = case_when(
        ((col("state_name") == state, rank) for rank, state in enumerate(OPEN_STATES)),
        len(OPEN_STATES),
    )
    return [col(timestamp_col), lifecycle_rank.alias("progress"), col("state_name")]


def get_open_runs(states: DataFrame, now: datetime) -> DataFrame:
    """Return runs that are pending or running as of ``now`` and at least five minutes old, classified by age."""
    as_of = dates.timestamp_lit(now)
    age = col("duration_seconds")
    runs = (
        states.where(col("occurrence") <= as_of)
        .groupBy("run_id")
        .agg(
            F.min("flow_name").alias("flow_name"),
            F.max(struct(*state_order()))["state_name"].alias("state_name"),
            F.min("start_time").alias("start_time"),
        )
        .withColumn(
            "duration_seconds",
            floor((unix_micros(as_of) - unix_micros("start_time")) / 10**6),
        )
    )
    classification = (
        when(age > LONG_ABOVE, "long")
        .when(age > WARNING_ABOVE, "warning")
        .otherwise("normal")
    )
    return runs.where(
        col("state_name").isin(*OPEN_STATES) & (age >= LISTED_FROM)
    ).withColumns(
        {
            "classification": classification,
            "duration": format_duration(age * 1000, smallest="s"),
        }
    )


def long_running_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """List open runs, oldest first, and deliver those older than a day as candidates for cancellation.

    A hung run holds resources and never reports a failure. This job does not cancel any runs.
    """
    run = run or Run.trial(spark)
    ranked_runs = with_position(
        get_open_runs(read_raw(spark, data_dir, "run_states"), run.now),
        [],
        ["start_time", "run_id"],
    )
    report = ranked_runs.select(
        "run_id",
        "position",
        "flow_name",
        "state_name",
        "duration_seconds",
        "classification",
        "duration",
    )
    run.deliver("runs_to_cancel", report.where(col("classification") == "long"))
    return report


def classify_run_outcome() -> Column:
    """Classify a run's outcome from its latest state, message and loaded row count."""
    state = col("state_name")
    row_count = col("table_rows")
    causes = [
        (col("message").contains(error_text), cause)
        for cause, error_text in FAILURE_CAUSES
    ]
    return (
        when(state == "COMPLETED", when(row_count == 0, "empty").otherwise("success"))
        .when(
            state.isin(*FAILED_STATES),
            case_when([*causes, (row_count > 0, "partial")], "other"),
        )
        .when(state == "CANCELLED", "cancelled")
        .otherwise("unfinished")
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and loaded rows by flow, local date and outcome.

    Each run counts once, by its latest state. Failures are classified by message to separate source and pipeline errors.
    """
    latest_state = F.max(struct(*state_order(), "message", "table_rows", "flow_name"))
    runs = (
        read_raw(spark, data_dir, "run_states")
        .groupBy("run_id")
        .agg(latest_state.alias("last"))
        .select("last.*")
    )
    return runs.groupBy(
        "flow_name",
        dates.local_date("occurrence").alias("run_date"),
        classify_run_outcome().alias("outcome"),
    ).agg(count("*").alias("runs"), zeroifnull(F.sum("table_rows")).alias("table_rows"))


def run_log_append(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    after: datetime | None = None,
) -> DataFrame:
    """Append state changes later than ``after`` (default: all) to date-partitioned ``logs/run_states``, with calendar columns."""
    run = run or Run.trial(spark)
    states = read_raw(spark, data_dir, "run_states")
    local_time = col("local_time")
    if after:
        states = states.where(col("occurrence") > dates.timestamp_lit(after))
    enriched_states = states.withColumn(
        "local_time", dates.to_local_time("occurrence")
    ).withColumns(
        {
            "weekday": weekday(local_time),
            "weekday_name": dates.weekday_name(local_time, "pt"),
            "working_hours": dates.is_within_working_hours(local_time),
            "label": dates.format_short_datetime(local_time),
        }
    )
    log_table = run.table("logs", "run_states")
    schema = StructType.fromDDL(RUN_LOG_SCHEMA)
    log_table.write(
        with_date_partitions(run.stamp(enriched_states), local_time).to(schema),
        WriteMode.APPEND,
    )
    appended_states = log_table.read(schema).where(col("load_id") == run.id)
    return appended_states.select(
        "run_id",
        "state_name",
        "message",
        local_time,
        col(DAY).cast("date"),
        "weekday",
        "working_hours",
        "label",
    )


def _resolve_area_code(
    identifier: Column, codes_by_area: Column, area: Column
) -> Column:
    """Return the code for ``area`` if the identifier is a JSON object keyed by area, otherwise the identifier itself."""
    code_from_prefixed_key = nullif(
        json.text(codes_by_area[concat(lit("AP"), area)]), lit("")
    )
    return when(codes_by_area.isNull(), identifier).otherwise(
        coalesce(code_from_prefixed_key, json.text(codes_by_area[area]))
    )


def resolve_parameters(runs: DataFrame) -> DataFrame:
    """Resolve each run's JSON ``flow_parameters`` as of the local date of its ``start_time``."""
    params, run_date = col("given"), col("today")
    parsed = json.with_parsed_json(
        runs, "parameters", col("flow_parameters"), keep_digits=True
    )
    extracted = with_columns_evaluated_once(
        with_columns_evaluated_once(
            parsed,
            given=json.members("parameters"),
            today=dates.local_date("start_time"),
        ),
        relative=json.text(params["relative_date"]),
        reference=json.text(params["data_referencia"]),
        area=json.text(params["ap"]),
        identifier=json.get_text_or_json(params["identificador"]),
    )
    # Normalize smart quotes, which appear when users paste JSON from a word processor.
    normalized_json = when(
        col("identifier").contains("{"), regexp_replace("identifier", "[“”]", '"')
    )
    return json.with_parsed_json(
        extracted, "codes", normalized_json, keep_digits=True
    ).select(
        "run_id",
        dates.relative_date(col("relative"), run_date).alias("range_start"),
        dates.parse_partial_date_column("reference").alias("reference_date"),
        periods.period_label(dates.reporting_month(run_date, periods.GRACE_DAYS)).alias(
            "period"
        ),
        substring(
            dates.reporting_month(run_date, hospital_backups.GRACE_DAYS).cast("string"),
            1,
            7,
        ).alias("folder"),
        _resolve_area_code(col("identifier"), json.members("codes"), col("area")).alias(
            "lab_code"
        ),
    )


def run_parameters_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's relative dates, reference dates, reporting months and area codes to concrete values.

    Relative dates such as ``D-1`` depend on the run date, so resolving them shows which data each run covered.
    """
    runs = (
        read_raw(spark, data_dir, "run_states")
        .select("run_id", "start_time", "flow_parameters")
        .distinct()
    )
    return resolve_parameters(runs)
