"""Scheduled usage checks for the clinical history app.

Checks run hourly, and every half hour during working hours. Events are pre-aggregated into 30-minute buckets
(*slots*), so downstream data volume scales with the time range rather than with traffic. Each check is identified by
the index of the slot that starts at the check time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    lower,
    pmod,
    weekday,
    when,
    zeroifnull,
)

from wardlake.clock import HISTORY_START, TRIAL_RUN_TIME, start_of_day
from wardlake.functions import json
from wardlake.functions.dates import (
    EPOCH,
    add_seconds,
    seconds_between,
    timestamp_ntz_lit,
)
from wardlake.functions.text import starts_with_any
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sources.raw import read_raw

SLOT_DURATION = timedelta(minutes=30)
SLOTS_PER_DAY, SLOTS_PER_WEEK = 48, 336
# Peak hours (08:00 to 19:00) as slot indexes within a day. Peak checks look back one slot; off-peak checks, two.
PEAK_CHECK_RANGE = (16, 38)
# Number of 30-minute and 60-minute intervals in a working week, used as the denominator of the weekly average.
INTERVALS_PER_WEEK = {30: 126, 60: 63}
# Event type prefixes for app access and app usage events.
ACCESS_TYPES = ("Login", "Termos", "Dados do usuário")
USE_TYPES = ("Busca", "Consulta")
GROUP = ("tipo_evento", "resultado", "page")


def timestamp_to_slot(timestamp: Column) -> Column:
    return floor(
        seconds_between(timestamp_ntz_lit(EPOCH), timestamp) / SLOT_DURATION.seconds
    )


def slot_start(slot: Column) -> Column:
    return add_seconds(timestamp_ntz_lit(EPOCH), slot * SLOT_DURATION.seconds)


def checks_between(after: datetime, through: datetime) -> range:
    return range(
        (after - EPOCH) // SLOT_DURATION + 1, (through - EPOCH) // SLOT_DURATION + 1
    )


def _is_peak_check(check: Column) -> Column:
    return pmod(check, lit(SLOTS_PER_DAY)).between(*PEAK_CHECK_RANGE)


def _is_scheduled(check: Column, checks: range) -> Column:
    on_schedule = (check % 2 == 0) | (
        _is_peak_check(check) & (weekday(slot_start(check)) < 5)
    )
    return on_schedule & check.between(checks.start, checks.stop - 1)


def _filter_events_for_checks(
    events: DataFrame, checks: range, lookback_slots: int
) -> DataFrame:
    """Filter to events within ``lookback_slots`` slots before any of the checks, and add their ``slot``."""
    start, end = (
        timestamp_ntz_lit(EPOCH + SLOT_DURATION * slot)
        for slot in (checks.start - lookback_slots, checks.stop - 1)
    )
    created_at = col("created_at")
    return events.where((created_at >= start) & (created_at < end)).withColumn(
        "slot", timestamp_to_slot(created_at)
    )


def explode_by_check(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``check``, scheduled or not, whose lookback window contains its slot."""
    slot, check = col("slot"), col("check")
    candidates = df.withColumn("check", explode(array(slot + 1, slot + 2)))
    return candidates.where((check == slot + 1) | ~_is_peak_check(check))


def _prefilter_page_parameters() -> Column:
    """Return the event parameters if they could contain ``page``, literally or Unicode-escaped, otherwise null."""
    params = col("parametros_adicionais")
    return when(params.contains("page") | params.contains("\\u"), params)


def with_page(events: DataFrame) -> DataFrame:
    """Add a ``page`` column extracted from each event's JSON parameters."""
    parsed = json.with_parsed_json(
        events, "parsed", _prefilter_page_parameters(), keep_digits=True
    )
    return parsed.withColumn("page", json.text("parsed", "$.params[0].page")).drop(
        "parsed"
    )


def count_by_page(events: DataFrame, period_col: str) -> DataFrame:
    """Count ``events`` by period, type, status and page. Pre-aggregates by raw parameters because parsing is expensive."""
    partial_counts = events.groupBy(
        period_col,
        "tipo_evento",
        "resultado",
        _prefilter_page_parameters().alias("parametros_adicionais"),
    ).count()
    return (
        with_page(partial_counts)
        .groupBy(period_col, *GROUP)
        .agg(F.sum("count").alias("events"))
    )


def count_users_per_check(events: DataFrame, checks: range) -> DataFrame:
    """Count distinct ``users`` per check window. Uses raw events because distinct counts are not additive across slots."""
    return (
        explode_by_check(_filter_events_for_checks(events, checks, 2))
        .groupBy("check")
        .agg(count_distinct("autor_cpf").alias("users"))
    )


def with_rolling_counts(counts: DataFrame) -> DataFrame:
    """Aggregate per-``slot`` counts into trailing ``half_hour``, ``hour`` and ``week`` totals per group and ``check``."""
    check = col("check")
    event_count = col("events")
    is_previous_slot = check == col("slot") + 1
    check_counts = (
        counts.withColumn("check", explode(array(col("slot") + 1, col("slot") + 2)))
        .groupBy("check", *GROUP)
        .agg(
            F.sum(when(is_previous_slot, event_count).otherwise(0)).alias("half_hour"),
            F.sum(event_count).alias("hour"),
        )
    )
    # Subtract two cumulative sums so that the cost does not grow with the rolling window size.
    group_window = Window.partitionBy(*GROUP).orderBy("check")
    total_before_week = F.sum("half_hour").over(
        group_window.rangeBetween(Window.unboundedPreceding, -SLOTS_PER_WEEK)
    )
    return check_counts.withColumn(
        "week", F.sum("half_hour").over(group_window) - zeroifnull(total_before_week)
    )


def compare_to_weekly_average(
    rolling_counts: DataFrame, user_counts: DataFrame, checks: range
) -> DataFrame:
    """Return event counts per check and group, alongside the group's trailing weekly average."""
    check = col("check")
    event_type = col("tipo_evento")
    event_count = col("events")
    is_peak = _is_peak_check(check)
    interval_count = when(is_peak, INTERVALS_PER_WEEK[30]).otherwise(
        INTERVALS_PER_WEEK[60]
    )
    section = when(starts_with_any(event_type, ACCESS_TYPES), "access").when(
        starts_with_any(event_type, USE_TYPES), "use"
    )
    return (
        rolling_counts.withColumn(
            "events", when(is_peak, col("half_hour")).otherwise(col("hour"))
        )
        .where(_is_scheduled(check, checks) & (event_count > 0))
        .join(user_counts, "check")
        .select(
            slot_start(check).alias("check_at"),
            *GROUP,
            when(is_peak, 30).otherwise(60).alias("interval_minutes"),
            section.otherwise("others").alias("section"),
            "events",
            "users",
            (col("week") / interval_count).alias("weekly_average"),
        )
    )


def build_check_alerts(
    counts: DataFrame, checks: range, development: bool = False
) -> DataFrame:
    """Build each check's alerts from event counts by ``slot``, type and status.

    Inactivity is detected by an anti-join from the schedule. ``development`` suppresses development login alerts.
    """
    event_type = col("tipo_evento")
    status = col("resultado")
    check_counts = explode_by_check(counts).where(_is_scheduled(col("check"), checks))
    is_dev_login = starts_with_any(event_type, ACCESS_TYPES) & event_type.contains(
        "desenvolvimento"
    )
    rules = array(
        when(is_dev_login & lit(not development), "dev_login"),
        when((status == "500") & ~event_type.startswith("("), "http_500"),
    )
    event_alerts = (
        check_counts.withColumn("alert", explode(rules))
        .dropna(subset="alert")
        .groupBy("check", "alert", "tipo_evento")
        .agg(F.sum("events").alias("events"))
    )
    schedule = counts.sparkSession.range(
        checks.start, checks.stop, numPartitions=1
    ).toDF("check")
    inactivity_alerts = (
        schedule.where(_is_scheduled(col("check"), checks))
        .join(
            check_counts.where(
                (status == "200") & lower(event_type).startswith("consulta")
            ),
            "check",
            "left_anti",
        )
        .select("check", lit("no_consultation"), lit(""), lit(0))
    )
    return event_alerts.union(inactivity_alerts).select(
        slot_start(col("check")).alias("check_at"), "alert", "tipo_evento", "events"
    )


def _resolve_check_range(
    check_at: datetime | None, after: datetime | None, through: datetime
) -> range:
    if check_at:
        return checks_between(check_at - SLOT_DURATION, check_at)
    return checks_between(after or start_of_day(HISTORY_START), through)


def usage_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    check_at: datetime | None = None,
    after: datetime | None = None,
    through: datetime | None = None,
    development: bool = False,
) -> DataFrame:
    """Deliver counts and alerts for one check or a range of checks (default: all to date), and return the counts.

    Each event count is paired with its trailing weekly average to make drops and spikes easy to spot.
    """
    run = run or Run.trial(spark)
    events = read_raw(spark, data_dir, "usage_events")
    checks = _resolve_check_range(check_at, after, through or run.now)
    counts = materialize(
        count_by_page(_filter_events_for_checks(events, checks, SLOTS_PER_WEEK), "slot")
    )
    comparison = compare_to_weekly_average(
        with_rolling_counts(counts), count_users_per_check(events, checks), checks
    )
    report, _ = run_concurrently(
        spark,
        lambda: run.append(run.table("reports", "usage_counts"), comparison),
        lambda: run.deliver(
            "usage_alerts", build_check_alerts(counts, checks, development)
        ),
    )
    return report


def usage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    check_at: datetime | None = None,
    after: datetime | None = None,
    development: bool = False,
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Return alerts for development logins, server errors and intervals with no successful record views.

    An outage produces no events, so checks are generated from the schedule rather than from the event log.
    """
    checks = _resolve_check_range(check_at, after, now)
    recent_events = _filter_events_for_checks(
        read_raw(spark, data_dir, "usage_events"), checks, 2
    )
    counts = recent_events.groupBy("slot", "tipo_evento", "resultado").agg(
        count("*").alias("events")
    )
    return build_check_alerts(counts, checks, development)
