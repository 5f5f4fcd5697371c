from __future__ import annotations

from collections import Counter

import pytest

from tests.builders import at
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
    read_output_rows,
)
from wardlake.plans.monitoring.build_logs import build_log_digest
from wardlake.plans.monitoring.builds import build_report
from wardlake.plans.monitoring.costs import expensive_jobs_report
from wardlake.plans.monitoring.freshness import table_freshness_report
from wardlake.plans.monitoring.runs import long_running_report
from wardlake.plans.monitoring.usage import usage_alerts, usage_report
from wardlake.plans.monitoring.usage_forecast import usage_forecast


def test_single_usage_check_matches_range_report_and_writes_alerts(
    spark, awkward_dir, run
):
    check_at = at("2025-12-22 08:00")
    expected = [
        row
        for row in collect_rows(usage_report(spark, awkward_dir))
        if row["check_at"] == check_at
    ]
    assert_same_rows(usage_report(spark, awkward_dir, run, check_at=check_at), expected)
    alerts = dict(read_output_rows(run, "reports", "usage_alerts", "alert", "events"))
    assert alerts == {"dev_login": 1, "http_500": 1, "no_consultation": 0}


def test_dev_login_alert_is_suppressed_in_development(spark, awkward_dir):
    alerts_df = usage_alerts(
        spark, awkward_dir, check_at=at("2025-12-22 08:00"), development=True
    )
    assert {row.alert for row in alerts_df.collect()} == {"http_500", "no_consultation"}


def test_forecast_halves_squared_error_of_mean_baseline(spark, sample_dir):
    hourly_counts = Counter(
        row["created_at"].replace(minute=0, second=0, microsecond=0)
        for row in read_rows(sample_dir, "usage_events")
    )
    train_total = sum(
        count
        for hour, count in hourly_counts.items()
        if at("2025-12-22") <= hour < at("2026-02-03")
    )
    rows = collect_rows(usage_forecast(spark, sample_dir))
    assert len({row["hour_start"] for row in rows}) == len(rows) == 168
    assert all(
        row["actual"] == hourly_counts[row["hour_start"]] and row["predicted"] >= 0
        for row in rows
    )
    assert all(
        row["flat_baseline"] == pytest.approx(train_total / (43 * 24)) for row in rows
    )
    model_sse, baseline_sse = (
        sum((row[col] - row["actual"]) ** 2 for row in rows)
        for col in ("predicted", "flat_baseline")
    )
    assert model_sse <= baseline_sse / 2


def test_forecast_ignores_holdout_events_and_matches_saved_model(
    spark, sample_dir, tmp_path, run
):
    expected = collect_rows(usage_forecast(spark, sample_dir, run).drop("actual"))
    train_events = [
        row
        for row in read_rows(sample_dir, "usage_events")
        if row["created_at"] < at("2026-02-03")
    ]
    assert_same_rows(
        usage_forecast(
            spark, write_tables(tmp_path / "earlier", usage_events=train_events)
        ).drop("actual"),
        expected,
    )
    assert_same_rows(
        usage_forecast(
            spark, write_tables(tmp_path / "none"), run, reuse_model=True
        ).drop("actual"),
        expected,
    )


def test_freshness_report_lists_consumers_of_stale_tables(spark, awkward_dir, run):
    table_freshness_report(spark, awkward_dir, run)
    report_rows = read_output_rows(
        run, "reports", "table_freshness", "notice", "consumer", "stale_tables"
    )
    assert report_rows == [("stale tables", None, 3), (None, "z", 2), (None, "É", 1)]


def test_empty_input_reports_all_clear(spark, tmp_path, run):
    empty_data_dir = write_tables(tmp_path / "raw")
    table_freshness_report(spark, empty_data_dir, run)
    expensive_jobs_report(spark, empty_data_dir, run)
    for report in ("table_freshness", "expensive_jobs_headline"):
        assert read_output_rows(run, "reports", report, "notice") == [("all clear",)]


def test_cost_report_applies_threshold_and_lookback_window(spark, awkward_dir):
    report_df = expensive_jobs_report(spark, awkward_dir, above_usd=1, hours=48)
    assert sorted(report_df.select("position", "job_id").collect()) == [
        (1, "too_old"),
        (2, "dear"),
    ]


def test_only_long_runs_are_flagged_for_cancellation(spark, awkward_dir, run):
    long_running_report(spark, awkward_dir, run)
    assert read_output_rows(run, "reports", "runs_to_cancel", "run_id", "duration") == [
        (5, "1d 1s")
    ]


def test_build_report_includes_status_of_successful_builds(spark, awkward_dir, run):
    build_report(spark, awkward_dir, run)
    assert read_output_rows(
        run, "reports", "build_verdicts", "build_id", "build_failed"
    ) == [(1, True), (2, False), (3, False)]


def test_writes_digest_for_each_build_log(spark, awkward_dir, run, lake):
    lines = [
        row.line
        for row in build_log_digest(spark, awkward_dir, run)
        .orderBy("record_no")
        .collect()
    ]
    output_dir = lake / "reports/build_logs/logs"
    assert (output_dir / "l1/build.log").read_text() == "\n".join(
        ["# logs/l1/build.log", *lines, ""]
    )
    assert (output_dir / "l2/build.log").read_text() == "# logs/l2/build.log\n"
