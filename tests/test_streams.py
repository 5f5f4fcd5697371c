"""Streaming jobs match their batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.builders import event, visit
from tests.support import assert_same_rows, write_tables
from wardlake.catalog import JOBS
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import Table
from wardlake.sources.raw import read_raw

# (streaming job, source table, sink class, sink method that first writes a micro-batch)
STREAMS = [
    ("stream_visits_landing", "visit_records", Table, "write"),
    ("stream_usage_counts", "usage_events", KeyedTable, "replace"),
    ("stream_active_users", "usage_events", KeyedTable, "replace"),
    ("stream_lab_results_upsert", "api_responses", KeyedTable, "replace"),
    ("stream_run_states", "run_states", KeyedTable, "replace"),
    ("stream_usage_report", "usage_events", KeyedTable, "replace"),
]


@pytest.mark.parametrize(("job", "table", "sink", "method"), STREAMS)
def test_stream_recovers_from_crash_between_batch_write_and_commit(
    spark, awkward_dir, tmp_path, run, monkeypatch, job, table, sink, method
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()

    def deliver_and_run(*parts):
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::3]), deliveries_dir / f"{part}.parquet"
            )
        return JOBS[job](spark, awkward_dir, run, deliveries=str(deliveries_dir))

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    original_write = getattr(sink, method)
    deliver_and_run(0)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(sink, method, write_then_crash)
        deliver_and_run(1)
    deliver_and_run(2)

    assert_same_rows(deliver_and_run(), brute_force.expected_rows(job, awkward_dir))


@pytest.mark.parametrize(
    ("job", "table", "first_files"),
    [(*stream[:2], 1 + i % 2) for i, stream in enumerate(STREAMS)],
)
def test_stream_ingests_files_added_to_small_table(
    spark, awkward_dir, tmp_path, run, job, table, first_files
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    table_dir = tmp_path / "raw data" / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    for parts, mtime in ((range(first_files), 2 * 10**9), ([first_files], 10**9)):
        for part in parts:
            pq.write_table(rows[part :: first_files + 1], table_dir / f"{part}.parquet")
            os.utime(table_dir / f"{part}.parquet", (mtime, mtime))
        result_df = JOBS[job](spark, str(table_dir.parent), run)
    assert_same_rows(result_df, brute_force.expected_rows(job, awkward_dir))


def test_table_with_many_files_is_replayed_in_place(
    spark, awkward_dir, tmp_path, run, lake
):
    read_raw(spark, awkward_dir, "run_states").write.parquet(
        f"{tmp_path}/run_states.parquet", partitionBy="run_id"
    )
    current_df = JOBS["stream_run_states"](spark, str(tmp_path), run)
    assert_same_rows(
        current_df, brute_force.expected_rows("stream_run_states", awkward_dir)
    )
    assert not list(lake.glob("streams/*/replay-*"))
    assert len(list(lake.glob("current/runs/commits/*.json"))) >= 3


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new file in the deliveries directory and returns that directory."""
    (deliveries_dir := tmp_path / "deliveries").mkdir()

    def add_file(table: str, rows: list[dict]) -> str:
        arrow_table = pq.read_table(
            f"{write_tables(tmp_path / 'next', **{table: rows})}/{table}.parquet"
        )
        pq.write_table(
            arrow_table,
            deliveries_dir / f"{len(list(deliveries_dir.iterdir()))}.parquet",
        )
        return str(deliveries_dir)

    return add_file


def count_state_rows(run, stream_name: str, operator_id: int = 0) -> int:
    """Count state store rows through a symlink, since Spark's state reader cannot handle the space in the lake path."""
    checkpoint_dir = Path(
        run.path("streams", stream_name, "progress").removeprefix("file:")
    )
    (link := checkpoint_dir.parents[3] / f"state_{operator_id}").symlink_to(
        checkpoint_dir
    )
    return run.spark.read.load(str(link), "statestore", operatorId=operator_id).count()


@pytest.mark.parametrize("memory_hours", [24, 0.00001], ids=["remembered", "forgotten"])
def test_late_event_updates_its_count_and_subsequent_baselines(
    spark, tmp_path, run, deliver, memory_hours
):
    deliveries = [
        [
            event("2026-01-05 23:40"),
            event("2026-01-12 23:10"),
            event("2026-01-09 10:00", kind=None, user=None),
        ],
        [event("2026-02-09 10:00"), event("2026-01-12 22:50", user="2")],
        [
            event("2026-01-05 23:45"),
            event("2026-01-05 23:05", user="3"),
            event("2026-01-06 00:00", kind=None),
        ],
    ]
    for events in deliveries:
        options = {
            "deliveries": deliver("usage_events", events),
            "memory_hours": memory_hours,
        }
        report_df = JOBS["stream_usage_report"](spark, "", run, **options)
    all_events_dir = write_tables(tmp_path / "all", usage_events=sum(deliveries, []))
    assert_same_rows(
        report_df, brute_force.expected_rows("usage_report", all_events_dir)
    )
    assert all(
        (count_state_rows(run, "usage_report", operator_id) >= 7)
        == (memory_hours == 24)
        for operator_id in (0, 1)
    )


@pytest.mark.parametrize(
    ("memory_hours", "days_read"),
    [(96, []), (0.00001, ["2026-01-05"])],
    ids=["recent", "late"],
)
def test_deduplication_scans_table_only_for_days_evicted_from_state(
    spark, run, deliver, monkeypatch, memory_hours, days_read
):
    original_scans, scanned_days = Table.scans, []

    def record_scans(table, partitions, schema=None):
        scanned_days.extend(
            partition[-10:] for partition in partitions if schema.names == ["row_id"]
        )
        return original_scans(table, partitions, schema)

    monkeypatch.setattr(Table, "scans", record_scans)
    first = visit(1, 1, "2026-01-05")
    second = visit(2, 1, "2026-02-09")
    third = visit(3, 2, "2026-01-05")
    for rows in ([first, first], [second], [first, third]):
        options = {
            "deliveries": deliver("visit_records", rows),
            "memory_hours": memory_hours,
        }
        landed_df = JOBS["stream_visits_landing"](spark, "", run, **options)
    assert (
        sorted(row.row_id for row in landed_df.collect()) == [1, 2, 3]
        and scanned_days == days_read
    )
    assert count_state_rows(run, "visit_versions") == (2 if days_read else 3)


def test_alerts_are_published_once_and_corrected_or_withdrawn_by_late_events(
    spark, tmp_path, run, deliver, monkeypatch
):
    def make_consultation(event_time, status="200"):
        return event(event_time) | {"tipo_evento": "Consulta", "resultado": status}

    outbox = run.table("reports", "usage_notices")
    original_publish = Table.publish
    initial_events = [
        make_consultation("2026-01-05 10:05", "500"),
        make_consultation("2026-01-20 09:00", "500"),
    ]
    late_events = [
        make_consultation("2026-01-05 10:10", "500"),
        make_consultation("2026-01-05 23:10"),
    ]
    deliveries_dir = deliver("usage_events", initial_events)
    JOBS["stream_usage_alerts"](
        spark, "", run.at(datetime(2026, 2, 10, 17, 30)), deliveries=deliveries_dir
    )
    deliver("usage_events", late_events)
    for publish_before_crash in (False, True):

        def crash_on_publish(*args, **kwargs):
            if publish_before_crash:
                original_publish(*args, **kwargs)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patched.setattr(Table, "publish", crash_on_publish)
            JOBS["stream_usage_alerts"](spark, "", run, deliveries=deliveries_dir)

    active_alerts_df = JOBS["stream_usage_alerts"](
        spark, "", run.at(datetime(2026, 1, 1)), deliveries=deliveries_dir
    )
    all_events_dir = write_tables(
        tmp_path / "all", usage_events=initial_events + late_events
    )
    assert_same_rows(
        active_alerts_df, brute_force.expected_rows("usage_alerts", all_events_dir)
    )
    assert sorted(
        outbox.read()
        .where("issue > 1")
        .select("check_at", "alert", "notice", "events")
        .collect()
    ) == [
        (datetime(2026, 1, 5, 10, 30), "http_500", "corrected", 2),
        (datetime(2026, 1, 6), "no_consultation", "withdrawn", None),
        (datetime(2026, 2, 10, 18), "no_consultation", "raised", 0),
    ]
