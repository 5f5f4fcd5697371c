from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.builders import at, event, visit
from tests.support import collect_rows, write_tables, read_output_rows
from wardlake.operators.compare import checksum, differing_rows
from wardlake.plans.databases.backfill import (
    Backfill,
    table_backfill,
    visits_backfill_resume,
)
from wardlake.plans.databases.csv_export import database_csv_export
from wardlake.plans.databases.current_visits import current_visits_merge
from wardlake.plans.databases.extracts import NoRowsError, table_copy, table_window_load
from wardlake.plans.databases.staging import staging_write_modes
from wardlake.plans.databases.unit_history import unit_databases_load, unit_history_load
from wardlake.plans.files.registry import registry_export_load
from wardlake.session import checkpoint_root
from wardlake.sinks.tables import WriteMode, Table
from wardlake.sources.database import open_database
from wardlake.storage import Folder


def test_window_load_appends_and_skips_write_when_empty(spark, awkward_dir, run, lake):
    empty_df = table_window_load(
        spark, awkward_dir, run, table="visit_records", end=at("2020-01-01")
    )
    assert empty_df.count() == 0 and not lake.exists()
    week_df = table_window_load(spark, awkward_dir, run, table="visit_records")
    next_day_df = table_window_load(
        spark, awkward_dir, run.at(at("2026-02-11")), table="visit_records", since="D-1"
    )
    assert (
        week_df.count(),
        next_day_df.count(),
        run.table("databases", "visit_records").read().count(),
    ) == (4, 4, 8)


def test_window_load_supports_partition_column_and_require_rows(spark, tmp_path, run):
    visits = [
        visit(1, 1, "2026-02-09", data_entrada=at("2026-01-31 23:59")),
        visit(2, 2, "2026-02-09"),
    ]
    data_dir = write_tables(tmp_path / "raw", visit_records=visits)
    options = {"table": "visit_records"}
    loaded_df = table_window_load(
        spark, data_dir, run, partition_column="data_entrada", **options
    )
    assert dict(loaded_df.select("gid", "data_particao").collect()) == {
        "1": "2026-01-31",
        "2": "2026-02-10",
    }
    with pytest.raises(NoRowsError):
        table_window_load(
            spark, data_dir, run, since="D-0", require_rows=True, **options
        )


def test_empty_extract_preserves_existing_copy(spark, tmp_path, run):
    data_dir = write_tables(tmp_path / "raw", usage_events=[event("2026-02-10 10:00")])
    table_copy(spark, data_dir, run, schema="app", table="usage_events")
    copy_df = table_copy(
        spark,
        data_dir,
        run.at(run.now + timedelta(days=9)),
        schema="app",
        table="usage_events",
        since="D-1",
    )
    assert [row.data_particao for row in copy_df.collect()] == ["2026-02-10"]


def test_missing_unit_database_does_not_block_other_units(
    spark, tmp_path, awkward_dir, run
):
    write_tables(
        tmp_path / "unit_historic_0000001",
        visit_records=[visit(1, 1, "2026-01-01")] * 2,
    )
    write_tables(tmp_path / "unit_historic_0000003")
    unit_history_load(spark, awkward_dir, run, location=f"{tmp_path}/{{database}}")
    log_by_unit = {
        row["id_cnes"]: row
        for row in collect_rows(run.table("logs", "unit_history").read())
    }
    assert {
        unit: (row["status"], row["table_rows"]) for unit, row in log_by_unit.items()
    } == {
        "0000001": ("success", 2),
        "0000002": ("failed", 0),
        "0000003": ("empty", 0),
    }
    assert (
        "unit_historic_0000002" in log_by_unit["0000002"]["error_message"]
        and log_by_unit["0000002"]["load_id"] == run.id
    )
    assert run.problems == [("unit_history", 1)]
    single_unit_df = unit_history_load(
        spark, awkward_dir, location=f"{tmp_path}/{{database}}", only_units=["0000001"]
    )
    assert single_unit_df.select("id_cnes", "table_rows").collect() == [("0000001", 2)]


def test_failed_table_does_not_block_other_tables(spark, awkward_dir, run):
    unit_databases_load(
        spark,
        awkward_dir,
        run,
        tables=["absent", "EPISODIOS", "VISITAS"],
        only_units=["0000001"],
    )
    assert read_output_rows(
        run,
        "logs",
        "unit_history",
        "source_table",
        "target_table",
        "status",
        "table_rows",
    ) == [
        ("EPISODIOS", "episodios", "success", 8),
        ("VISITAS", "visitas", "success", 3),
        ("absent", "absent", "failed", 0),
    ]
    assert set(
        read_output_rows(run, "unit_history", "episodios", "id_cnes", "loaded_at")
    ) == {("0000001", str(run.now))}


def test_csv_export_reports_row_counts_and_loads_as_registry_export(
    spark, awkward_dir, tmp_path, run
):
    database_csv_export(
        spark,
        awkward_dir,
        run,
        units=["0000003"],
        folder=f"{tmp_path}/landed_files/registry/units",
    )
    reported_counts = dict(
        read_output_rows(
            run, "reports", "database_exports", "member_name", "table_rows"
        )
    )
    loaded_counts = dict(
        registry_export_load(spark, str(tmp_path))
        .groupBy("member_name")
        .count()
        .collect()
    )
    assert (
        loaded_counts.pop("COLUNAS.csv") == 5 + 13 + 13
        and reported_counts["VISITAS.csv"] == 1
    )
    assert loaded_counts == {
        member: row_count for member, row_count in reported_counts.items() if row_count
    }


def test_detects_mismatch_between_source_and_copy(spark):
    source_df = spark.createDataFrame(
        [(None,), ((1,),), ((1,),)], "nested struct<a: int>"
    )
    copy_df = spark.createDataFrame([((None,),), ((1,),)], source_df.schema)
    assert (checksum(copy_df).rows, differing_rows(source_df, copy_df)) == (2, 3)


def test_checksum_distinguishes_nested_nulls_and_duplicates_but_ignores_row_order(
    spark,
):
    structs = [None, (None, None), ("a", None), (None, "a")]
    maps = [{}, {"a": None}]
    rows = [(struct, None) for struct in structs] + [
        (None, mapping) for mapping in maps
    ]
    schema = "`a.b` struct<x: string, y: string>, members map<string, string>"
    tables = [[row] for row in rows] + [[rows[0]] * 2, [rows[1]] * 2, []]
    assert len(
        {checksum(spark.createDataFrame(table, schema)) for table in tables}
    ) == len(tables)
    assert checksum(spark.createDataFrame(rows, schema)) == checksum(
        spark.createDataFrame(rows[::-1], schema)
    )


def staged_counts(spark, data_dir: str) -> dict[int, dict[str, int]]:
    """Return row counts per day after each ``staging_write_modes`` step, asserting that CSV and Parquet match."""
    counts_by_format = {"csv": {}, "parquet": {}}
    for file_format, step, partition_path, count in staging_write_modes(
        spark, data_dir
    ).collect():
        counts_by_format[file_format].setdefault(step, {})[
            partition_path.rpartition("=")[2]
        ] = count
    assert counts_by_format["csv"] == counts_by_format["parquet"]
    return counts_by_format["csv"]


def test_staging_write_modes_does_not_rescan_unchanged_files(
    spark, awkward_dir, executed_plans
):
    counts = staged_counts(spark, awkward_dir)
    assert counts[3] == counts[4] == counts[5] == counts[6] != counts[2]
    assert (
        sum("HashAggregate" in plan and "FileScan" in plan for plan in executed_plans)
        == 2 * 3
    )


def test_staging_write_modes_detects_unexpected_write_in_skip_mode(
    spark, tmp_path, monkeypatch
):
    original_stage = Table.stage

    def append_instead_of_skipping(table, df, day, mode):
        original_stage(
            table, df, day, WriteMode.APPEND if mode is WriteMode.SKIP else mode
        )

    monkeypatch.setattr(Table, "stage", append_instead_of_skipping)
    counts = staged_counts(
        spark, write_tables(tmp_path / "raw", visit_records=[visit(1, 1, "2026-02-09")])
    )
    assert {
        step: daily_counts["2026-02-09"] for step, daily_counts in counts.items()
    } == {2: 1, 3: 1, 4: 1, 5: 2, 6: 2}


def test_staging_write_modes_handles_duplicates_null_dates_and_empty_input(
    spark, tmp_path
):
    visits = [*[visit(1, 1, "2025-12-31")] * 2, {"row_id": None}]
    counts = staged_counts(spark, write_tables(tmp_path / "odd", visit_records=visits))
    # The current month has no rows, so step 3 does not overwrite any partitions either.
    assert counts == {1: {"2025-12-31": 2}} | {
        step: {"2025-12-31": 4, "": 1} for step in range(2, 7)
    }
    assert staged_counts(spark, write_tables(tmp_path / "empty")) == {}


def test_backfill_defaults_to_one_year_and_is_idempotent(spark, awkward_dir, run):
    options = {"table": "visit_records", "key": "row_id", "days_per_slice": 200}
    for _ in range(2):
        slices = sorted(table_backfill(spark, awkward_dir, run, **options).collect())
        assert slices == [
            (date(2025, 2, 10), date(2025, 8, 28), 1, 0, 0),
            (date(2025, 8, 29), date(2026, 2, 10), 1, 11, 10),
        ]
    with pytest.raises(ValueError):
        table_backfill(spark, awkward_dir, run, first="D-0", last="D-1", **options)


def test_concurrent_backfill_slices_share_one_export_scan(
    spark, awkward_dir, executed_plans
):
    slices = visits_backfill_resume(spark, awkward_dir).collect()
    assert [row.finished_in_run for row in sorted(slices)] == [1] * 4 + [2] * 7
    # One scan per batch: the first four slices, the slice not recorded as complete, then batches of four and three.
    assert (
        sum("FileScan" in plan and "created_at" in plan for plan in executed_plans) == 4
    )


def test_backfill_keeps_duplicates_and_null_keys_and_skips_rows_outside_date_range(
    spark, tmp_path, run
):
    edge_cases = [
        visit(2, 2, "2026-02-02 23:59:59.999999"),
        visit(3, 3, "2026-02-03"),
        visit(None, 4, "2026-02-07"),
    ]
    out_of_range = [
        visit(5, 5, "2026-01-31 23:59:59.999999"),
        visit(6, 6, "2026-02-11"),
        {"row_id": 7},
    ]
    visits = [*[visit(1, 1, "2026-02-01")] * 2, *edge_cases, *out_of_range]
    options = {
        "table": "visit_records",
        "key": "row_id",
        "first": "2026-02-01",
        "days_per_slice": 2,
    }
    slices_df = table_backfill(
        spark, write_tables(tmp_path / "odd", visit_records=visits), run, **options
    )
    assert [row[3:] for row in sorted(slices_df.collect())] == [
        (3, 2),
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
    ]
    assert read_output_rows(run, "backfill", "visit_records", "id") == [
        ("1",),
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]
    slices_df = table_backfill(spark, write_tables(tmp_path / "empty"), **options)
    assert [row[3:] for row in slices_df.collect()] == [(0, 0)] * 5


def test_backfill_continues_after_failed_slice_and_skips_completed_slices_on_retry(
    spark, tmp_path, run, monkeypatch
):
    def run_backfill(label: str) -> list:
        visits = [
            visit(day, day, f"2026-02-{day:02}", situacao=label) for day in range(5, 11)
        ]
        options = {
            "table": "visit_records",
            "key": "row_id",
            "first": "2026-02-05",
            "days_per_slice": 1,
        }
        return table_backfill(
            spark, write_tables(tmp_path / label, visit_records=visits), run, **options
        ).collect()

    def fail_on_two_days(self, start, *args):
        if start.day in (6, 8):
            raise OSError("The storage is away")
        original_write_slice(self, start, *args)

    original_write_slice = Backfill.write_slice
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Backfill, "write_slice", fail_on_two_days)
        run_backfill("old")
    assert [row.finished_in_run for row in sorted(run_backfill("new"))] == [
        1,
        2,
        1,
        2,
        1,
        1,
    ]
    status_by_row_id = dict(
        read_output_rows(run, "backfill", "visit_records", "row_id", "situacao")
    )
    assert status_by_row_id == {
        str(day): "new" if day in (6, 8) else "old" for day in range(5, 11)
    }


def test_backfill_cleans_up_scratch_data(spark, awkward_dir, run):
    scratch_dir = Folder(checkpoint_root(spark))
    initial_entries = set(scratch_dir.names())
    table_backfill(
        spark, awkward_dir, run, table="visit_records", key="row_id", first="D-9"
    ).collect()
    assert set(scratch_dir.names()) <= initial_entries


def test_backfill_queries_live_database_once_per_slice(spark, awkward_dir, run):
    queried_windows = []

    class LiveDatabase:
        def read(self, table, window):
            queried_windows.append((window.start.date(), window.end.date()))
            return open_database(spark, awkward_dir).read(table, window)

    backfill = Backfill(
        run,
        LiveDatabase(),
        "visit_records",
        "created_at",
        date(2026, 2, 1),
        run.today,
        5,
    )
    backfill.attempt(backfill.slices)
    assert sorted(queried_windows) == backfill.slices and not backfill.pending()


def test_merge_keeps_unmatched_visits_and_ignores_late_arriving_older_versions(
    spark, tmp_path, run
):
    batches = [
        [
            visit(2, 1, "2026-01-02", situacao="alta", cpf="1"),
            visit(3, 2, "2026-01-02", situacao="aberto"),
        ],
        [
            visit(1, 1, "2026-01-01", "2026-02-01", situacao="aberto"),
            visit(5, 3_000_000, "2026-01-03"),
        ],
        [visit(4, 1, "2026-01-02", situacao="cancelado")] * 2,
    ]
    for index, batch in enumerate([*batches, batches[0]]):
        current_df = current_visits_merge(
            spark, write_tables(tmp_path / str(index), visit_records=batch), run
        )
    assert sorted(current_df.select("id", "row_id", "situacao", "cpf").collect()) == [
        (1, 4, "cancelado", None),
        (2, 3, "aberto", None),
        (3_000_000, 5, None, None),
    ]
