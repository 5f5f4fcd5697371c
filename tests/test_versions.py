"""Table updates are atomic across overwrites, compaction and mirroring."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_rows, write_tables
from wardlake.plans.databases.clones import tables_clone
from wardlake.plans.databases.compaction import (
    compact_table,
    staging_table_compact,
    table_restore,
)
from wardlake.plans.databases.mirrors import mirror_table, table_mirror
from wardlake.session import SPARK_ERRORS, run_concurrently
from wardlake.sinks.tables import DAY_FOLDERS, WriteMode, Table
from wardlake.sinks.versions import ConcurrentWriteError
from wardlake.storage import Folder


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in ``except Exception`` handlers."""


def stage(
    table: Table,
    ids_by_day: dict[int, range],
    mode: WriteMode = WriteMode.APPEND,
    **extra: str,
) -> None:
    day_by_id = {
        row_id: date(2026, 5, day)
        for day, row_ids in ids_by_day.items()
        for row_id in row_ids
    }
    values_sql = ", ".join(
        f"({row_id}, date '{day}')" for row_id, day in day_by_id.items()
    )
    df = table.spark.sql(
        f"from values {values_sql} as rows(id, day) select *"
    ).coalesce(1)
    table.stage(
        df.withColumns({name: lit(extra[name]) for name in extra}),
        col("day"),
        mode,
        rebalance=False,
    )


def read_ids(table: Table) -> list[int]:
    return sorted(int(row.id) for row in table.read_text(["id", "day"]).collect())


def list_data_files(table: Table, path_filter: str = "") -> set[str]:
    return {path for path in table.read().inputFiles() if path_filter in path}


WRITE_OPERATIONS = {
    "append": (
        lambda table: stage(table, {2: range(8, 9), 3: range(9, 10)}),
        [0, 1, 2, 3, 8, 9],
    ),
    "replace": (
        lambda table: stage(
            table, {2: range(8, 9), 3: range(9, 10)}, WriteMode.REPLACE
        ),
        [8, 9],
    ),
    "days": (
        lambda table: stage(
            table, {2: range(8, 9), 3: range(9, 10)}, WriteMode.REPLACE_PARTITIONS
        ),
        [0, 1, 8, 9],
    ),
    "compact": (compact_table, [0, 1, 2, 3]),
}


@pytest.mark.parametrize("name", WRITE_OPERATIONS)
def test_write_is_atomic_on_crash_at_any_step(run, monkeypatch, name):
    operation, expected_ids = WRITE_OPERATIONS[name]

    def inject_crash(func):
        def wrapper(*args, **kwargs):
            func(*args, **kwargs)
            if next(steps) == crash_step:
                raise SimulatedCrash

        return wrapper

    for crash_step in itertools.count():
        table, steps = run.table("test", f"stopped_{crash_step}"), itertools.count()
        if name == "append":
            table.history.start()
        stage(replace(table, max_file_rows=1), {1: range(2), 2: range(2, 4)})
        with monkeypatch.context() as patched:
            for cls, method in ((DataFrameWriter, "save"), (Folder, "write")):
                patched.setattr(cls, method, inject_crash(getattr(cls, method)))
            try:
                operation(table)
                break
            except SimulatedCrash:
                assert read_ids(table) in ([0, 1, 2, 3], expected_ids)
    assert crash_step >= 2 and read_ids(table) == expected_ids


def test_reads_are_snapshot_isolated_and_versions_can_be_restored(spark, run):
    table = run.table("databases", "numbers")
    stage(table, {1: range(2)})
    snapshot_df = table.read_text(["id"])
    stage(table, {2: range(5, 8)}, WriteMode.REPLACE)
    stage(table, {2: range(8, 9)})
    assert [
        df.count()
        for df in (snapshot_df, table.read(version=1), table.read(day=date(2026, 5, 2)))
    ] == [2, 3, 4]
    versions = table_restore(spark, "", run, table="numbers", version=0).collect()
    assert versions == [(0, 1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 1)] and read_ids(
        table
    ) == [0, 1]


def test_restore_fails_when_version_files_have_expired(run):
    history = run.table("test", "numbers").history
    history.commit(lambda _: {"": ["_writes/expired"]}, {})
    with pytest.raises(FileNotFoundError):
        history.restore(1)


def test_concurrent_partition_writes_all_commit(spark, run):
    table = run.table("test", "numbers")
    writes = (
        lambda day=day: stage(
            table, {day: range(day, day + 1)}, WriteMode.REPLACE_PARTITIONS
        )
        for day in range(1, 7)
    )
    run_concurrently(spark, *writes)
    assert read_ids(table) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("separator", [None, ";"], ids=["parquet", "csv"])
def test_compaction_minimizes_file_count_and_preserves_data(
    spark, run, configure, separator
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = run.table("databases", "numbers", csv_separator=separator)
    stage(
        replace(table, max_file_rows=7),
        {1: range(41), 2: range(41, 55), 3: range(55, 65)},
        note='a"b;\n c ',
    )
    columns = ["id", "day", "note", *DAY_FOLDERS]
    untouched_files = list_data_files(table, "05-02")
    original_rows = collect_rows(table.read_text(columns))

    def compact(**options):
        options |= {"table": "numbers", "max_rows": 10, "csv_separator": separator}
        report_df = staging_table_compact(spark, "", run.at(run.now), **options)
        return [row[1:5] for row in report_df.orderBy("day").collect()]

    assert compact(since="2026-05-02") == [(False, 2, 2, 14), (True, 2, 1, 10)]
    assert compact() == [(True, 6, 5, 41), (False, 2, 2, 14), (False, 1, 1, 10)]
    assert_same_rows(table.read_text(columns), original_rows)
    assert list_data_files(table, "05-02") == untouched_files
    assert (
        len({Path(path).name.split("-")[1] for path in list_data_files(table, "05-01")})
        > 1
    ), "one task wrote the whole day"


def test_compaction_does_not_drop_columns_when_file_schemas_differ(run):
    parquet_table = run.table("test", "parquet")
    csv_table = run.table("test", "csv", csv_separator=",")
    for table in (parquet_table, csv_table):
        stage(table, {1: range(1)}, old="a")
        stage(table, {1: range(1, 2)}, new="b")
    compact_table(parquet_table)
    assert set(parquet_table.read_text(["old", "new"]).collect()) == {
        ("a", None),
        (None, "b"),
    }
    assert len(list_data_files(parquet_table)) == 1
    with pytest.raises(SPARK_ERRORS):
        compact_table(csv_table)
    assert len(list_data_files(csv_table)) == 2


@pytest.mark.parametrize(
    ("mode", "ids"),
    [(WriteMode.APPEND, [0, 1, 2, 7]), (WriteMode.REPLACE_PARTITIONS, [7])],
)
def test_write_during_compaction_is_not_lost(run, monkeypatch, mode, ids):
    table = run.table("test", "numbers")
    original_swap = Table.swap
    stage(replace(table, max_file_rows=1), {1: range(3)})

    def write_and_swap(*args):
        stage(table, {1: range(7, 8)}, mode)
        original_swap(*args)

    monkeypatch.setattr(Table, "swap", write_and_swap)
    if mode is WriteMode.APPEND:
        compact_table(table)
    else:
        pytest.raises(ConcurrentWriteError, compact_table, table)
    assert read_ids(table) == ids


def test_mirror_writes_only_changed_partitions_and_matches_source(spark, run):
    target = run.table("mirrors", "test", ("part",))
    schema = "part string, inner struct<a: string>, text string"
    unchanged_rows = [
        ("007", None, "x"),
        ("007", None, "x"),
        ("a/b=c %2F", ("1",), ""),
        (None, None, None),
    ]
    old_rows = [
        ("struct", None, ""),
        ("times", None, "x"),
        ("blank", None, None),
        ("gone", None, "x"),
    ]
    new_rows = [
        ("struct", (None,), ""),
        *[("times", None, "x")] * 2,
        ("blank", None, ""),
        ("new", None, ""),
    ]

    def sync(rows):
        source_df = spark.createDataFrame(rows, schema).coalesce(2).cache()
        actions = {
            partition: action
            for partition, action, _ in mirror_table(source_df, target.path, "part")
        }
        assert target.read().schema == source_df.schema
        assert_same_rows(target.read(), collect_rows(source_df))
        return actions

    assert set(sync(unchanged_rows + old_rows).values()) == {"added"}
    initial_files = list_data_files(target)
    expected = dict.fromkeys(("007", "a/b=c %2F", None), "unchanged") | {
        "gone": "removed",
        "new": "added",
    }
    assert sync(new_rows + unchanged_rows[::-1]) == expected | dict.fromkeys(
        ("struct", "times", "blank"), "replaced"
    )
    assert len(initial_files & list_data_files(target)) == 3
    assert set(sync([]).values()) == {"removed"}


def test_mirror_uses_stored_metadata_unless_verifying_or_schema_changes(
    spark, run, lake
):
    source_df = spark.range(6).selectExpr("id", "id % 2 part")
    target = run.table("mirrors", "test", ("part",))

    def sync(df, **options):
        return [
            action
            for _, action, _ in sorted(mirror_table(df, target.path, "part", **options))
        ]

    sync(source_df)
    # Simulate an out-of-band write by duplicating a data file.
    (file,) = lake.rglob("part=1/*.parquet")
    pq.write_table(pq.ParquetFile(file).read(), file.with_name("stray.parquet"))
    assert sync(source_df) == ["unchanged"] * 2 and target.history.numbers() == [0, 1]
    assert sync(source_df, verify=True) == ["unchanged", "replaced"]
    target.write(source_df.where("id = 0"), WriteMode.APPEND)
    assert sync(source_df) == ["replaced", "unchanged"]
    assert sync(source_df.withColumnRenamed("id", "key")) == ["replaced"] * 2
    assert sorted(row.key for row in target.read().collect()) == list(range(6))


@pytest.mark.parametrize("value", ["''", "current_timestamp()"])
def test_mirror_rejects_partition_values_that_do_not_round_trip(spark, run, value):
    with pytest.raises(ValueError):
        mirror_table(
            spark.sql(f"select 1 id, {value} part"), run.path("mirrors", "test"), "part"
        )


def test_mirror_job_is_idempotent(spark, awkward_dir, run):
    reports = (table_mirror(spark, awkward_dir, run.at(run.now)) for _ in range(2))
    assert [{row.action for row in report_df.collect()} for report_df in reports] == [
        {"added"},
        {"unchanged"},
    ]


def test_incremental_clone_writes_only_changed_partitions_and_matches_source(
    spark, run, tmp_path
):
    target = Table(spark, run.path("partner", "shared", "episodes"), ("data_particao",))

    def clone(name, days, partition_by=("episodes=data_particao",)):
        rows = [
            {"episode_id": key, "data_particao": day and date(2026, 1, day)}
            for key, day in enumerate(days)
        ]
        options = {
            "tables": ["episodes"],
            "destinations": ["partner.shared"],
            "partition_by": partition_by,
        }
        report_df = tables_clone(
            spark,
            write_tables(tmp_path / name, episodes=rows),
            run.at(run.now),
            **options,
        )
        assert report_df.select("row_count", "differing_rows").collect() == [
            (len(rows), 0)
        ]
        assert_same_rows(target.read().select("episode_id", "data_particao"), rows)
        return list_data_files(target)

    unpartitioned_files = clone("whole", [1, None, 2, 3], partition_by=())
    first_files = clone("first", [1, None, 2, 3])
    second_files = clone("second", [1, None, 2, 2, 4])
    assert not unpartitioned_files & first_files and len(second_files) == 4
    assert {Path(path).parent.name[-2:] for path in second_files - first_files} == {
        "02",
        "04",
    }


@pytest.mark.parametrize("entry", ["episodes", "episode=data_particao"])
def test_clone_rejects_invalid_partition_spec(spark, run, entry):
    with pytest.raises(ValueError):
        tables_clone(spark, "", run, partition_by=[entry])
