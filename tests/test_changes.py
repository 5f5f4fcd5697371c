"""Tests for row-level diffs between two versions of a table."""

from __future__ import annotations

import json
import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.test_versions import stage
from wardlake.operators.compare import diff_rows
from wardlake.plans.databases.changes import diff_versions, table_changes
from wardlake.plans.databases.compaction import compact_table
from wardlake.sinks.tables import WriteMode


def net_change_counts(changes_df, key=tuple) -> dict:
    return {
        key(row): count if change_type == "added" else -count
        for change_type, count, row in changes_df.collect()
    }


def net_changes_by_id(table, from_version, to_version) -> dict:
    return net_change_counts(
        diff_versions(table, from_version, to_version), lambda row: int(row.id)
    )


def test_diff_rows_matches_multiset_difference(spark):
    rng = random.Random(1)
    values = [None, "", "a", "A"]
    old_rows, new_rows = (
        [tuple(rng.choices(values, k=3)) for _ in range(150)] for _ in range(2)
    )
    expected = Counter(new_rows)
    expected.subtract(old_rows)
    dfs = (
        spark.createDataFrame(rows, "row string, sign string, `a.b` string")
        for rows in (old_rows, new_rows)
    )
    assert net_change_counts(diff_rows(*dfs)) == {
        row: net_count for row, net_count in expected.items() if net_count
    }


def test_added_column_changes_only_rows_where_it_is_not_null(spark):
    old_df = spark.sql("select id, map('k', id) held from range(2)")
    new_df = spark.sql("select nullif(id, 0) more, map('k', id) held, id from range(2)")
    assert net_change_counts(
        diff_rows(old_df, new_df), lambda row: (row.id, row.more)
    ) == {(1, None): -1, (1, 1): 1}


@pytest.mark.parametrize("separator", [None, ";"], ids=["parquet", "csv"])
def test_diff_reads_only_changed_partitions_and_ignores_rewritten_rows(run, separator):
    table = run.table("databases", "numbers", csv_separator=separator)
    stage(replace(table, max_file_rows=1), {1: range(2), 2: range(2, 5)})
    stage(table, {2: range(3, 6), 3: range(9, 10)}, WriteMode.REPLACE_PARTITIONS)
    compact_table(table)
    assert (
        net_changes_by_id(table, 0, 1)
        == net_changes_by_id(table, 0, 2)
        == {2: -1, 5: 1, 9: 1}
    )
    assert net_changes_by_id(table, 1, 0) == {2: 1, 5: -1, 9: -1}
    assert net_changes_by_id(table, 1, 2) == net_changes_by_id(table, 2, 2) == {}
    input_files = diff_versions(table, 0, 1).inputFiles()
    assert input_files and not any("2026-05-01" in path for path in input_files)


def test_table_changes_reports_rows_removed_by_latest_overwrite(spark, run):
    table = run.table("databases", "numbers")
    stage(table, {1: range(3)}, load_id="first")
    stage(table, {1: range(2)}, WriteMode.REPLACE, load_id="second")
    ((change_type, count, row),) = table_changes(
        spark, "", run, table="numbers"
    ).collect()
    assert (
        change_type,
        count,
        json.loads(row)["id"],
        json.loads(row)["mes_particao"],
    ) == ("removed", 1, "2", "05")
    assert table_changes(spark, "", run, table="numbers", before=1).collect() == []
