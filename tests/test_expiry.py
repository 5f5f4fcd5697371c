from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from wardlake.clock import local_now
from wardlake.plans.monitoring.expiry import lake_expiry_plan
from wardlake.session import SPARK_ERRORS
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import WriteMode


def backdate_files_ten_days(lake: Path) -> None:
    for path in lake.rglob("*"):
        os.utime(path, (time.time(), path.stat().st_mtime - 10 * 86_400))


def get_expiry_plan(spark, lake: Path) -> dict[Path, str]:
    return {
        lake / row.folder: row.reason
        for row in lake_expiry_plan(spark, str(lake), now=local_now()).collect()
    }


def merge_ids(run, row_count: int) -> None:
    ids_df = run.spark.range(row_count)
    table = KeyedTable(run.spark, run.path("current", "ids"), ids_df.schema, col("id"))
    table.merge(ids_df, lambda combined_df: combined_df.distinct())


def test_superseded_shard_expires_only_after_retention_period(spark, run, lake):
    merge_ids(run, 2)
    (superseded_shard,) = lake.rglob("shard=0")
    backdate_files_ten_days(lake)
    merge_ids(run, 1)
    assert get_expiry_plan(spark, lake) == {}
    backdate_files_ten_days(lake)
    assert get_expiry_plan(spark, lake) == {superseded_shard: "superseded shard"}
    assert superseded_shard.exists()


@pytest.mark.parametrize("content", [b"", b'{"0": '])
def test_expiry_plan_fails_on_unreadable_commit(spark, run, lake, content):
    merge_ids(run, 1)
    # Simulate a corrupt commit file.
    next(lake.rglob("commits/*.json")).write_bytes(content)
    backdate_files_ten_days(lake)
    with pytest.raises(SPARK_ERRORS, match="Unreadable commit"):
        get_expiry_plan(spark, lake)


def test_stale_drafts_expire_and_last_replaced_version_is_retained(spark, run, lake):
    table = run.table("test", "numbers", folders=())
    stale_draft = table.draft()
    recent_draft = table.draft()
    stale_draft.write(spark.range(9), WriteMode.APPEND)
    for row_count in (1, 2, 3):
        table.write(spark.range(row_count), WriteMode.REPLACE)
        backdate_files_ten_days(lake)
    recent_draft.write(spark.range(8), WriteMode.APPEND)
    reason_by_row_count = {
        spark.read.parquet(str(folder)).count(): reason
        for folder, reason in get_expiry_plan(spark, lake).items()
    }
    assert reason_by_row_count == {1: "replaced contents", 9: "unpublished draft"}
