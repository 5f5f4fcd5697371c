"""Test large-table behavior (skew, broadcast, repartitioning) on small tables by lowering the size thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.support import assert_same_rows
from wardlake.catalog import JOBS
from wardlake.operators import joins
from wardlake.operators.rows import (
    FILES_PER_CORE,
    get_latest_records,
    repartition_if_few_files,
)


@pytest.fixture
def nothing_is_small(configure, monkeypatch) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.fixture
def skewed(spark):
    return spark.range(60_000, numPartitions=6).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 101)")
    )


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_key_is_reduced_before_shuffle(skewed):
    plan = executed_plan(get_latest_records(skewed, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_lookup_join_splits_skewed_partition(skewed, nothing_is_small):
    joined_df = joins.join_lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in executed_plan(joined_df)
    assert joined_df.where("count is not null").count() == 60_000


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, monkeypatch
):
    keys = joins.checkpoint_with_size(spark.range(100).toDF("key"))
    assert "BroadcastHashJoin" in executed_plan(skewed.join(keys.join_side, "key"))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", keys.size_bytes - 1)
    assert "Broadcast" not in executed_plan(skewed.join(keys.join_side, "key"))


def test_repartition_is_skipped_for_table_with_many_files(spark, tmp_path):
    file_threshold = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    for num_files, expect_shuffle in ((1, True), (file_threshold, False)):
        spark.range(file_threshold, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        plan = executed_plan(
            repartition_if_few_files(
                spark.read.parquet(f"{tmp_path}/{num_files}"), "id"
            )
        )
        assert ("Exchange" in plan) == expect_shuffle


@pytest.mark.parametrize(
    "job",
    [
        "unit_history_load",
        "search_hits_load",
        "period_api_load",
        "drive_tree_listing",
        "stock_position_load",
        "latest_backups_load",
        "city_gazette_load",
        "gazette_digest",
        "incident_list",
        "stale_table_impact",
        "build_cost",
    ],
)
def test_job_output_is_unchanged_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, job
):
    assert_same_rows(
        JOBS[job](spark, awkward_dir), brute_force.expected_rows(job, awkward_dir)
    )
