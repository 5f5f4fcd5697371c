"""Tests common to all jobs: empty input handling, CLI invocation, predicate pushdown and column pruning."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.support import write_tables
from wardlake import cli
from wardlake.catalog import JOBS
from wardlake.session import (
    SPARK_ERRORS,
    checkpoint_root,
    run_concurrently,
    scratch_scope,
    materialize_parquet,
)
from wardlake.storage import Folder

REQUIRED_OPTIONS = {"table": "visit_records", "schema": "app", "key": "row_id"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables_without_cross_joins_or_python_udfs(
    spark, empty_dir, executed_plans, name
):
    parameters = inspect.signature(JOBS[name]).parameters
    result_df = JOBS[name](
        spark,
        empty_dir,
        **{key: value for key, value in REQUIRED_OPTIONS.items() if key in parameters},
    )
    result_df.collect()
    assert executed_plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        "".join(executed_plans),
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("file_inventory", "GreaterThanOrEqual(modified_at", "payload"),
        ("lab_requests", "EqualTo(feed,lab)", "error_text"),
        ("usage_alerts", "LessThan(created_at", "parametros_adicionais"),
        ("cited_cases", "EqualTo(page_kind,case)", "body"),
        ("stock_snapshot_check", "StringStartsWith(file_path,stock/)", "modified_at"),
        ("build_cost", "StringStartsWith(query_text", "job_user"),
    ],
)
def test_scan_pushes_down_filters_and_prunes_columns(
    spark, awkward_dir, name, pushed, unread
):
    plan = physical_plan(JOBS[name](spark, awkward_dir))
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread not in "".join(re.findall("ReadSchema: .*", plan))


def test_cli_passes_run_timestamp_lake_path_and_typed_options(
    spark, awkward_dir, tmp_path, lake
):
    common_args = [
        "--data",
        awkward_dir,
        "--lake",
        str(lake),
        "--now",
        "2026-02-11T09:00",
    ]
    cli.main(
        ["daily_incident_report", *common_args, "--output", str(tmp_path / "counts")]
    )
    assert [
        row.code for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    ] == ["W2"]
    assert (lake / "reports/incidents/day=2026-02-10").exists()

    args = cli.build_argument_parser().parse_args(
        [
            "lab_window_coverage",
            *common_args,
            "--first",
            "D-1",
            "--hours-per-window",
            "12",
        ]
    )
    assert cli.run_job(cli.create_run(spark, args), args).count() == 2 * 9


def test_strict_mode_loads_valid_data_before_failing(spark, awkward_dir, lake):
    with pytest.raises(SystemExit, match="1 in logs/registry_unreadable_archives"):
        cli.main(
            [
                "registry_export_load",
                "--data",
                awkward_dir,
                "--lake",
                str(lake),
                "--strict",
            ]
        )
    assert (lake / "registry/envelopes/target_table=Vinculos_01").exists()
    cli.main(
        [
            "registry_export_load",
            "--data",
            awkward_dir,
            "--archives",
            "*/r1/*",
            "--strict",
        ]
    )


def test_cli_prints_rows_only_when_output_is_not_saved(
    spark, awkward_dir, lake, capsys
):
    cli.main(["visits_window_load", "--data", awkward_dir, "--lake", str(lake)])
    assert capsys.readouterr().out == ""
    cli.main(["visits_window_load", "--data", awkward_dir])
    assert "paciente_nome" in capsys.readouterr().out


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists scratch entries left by the test, excluding Spark's RDD checkpoints."""
    scratch_dir = Folder(checkpoint_root(spark))
    initial_entries = set(scratch_dir.names())
    return lambda: [
        name
        for name in scratch_dir.names()
        if name not in initial_entries and not name.startswith("rdd-")
    ]


def test_cli_cleans_up_scratch_data_and_keeps_output_even_on_failure(
    spark, awkward_dir, tmp_path, new_scratch
):
    command = [
        "lab_results_load",
        "--data",
        awkward_dir,
        "--output",
        f"{tmp_path}/results",
    ]
    cli.main(command)
    with pytest.raises(SPARK_ERRORS, match="already exists"):
        cli.main(command)
    assert new_scratch() == [] and spark.read.parquet(f"{tmp_path}/results").count() > 0


def test_unit_api_load_cleans_up_parsed_responses(spark, awkward_dir, run, new_scratch):
    envelopes_df = JOBS["unit_api_load"](spark, awkward_dir, run)
    assert new_scratch() == [] and envelopes_df.count() > 0


def test_scratch_scope_cleans_up_after_concurrent_actions(spark, new_scratch):
    with scratch_scope(spark, "test"):
        assert run_concurrently(
            spark, *[lambda: materialize_parquet(spark.range(3)).count()] * 2
        ) == [3, 3]
    assert new_scratch() == []


def test_every_job_prints_cli_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit):
            cli.build_argument_parser().parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out
