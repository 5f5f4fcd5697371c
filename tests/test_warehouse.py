from __future__ import annotations

import json
from datetime import timedelta

import pytest

from tests.brute_force import warehouse
from tests.brute_force.feeds import stream_lab_results_upsert
from tests.brute_force.files import stock_position_load
from tests.builders import lab_batch
from tests.support import assert_same_rows, read_rows, write_tables, read_output_rows
from wardlake.plans.monitoring.builds import build_report
from wardlake.plans.warehouse.build import build_models, warehouse_models_build
from wardlake.plans.warehouse.data_tests import DataTest, warehouse_tests_run
from wardlake.plans.warehouse.models import Model
from wardlake.plans.warehouse.source_freshness import source_freshness_check


def test_models_are_deduplicated_and_built_in_dependency_order(spark, data_dir, run):
    results = warehouse_models_build(spark, data_dir, run).collect()
    by_model = {row.model_name: row for row in results if row.test_name is None}
    assert {row.result_status for row in results} <= {"success", "pass", "warn"}
    assert by_model["visits"].row_count == len(
        {row["id"] for row in read_rows(data_dir, "visit_records")}
    )
    assert by_model["lab_results"].row_count == len(stream_lab_results_upsert(data_dir))
    assert by_model["stock_on_hand"].row_count == len(
        {row["sku"] for row in stock_position_load(data_dir)}
    )
    assert by_model["patients"].stage > by_model["visits"].stage
    for name, expected in warehouse.models(data_dir).items():
        assert_same_rows(
            run.table("curated", name).read().select(*next(iter(expected), "*")),
            expected,
        )


def test_lab_results_keep_last_duplicate_in_batch(spark, tmp_path, run):
    results = [{"codigoApoio": "a", "resultado": value} for value in ("9", "10")]
    batch = lab_batch({"exames": {"exame": {"resultados": {"resultado": results}}}})
    warehouse_models_build(
        spark,
        write_tables(tmp_path / "raw", api_responses=[batch]),
        run,
        select=["vigilancia"],
    )
    assert read_output_rows(run, "curated", "lab_results", "resultado") == [("10",)]


def test_failed_key_test_preserves_existing_table(spark, run):
    def copied(source):
        return source

    for source_df in (spark.range(2), spark.range(5).union(spark.range(1))):
        build_models(run, {"source": source_df}, [Model(copied, "dados", ("id",))])
    assert read_output_rows(run, "curated", "copied", "id") == [(0,), (1,)]


def test_warns_on_stale_or_missing_staging_tables(spark, awkward_dir, run):
    def check_freshness(hours_later, **options):
        later_run = run.at(run.now + timedelta(hours=hours_later))
        results_df = warehouse_models_build(
            spark, awkward_dir, later_run, select=["visits"], **options
        )
        return (
            results_df.where("test_name = 'freshness'")
            .select("model_name", "result_status")
            .collect()
        )

    assert check_freshness(0, reuse_staging=True) == [("staged_visits", "warn")]
    assert (
        check_freshness(0)
        == check_freshness(26, test_only=True)
        == [("staged_visits", "pass")]
    )
    assert check_freshness(27, test_only=True) == [("staged_visits", "warn")]


def test_build_report_includes_stale_and_unreadable_sources(
    spark, awkward_dir, tmp_path, run
):
    run.land(run.table("test", "numbers"), spark.range(2))
    config = {
        "table": "test.numbers",
        "loaded_at": "loaded_at",
        "warn_after": "90 minute",
    }
    sources = [
        config | {"name": "late"},
        config | {"name": "none", "where": "id > '5'"},
    ]
    sources += [
        config | {"name": "fine", "warn_after": "91 minute"},
        config | {"name": "gone", "table": "test.gone"},
    ]
    (config_path := tmp_path / "sources.json").write_text(json.dumps(sources))
    source_freshness_check(
        spark,
        awkward_dir,
        run,
        sources=str(config_path),
        check_at=run.now + timedelta(minutes=90),
    )
    report_rows = (
        build_report(spark, run.path("checks"))
        .select("result_status", "summary")
        .collect()
    )
    assert set(report_rows) == {
        ("error", "gone (>=2 day)"),
        ("error", "none (>=2 day)"),
        ("warn", "late (>=90 minute)"),
    }


def test_selected_data_tests_store_failures_and_appear_in_build_report(
    spark, awkward_dir, run
):
    tests = [
        DataTest("visit_records", "unique", "row_id", "warn"),
        DataTest("absent", "unique", "id"),
    ]
    tests += [
        DataTest(
            "visit_records",
            "related",
            "id_cnes",
            "warn",
            parent="health_units",
            other="id_cnes",
        )
    ]
    selection = {"select": ["unique", "related"], "exclude": ["absent"]}
    results_df = warehouse_tests_run(spark, awkward_dir, run, tests=tests, **selection)
    assert (
        results_df.select("failures", "status", "run_failed").collect()
        == [(1, "warn", False)] * 2
    )
    assert read_output_rows(
        run, "test_failures", "visit_records__unique__row_id", "value", "count"
    ) == [(1, 2)]
    assert read_output_rows(
        run, "test_failures", "visit_records__related__id_cnes", "value", "row.row_id"
    ) == [("9999999", 9)]
    assert build_report(spark, run.path("checks")).count() == 2


def test_model_failure_skips_only_downstream_models(spark, run):
    def doubled(source):
        return source.union(source)

    def after_doubled(doubled):
        return doubled

    def broken(source):
        return source.select("absent")

    def warned(source):
        return source

    def after_warned(warned):
        return warned

    builders = (after_doubled, after_warned, doubled, broken, warned)
    models = [
        Model(builder, "dados", ("id",), {"positive": "id > 0"}) for builder in builders
    ]
    results = {
        (row.model_name, row.test_name): row
        for row in build_models(run, {"source": spark.range(3)}, models)
    }
    assert results["doubled", "key_unique"][4:6] == ("fail", 3)
    assert results["warned", "positive"][4:6] == ("warn", 1)
    statuses = [
        results[name, None].result_status
        for name in ("after_doubled", "broken", "after_warned")
    ]
    assert statuses == ["skipped", "error", "success"]


def test_selected_models_are_built_or_tested_against_existing_tables(
    spark, awkward_dir, run
):
    def run_build(**options):
        results_df = warehouse_models_build(
            spark, awkward_dir, run.at(run.now), **options
        ).where("test_name is null")
        return dict(results_df.select("model_name", "result_status").collect())

    assert run_build(select=["dados"], exclude=["visits"], reuse_staging=True) == {
        "patients": "skipped"
    }
    assert run_build(select=["visits"]) == {"visits": "success"}
    assert run_build(select=["dados"], test_only=True) == {
        "visits": "success",
        "patients": "error",
    }
    assert run_build(select=["patients"], reuse_staging=True) == {"patients": "success"}
    with pytest.raises(ValueError, match="vizits"):
        run_build(select=["vizits"])
