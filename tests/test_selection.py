"""Tests for model selection and change detection in warehouse builds."""

from __future__ import annotations

import graphlib
import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from wardlake.functions import text
from wardlake.operators import rows
from wardlake.plans.monitoring.builds import build_report, build_verdicts
from wardlake.plans.warehouse.area_models import AREA_MODELS
from wardlake.plans.warehouse.build import (
    build_changed,
    get_curated_table,
    warehouse_models_build,
)
from wardlake.plans.warehouse.models import MODELS, Model
from wardlake.plans.warehouse.schedules import area_models_build
from wardlake.plans.warehouse.selection import (
    find_changed_models,
    select_models,
    definition,
)


@pytest.mark.parametrize(
    ("select", "exclude", "chosen"),
    [
        ("", "", "versions visits units area_days area_totals"),
        ("tag:daily tag:weekly", "", "versions visits area_days"),
        ("+tag:digest+", "", "versions visits area_days area_totals"),
        ("+area_days", "tag:monthly", "versions visits area_days"),
        ("units+", "", "units area_days area_totals"),
        ("", "+visits regulacao", "units"),
        ("tag:hourly", "", ""),
    ],
)
def test_selectors(select, exclude, chosen):
    assert [
        model.name
        for model in select_models(AREA_MODELS, select.split(), exclude.split())
    ] == chosen.split()


def test_circular_model_dependency_raises():
    def model_a(model_b):
        return model_b

    def model_b(model_a):
        return model_a

    with pytest.raises(graphlib.CycleError):
        select_models([Model(model_a, "dados"), Model(model_b, "dados")])


def test_change_detection_covers_helpers_and_tests_but_ignores_metadata(monkeypatch):
    saved_definitions = {model.name: definition(model) for model in MODELS}

    def get_changed_names(models=MODELS):
        return {model.name for model in find_changed_models(models, saved_definitions)}

    assert (
        get_changed_names(
            [replace(model, tags=("other",), owner="farmacia") for model in MODELS]
        )
        == set()
    )
    assert get_changed_names([*MODELS[:-1], replace(MODELS[-1], key=("day",))]) == {
        "unit_daily_activity"
    }
    monkeypatch.setattr(rows, "first_rows", rows.spread)
    assert get_changed_names() == {
        "visits",
        "patients",
        "lab_results",
        "unit_daily_activity",
    }
    monkeypatch.setattr(text, "WHITE_SPACE", " ")
    assert "lab_requests" in get_changed_names()


def test_model_definitions_are_stable_across_processes():
    script = "from wardlake.plans.warehouse import models, selection; print(*map(selection.definition, models.MODELS))"
    options = {
        "cwd": Path(__file__).parents[1],
        "env": os.environ | {"PYTHONHASHSEED": "5"},
        "text": True,
    }
    assert subprocess.check_output(
        [sys.executable, "-c", script], **options
    ).split() == list(map(definition, MODELS))


def test_unselected_models_are_not_rewritten(spark, awkward_dir, run):
    def get_files_by_model():
        return {
            model.name: get_curated_table(run, model).read().inputFiles()
            for model in AREA_MODELS
        }

    area_models_build(spark, awkward_dir, run)
    files_before = get_files_by_model()
    area_models_build(
        spark, awkward_dir, run, select=["visits+"], exclude=["tag:monthly"]
    )
    assert {
        name
        for name, files in get_files_by_model().items()
        if files != files_before[name]
    } == {"visits", "area_days"}


def test_failed_build_is_reported_and_retried(spark, run, tmp_path):
    def run_build(column):
        def parent(source):
            return source.select(column)

        def child(parent):
            return parent

        models = [Model(parent, "farmacia"), Model(child, "dados")]
        results = build_changed(
            run.at(run.now), {"source": spark.range(3)}, models, str(tmp_path / "state")
        )
        return [result.result_status for result in results]

    failed = ["error", "skipped"]
    assert list(map(run_build, ("id", "absent", "absent", "id"))) == [
        ["success"] * 2,
        failed,
        failed,
        [],
    ]
    report_df = build_report(spark, run.path("checks")).select(
        "model_name", "result_status", "owner"
    )
    assert report_df.collect() == [("parent", "error", "farmacia")] * 2
    build_statuses = build_verdicts(spark, run.path("checks")).collect()
    assert sorted(row.build_failed for row in build_statuses) == [False, True, True]


def test_curated_build_supports_changed_only_and_tag_selection(spark, awkward_dir, run):
    def run_build(**options):
        results_df = warehouse_models_build(
            spark, awkward_dir, run.at(run.now), reuse_staging=True, **options
        )
        return {
            row.model_name
            for row in results_df.where("result_status = 'success'").collect()
        }

    assert (
        len(run_build(changed_only=True)) == len(MODELS)
        and run_build(changed_only=True) == set()
    )
    assert run_build(select=["tag:weekly"]) == {"patients", "unit_daily_activity"}
