"""Scheduled builds of the area models, and simulations of those builds in scratch space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.operators.rows import create_small_df, union_all
from wardlake.plans.warehouse import area_models
from wardlake.plans.warehouse.area_models import AREA_MODELS, DATASET
from wardlake.plans.warehouse.build import (
    RESULT_SCHEMA,
    Inputs,
    Result,
    build_changed,
    build_selected,
    get_curated_table,
    get_state_folder,
)
from wardlake.plans.warehouse.models import Model
from wardlake.run import Run
from wardlake.sources.raw import SCHEMAS, read_raw

# (run time, selectors) for an initial full build, a daily build, a weekly build and an on-demand build.
SIMULATED_BUILDS = (
    (datetime(2026, 1, 1), ()),
    (datetime(2026, 1, 17, 6, 30), ("tag:daily",)),
    (datetime(2026, 1, 18, 6, 20), ("tag:weekly",)),
    (datetime(2026, 2, 10, 18), ("+tag:digest+",)),
)


def read_raw_inputs(run: Run, data_dir: str, models: Sequence[Model]) -> Inputs:
    """Return the raw tables the models depend on, plus ``run_time``."""
    table_names = {name for model in models for name in model.inputs if name in SCHEMAS}
    return {name: read_raw(run.spark, data_dir, name) for name in table_names} | {
        "run_time": timestamp_ntz_lit(run.now)
    }


def area_models_build(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    select: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the selected visits-per-area models (e.g. ``tag:daily`` or ``+area_days``) and return the results."""
    run = run or Run.trial(spark)
    results = build_selected(
        run, read_raw_inputs(run, data_dir, AREA_MODELS), AREA_MODELS, select, exclude
    )
    return create_small_df(spark, results, RESULT_SCHEMA)


def area_models_deploy(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    state: str | None = None,
) -> DataFrame:
    """Rebuild the area models changed by a release, plus their descendants, and return the results.

    ``state`` is the directory of the last successful build's definition hashes. By default it is in the same lake.
    """
    run = run or Run.trial(spark)
    inputs = read_raw_inputs(run, data_dir, AREA_MODELS)
    results = build_changed(
        run, inputs, AREA_MODELS, state or get_state_folder(run, DATASET)
    )
    return create_small_df(spark, results, RESULT_SCHEMA)


def _snapshot_model_state(
    run: Run, run_no: int, results: Sequence[Result]
) -> DataFrame:
    """Return each model's status and row count. Safe to evaluate lazily, as later builds only add new versions."""
    statuses = {
        result.model_name: result.result_status
        for result in results
        if result.test_name is None
    }

    def summarize_model(model: Model) -> DataFrame:
        table = get_curated_table(run, model)
        df = table.read() if table.exists() else run.spark.range(0)
        return df.agg(
            lit(run_no).alias("run_no"),
            lit(model.name).alias("model_name"),
            lit(statuses.get(model.name, "unchanged")).alias("status"),
            count("*").alias("row_count"),
            (F.sum("visits") if "visits" in df.columns else lit(None))
            .cast("bigint")
            .alias("visit_total"),
        )

    return union_all(map(summarize_model, AREA_MODELS))


def tagged_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four scheduled builds in a new warehouse. Report which models each rebuilt and every model's totals."""
    base_run, summaries = Run.trial(spark), []
    for run_no, (run_time, select) in enumerate(SIMULATED_BUILDS, start=1):
        run = base_run.at(run_time)
        results = build_selected(
            run, read_raw_inputs(run, data_dir, AREA_MODELS), AREA_MODELS, select
        )
        summaries.append(_snapshot_model_state(run, run_no, results))
    was_built = (col("status") != "unchanged").alias("built")
    return union_all(summaries).select(
        "run_no", "model_name", was_built, "row_count", "visit_total"
    )


def _build_simulated_releases() -> list[list[Model]]:
    """Return five cumulative releases: baseline, no change, new ``visits``, new ``units`` with a broken child, fix."""

    def visits(versions: DataFrame) -> DataFrame:
        return area_models.visits(versions).where(
            ~col("situacao").eqNullSafe("cancelado")
        )

    def units(health_units: DataFrame) -> DataFrame:
        return health_units.where(col("prontuario_episodio_tem_dado") == "sim")

    def area_days(visits: DataFrame, units: DataFrame) -> DataFrame:
        return area_models.area_days(visits.where(col("no_such_column")), units)

    releases = [(), (), (visits,), (visits, units, area_days), (visits, units)]
    release_overrides = (
        {build.__name__: build for build in release} for release in releases
    )
    return [
        [
            replace(model, build=overrides.get(model.name, model.build))
            for model in AREA_MODELS
        ]
        for overrides in release_overrides
    ]


def changed_models_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate five releases (one broken) in a new warehouse, and report every model's state after each."""
    base_run, summaries = Run.trial(spark), []
    inputs = read_raw_inputs(base_run, data_dir, AREA_MODELS)
    for run_no, models in enumerate(_build_simulated_releases(), start=1):
        run = base_run.at(base_run.now)
        summaries.append(
            _snapshot_model_state(
                run,
                run_no,
                build_changed(run, inputs, models, get_state_folder(run, DATASET)),
            )
        )
    return union_all(summaries)
