"""Build and test the curated models. Models downstream of a failure are skipped so bad data does not propagate."""

from __future__ import annotations

import functools
import graphlib
import json
from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    lit,
    when,
    zeroifnull,
)

from wardlake import storage
from wardlake.operators.rows import create_small_df
from wardlake.operators.widen import read_fields
from wardlake.plans.feeds.lab import lab_results_load
from wardlake.plans.files.stock import (
    POSITION,
    get_staged_columns,
    stock_position_load,
    get_stock_table,
)
from wardlake.plans.warehouse.checks import READ_ERRORS, store_results
from wardlake.plans.warehouse.models import MODELS, POSITION_COLUMNS, Model
from wardlake.plans.warehouse.selection import (
    find_changed_models,
    select_models,
    definition,
)
from wardlake.run import Run
from wardlake.session import run_concurrently, summarize_error
from wardlake.sinks.tables import Table, build_schema_metadata
from wardlake.sources.raw import read_raw


class Result(NamedTuple):
    """The result of a model build or test. ``row_count`` is total rows for a build and failing rows for a test."""

    stage: int
    model_name: str
    owner_team: str
    test_name: str | None
    result_status: str
    row_count: int | None = None
    message: str | None = None


RESULT_SCHEMA = """
    stage int, model_name string, owner_team string, test_name string, result_status string, row_count bigint,
    message string"""
# Statuses that prevent downstream models from being built.
BLOCKING_STATUSES = ("fail", "error", "skipped")
STATE_FILE = "definitions.json"

# Model inputs keyed by parameter name: DataFrames, and scalar values such as the run time.
Inputs = Mapping[str, DataFrame | Column]


def read_staged_inputs(run: Run) -> dict[str, DataFrame]:
    """Read the models' staging tables, including ``loaded_at``. Columns that have never been loaded are null."""
    visit_columns = "gid row_id id_cnes cpf paciente_nome data_nascimento data_entrada situacao risco urgente queixa created_at"
    request_columns = ["id", "loaded_at"]
    result_columns = [
        *request_columns,
        "solicitacao_id",
        "fetched_at",
        "response_id",
        *POSITION_COLUMNS,
    ]
    requests_table = run.table("lab", "solicitacoes")
    results_table = run.table("lab", "resultados")
    return {
        "staged_visits": run.table("databases", "visit_records").read_text(
            [*visit_columns.split(), "loaded_at"]
        ),
        "staged_lab_requests": read_fields(
            requests_table,
            request_columns,
            ["codunidade", "paciente_cpf", "dataPedido"],
        ),
        "staged_lab_results": read_fields(
            results_table, result_columns, ["codigoApoio", "resultado", "unidade"]
        ),
        "staged_stock": get_stock_table(run, POSITION).read_text(
            get_staged_columns(POSITION)
        ),
    }


def check_staging_freshness(
    run: Run,
    sources: Mapping[str, DataFrame],
    models: Sequence[Model],
    max_age_hours: float,
) -> list[Result]:
    """Check each staging table the models read, and warn if it was not loaded within ``max_age_hours``."""
    owners = {
        name: model.owner
        for model in models
        for name in model.inputs
        if name in sources
    }

    def check_table(name: str) -> Result:
        last_loaded_at = (
            sources[name]
            .agg(F.max(col("loaded_at").try_cast("timestamp_ntz")))
            .first()[0]
        )
        is_fresh = last_loaded_at is not None and run.now - last_loaded_at <= timedelta(
            hours=max_age_hours
        )
        message = (
            f"last loaded at {last_loaded_at}; the limit is {max_age_hours:g} hours"
            if last_loaded_at
            else "never loaded"
        )
        return Result(
            0,
            name,
            owners[name],
            "freshness",
            "pass" if is_fresh else "warn",
            message=message,
        )

    return run_concurrently(
        run.spark, *(functools.partial(check_table, name) for name in owners)
    )


def get_curated_table(run: Run, model: Model) -> Table:
    return run.table(model.dataset, model.name, folders=())


def count_violations(df: DataFrame, model: Model) -> dict[str, int]:
    """Count the total ``rows`` and the violations of each of the model's tests in a single pass."""
    violation_conditions = {name: ~expr(rule) for name, rule in model.rules.items()}
    if not model.key:
        counts = (
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        )
        return df.agg(F.count("*").alias("rows"), *counts).first().asDict()
    violation_conditions["key_not_null"] = expr(
        " or ".join(f"{column} is null" for column in model.key)
    )
    key_counts_df = df.groupBy(*model.key).agg(
        F.count("*").alias("_rows"),
        *(
            count_if(condition).alias(f"_{name}")
            for name, condition in violation_conditions.items()
        ),
    )
    totals_df = key_counts_df.withColumn("_key_unique", col("_rows") - 1).agg(
        *(
            zeroifnull(F.sum(f"_{name}")).alias(name)
            for name in ("rows", "key_unique", *violation_conditions)
        )
    )
    return totals_df.first().asDict()


def _build_model(
    run: Run, stage: int, model: Model, tables: Inputs, test_only: bool
) -> list[Result]:
    make_result = functools.partial(Result, stage, model.name, model.owner)
    if missing_inputs := [
        name for name in model.inputs if name not in tables and not test_only
    ]:
        return [
            make_result(None, "skipped", message=f"needs {', '.join(missing_inputs)}")
        ]
    table = get_curated_table(run, model)
    table_under_test = table if test_only else table.draft()
    try:
        df = (
            table_under_test.read()
            if test_only
            else model.build(*(tables[name] for name in model.inputs))
        )
        if not test_only:
            df.write.parquet(table_under_test.path)
        counts = count_violations(table_under_test.read(df.schema), model)
    except READ_ERRORS as error:
        return [make_result(None, "error", message=summarize_error(error))]
    results = [make_result(None, "success", counts.pop("rows"))]
    for test_name, count in counts.items():
        severity = "warn" if test_name in model.rules else "fail"
        results.append(make_result(test_name, severity if count else "pass", count))
    if not test_only and not any(
        result.result_status in BLOCKING_STATUSES for result in results
    ):
        table.publish(table_under_test, notes=build_schema_metadata(df.schema))
    return results


def build_models(
    run: Run, inputs: Inputs, models: Sequence[Model] = MODELS, test_only: bool = False
) -> list[Result]:
    """Build and test the models, running independent ones concurrently. A failed model's table is not replaced."""
    models_by_name = {model.name: model for model in models}
    tables = dict(inputs)
    results = []
    required_inputs = {name for model in models for name in model.inputs}
    sorter = graphlib.TopologicalSorter(
        {model.name: set(model.inputs) & set(models_by_name) for model in models}
    )
    sorter.prepare()
    for stage, names in enumerate(iter(sorter.get_ready, ()), start=1):
        ready_models = [models_by_name[name] for name in sorted(names)]
        tasks = (
            functools.partial(_build_model, run, stage, model, tables, test_only)
            for model in ready_models
        )
        for model, model_results in zip(
            ready_models, run_concurrently(run.spark, *tasks)
        ):
            results += model_results
            if model.name in required_inputs and not any(
                result.result_status in BLOCKING_STATUSES for result in model_results
            ):
                tables[model.name] = get_curated_table(run, model).read()
        sorter.done(*names)
    return results


def _write_build_results(
    run: Run, models: Sequence[Model], results: Sequence[Result]
) -> None:
    """Write the build results for ``build_report``. Tests are named ``<model>__<test>``."""
    datasets = {model.name: model.dataset for model in models}
    model_name = col("model_name")
    test_name = col("test_name")
    records = ((*result, datasets[result.model_name]) for result in results)
    results_df = create_small_df(
        run.spark, records, f"{RESULT_SCHEMA}, dataset_id string"
    ).withColumns(
        {
            "result_kind": lit("run"),
            "model_name": concat_ws("__", model_name, test_name),
            "relation_name": format_string("`%s`.`%s`", "dataset_id", model_name),
            "message": coalesce(
                "message",
                when(test_name.isNotNull(), format_string("%d rows", "row_count")),
            ),
        }
    )
    store_results(run, results_df, lit("models"))
    run.count_problems(
        "model_results",
        sum(result.result_status in BLOCKING_STATUSES for result in results),
    )


def _build_subset(
    run: Run,
    sources: Inputs,
    models: Sequence[Model],
    selected_models: Sequence[Model],
    test_only: bool = False,
) -> list[Result]:
    """Build the selected models and write the results. Unselected parents are read from their existing tables."""
    external_inputs = {
        name for model in selected_models for name in model.inputs
    }.difference(model.name for model in selected_models)
    parent_tables = {
        model.name: get_curated_table(run, model)
        for model in models
        if model.name in external_inputs
    }
    parent_dfs = {
        name: table.read() for name, table in parent_tables.items() if table.exists()
    }
    results = build_models(run, {**sources, **parent_dfs}, selected_models, test_only)
    _write_build_results(run, selected_models, results)
    return results


def build_selected(
    run: Run,
    sources: Inputs,
    models: Sequence[Model],
    select: Sequence[str] = (),
    exclude: Sequence[str] = (),
    test_only: bool = False,
) -> list[Result]:
    """Rebuild the models returned by ``select_models`` in dependency order, leaving other tables unchanged."""
    return _build_subset(
        run, sources, models, select_models(models, select, exclude), test_only
    )


def get_state_folder(run: Run, dataset: str) -> str:
    return run.path("build_state", dataset)


def build_changed(
    run: Run, sources: Inputs, models: Sequence[Model], state_dir: str
) -> list[Result]:
    """Rebuild the models whose definition hashes differ from those in ``state_dir``, plus their descendants.

    State is saved only if nothing failed, so the next build retries every model that a failed build selected.
    """
    folder = storage.Folder(storage.qualify_path(run.spark, state_dir))
    saved_hashes = json.loads(folder.read(STATE_FILE)) if folder.has(STATE_FILE) else {}
    results = _build_subset(
        run, sources, models, find_changed_models(models, saved_hashes)
    )
    if not any(result.result_status in BLOCKING_STATUSES for result in results):
        folder.write(
            STATE_FILE,
            json.dumps(
                {model.name: definition(model) for model in models}, indent=1
            ).encode(),
        )
    return results


def warehouse_models_build(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    select: Sequence[str] = (),
    exclude: Sequence[str] = (),
    changed_only: bool = False,
    reuse_staging: bool = False,
    test_only: bool = False,
    fresh_hours: float = 26,
) -> DataFrame:
    """Stage visits, lab batches and stock, then build and test the curated models. Log and return the results.

    ``select`` and ``exclude`` accept model names, owners or ``tag:<tag>``, with a ``+`` prefix for ancestors or suffix
    for descendants. ``changed_only`` instead selects models changed since the last successful ``changed_only`` build.
    Unselected models are read from their existing tables. ``reuse_staging`` builds from previously staged data.
    ``test_only`` runs the tests without building. A staging table last loaded more than ``fresh_hours`` ago
    produces a warning.
    """
    if changed_only and (select or exclude or test_only):
        raise ValueError(
            "A build of what has changed takes no selection, and cannot only test"
        )
    run, models = run or Run.trial(spark), select_models(MODELS, select, exclude)
    if not (reuse_staging or test_only):
        visits_df = read_raw(spark, data_dir, "visit_records").withColumnRenamed(
            "id", "gid"
        )
        run_concurrently(
            spark,
            lambda: run.land(run.table("databases", "visit_records"), visits_df),
            lambda: lab_results_load(spark, data_dir, run),
            lambda: stock_position_load(spark, data_dir, run),
        )
    sources = read_staged_inputs(run)
    results = check_staging_freshness(run, sources, models, fresh_hours)
    if changed_only:
        results += build_changed(run, sources, MODELS, get_state_folder(run, "curated"))
    else:
        results += build_selected(run, sources, MODELS, select, exclude, test_only)
    return run.append(
        run.table("logs", "model_results"),
        create_small_df(spark, results, RESULT_SCHEMA),
    )
