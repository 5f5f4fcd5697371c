"""Declarative data quality tests for stored tables."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from wardlake.functions.names import make_names_unique, sanitize_name
from wardlake.operators.joins import join_lookup
from wardlake.operators.rows import create_small_df
from wardlake.plans.monitoring.builds import FAILING_STATUSES
from wardlake.plans.warehouse.checks import (
    READ_ERRORS,
    load_declarations,
    named_table,
    store_results,
)
from wardlake.run import Run
from wardlake.session import run_concurrently, summarize_error

RESULT_SCHEMA = """
    table_name string, test_kind string, column_name string, failures bigint, status string, message string,
    model_name string"""


@dataclass(frozen=True)
class DataTest:
    """A constraint on a column of a raw table or ``dataset.table``, with a severity of ``fail`` or ``warn``.

    ``kind`` is ``unique``, ``not_null``, ``accepted`` (in ``values``), ``related`` (a foreign key to column ``other``
    of table ``parent``) or ``ordered`` (not less than column ``other``). All kinds except ``not_null`` ignore nulls.
    """

    table: str
    kind: str
    column: str
    severity: str = "fail"
    values: Sequence[object] = ()
    parent: str = ""
    other: str = ""


VISIT_STATES = ("aberto", "em atendimento", "alta", "transferido", "cancelado")
TESTS = (
    DataTest("visit_records", "unique", "row_id"),
    DataTest("visit_records", "not_null", "id_cnes"),
    DataTest("visit_records", "accepted", "situacao", "warn", VISIT_STATES),
    DataTest(
        "visit_records", "related", "id_cnes", parent="health_units", other="id_cnes"
    ),
    DataTest("episodes", "not_null", "cid.id"),
    DataTest(
        "episodes", "related", "paciente.cpf", parent="visit_records", other="cpf"
    ),
    DataTest("episodes", "ordered", "saida_datahora", "warn", other="entrada_datahora"),
    DataTest("health_units", "unique", "id_cnes"),
    DataTest(
        "health_units",
        "accepted",
        "prontuario_episodio_tem_dado",
        "warn",
        ("sim", "não"),
    ),
    DataTest("health_units", "not_null", "bairro"),
)


def find_violations(
    test: DataTest, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return each ``value`` that fails the test, with its full ``row`` or, for duplicates, its ``count``."""
    df = read_table(test.table).select(
        col(test.column).alias("value"), struct("*").alias("row")
    )
    value = col("value")
    non_null_df = df.where(value.isNotNull())
    match test.kind:
        case "not_null":
            return df.where(value.isNull())
        case "unique":
            return non_null_df.groupBy("value").count().where(col("count") > 1)
        case "accepted":
            return non_null_df.where(~value.isin(list(test.values)))
        case "ordered":
            return non_null_df.where(value < col(f"row.{test.other}"))
        case "related":
            parent_keys_df = (
                read_table(test.parent)
                .select(col(test.other).alias("value"))
                .distinct()
            )
            return join_lookup(non_null_df, parent_keys_df, "value", "left_anti")
    raise ValueError(f"There is no test of the kind {test.kind!r}")


def warehouse_tests_run(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    tests: str | Sequence[DataTest] | None = None,
    select: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Test tables without modifying them, write violations to ``test_failures/`` and report whether the run failed.

    ``tests`` is a JSON file that lists each test's table, kind, column, severity, values, parent and other; by default
    the raw tables are tested. ``select`` and ``exclude`` accept table names, test kinds, or test names such as
    ``episodes__not_null__cid_id``. A test that cannot run is reported as an error without stopping the others.
    Results are stored for the build report.
    """
    run = run or Run.trial(spark)
    tests = load_declarations(run, tests or TESTS, DataTest)
    names = make_names_unique(
        (sanitize_name(f"{test.table}__{test.kind}__{test.column}") for test in tests),
        fold=str.lower,
    )

    def is_selected(test: DataTest, name: str) -> bool:
        labels = {name, test.table, test.kind}
        return (not select or not labels.isdisjoint(select)) and labels.isdisjoint(
            exclude
        )

    def run_test(test: DataTest, name: str) -> tuple:
        try:
            violations_df = find_violations(
                test, functools.partial(named_table, run, data_dir)
            )
            failures = run.append(
                run.table("test_failures", name), violations_df
            ).count()
            result = (
                failures,
                test.severity if failures else "pass",
                f"{failures} offenders in test_failures/{name}",
            )
        except (*READ_ERRORS, ValueError) as error:
            result = None, "error", summarize_error(error)
        return test.table, test.kind, test.column, *result, name

    tasks = (
        functools.partial(run_test, *named_test)
        for named_test in zip(tests, names)
        if is_selected(*named_test)
    )
    results = run_concurrently(spark, *tasks)
    failed_test_count = sum(status in FAILING_STATUSES for *_, status, _, _ in results)
    results_df = create_small_df(spark, results, RESULT_SCHEMA)
    report_df = results_df.withColumns(
        dict.fromkeys(("dataset_id", "relation_name"), col("table_name"))
        | {"result_kind": lit("run"), "result_status": col("status")}
    )
    store_results(run, report_df, lit("tests"))
    run.count_problems("model_results", failed_test_count)
    return results_df.drop("message", "model_name").withColumn(
        "run_failed", lit(failed_test_count > 0)
    )
