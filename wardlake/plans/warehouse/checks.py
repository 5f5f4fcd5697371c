"""Shared helpers for table checks: loading declarations, resolving table names and storing results."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from wardlake import storage
from wardlake.functions.dates import timestamp_lit
from wardlake.plans.files.stock import get_stock_table
from wardlake.run import Run
from wardlake.session import SPARK_ERRORS
from wardlake.sinks.tables import WriteMode
from wardlake.sources.files import landed_files
from wardlake.sources.raw import SCHEMAS, raw_path

T = TypeVar("T")

# Exceptions raised when reading a missing or corrupt table.
READ_ERRORS = (*SPARK_ERRORS, FileNotFoundError)
RESULTS_DATASET = "checks"


def load_declarations(
    run: Run, path_or_declarations: str | Sequence[T], factory: Callable[..., T]
) -> Sequence[T]:
    """Load declarations from a JSON file containing a list of objects, or return a given sequence unchanged."""
    if not isinstance(path_or_declarations, str):
        return path_or_declarations
    with storage.open_file(
        storage.qualify_path(run.spark, path_or_declarations)
    ) as file:
        return [factory(**fields) for fields in json.loads(file.read())]


def named_table(run: Run, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by name, or a lake table by its qualified ``dataset.table`` name."""
    dataset, _, table = name.rpartition(".")
    if dataset:
        return (
            get_stock_table(run, table)
            if dataset == "stock"
            else run.table(dataset, table)
        ).read()
    if name == "landed_files":
        return landed_files(run.spark, data_dir)
    return run.spark.read.parquet(raw_path(data_dir, name))


def store_results(run: Run, results_df: DataFrame, build_key: Column) -> None:
    """Append results using the ``model_results`` schema, with one ``build_id`` per distinct ``build_key``.

    ``build_report`` and ``build_verdicts`` read them when their data directory is the lake's ``checks`` folder.
    """
    timestamps = dict.fromkeys(
        ("build_started", "build_finished"), timestamp_lit(run.now)
    )
    output_df = results_df.withColumns(
        {"build_id": xxhash64(lit(run.id), build_key), **timestamps}
    )
    table = run.table(RESULTS_DATASET, "model_results.parquet", folders=())
    table.write(
        output_df.to(StructType.fromDDL(SCHEMAS["model_results"])), WriteMode.APPEND
    )
