"""Clone tables to other datasets and verify that each clone matches its source."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.compare import checksum, differing_rows
from wardlake.operators.rows import create_small_df
from wardlake.plans.databases.mirrors import mirror_table
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sinks.tables import Table, build_schema_metadata
from wardlake.sources.database import open_database

CLONE_SUFFIX = "_cloned"
REPORT_SCHEMA = "destination string, source_table string, row_count bigint, column_count int, differing_rows bigint"


def _copy_unpartitioned(source_df: DataFrame, path: str) -> DataFrame:
    target = Table(source_df.sparkSession, path, folders=())
    pending_write = target.draft()
    source_df.write.parquet(pending_write.path)
    target.publish(pending_write, notes=build_schema_metadata(source_df.schema))
    return target.scans(target.partitions())[0]


def _copy_partitioned(
    source_df: DataFrame, path: str, partition_column: str
) -> DataFrame:
    mirror_table(source_df, path, partition_column)
    return Table(source_df.sparkSession, path, (partition_column,)).read()


def clone_table(
    run: Run,
    source_df: DataFrame,
    table: str,
    source_dataset: str,
    destinations: Sequence[str],
    partition_column: str | None = None,
) -> list[tuple]:
    """Overwrite the clone in each ``project.dataset`` in order, and return a ``REPORT_SCHEMA`` row per final clone.

    If the source and destination datasets have the same name, the clone gets a suffix to distinguish it from the
    original. A row-level comparison runs only on a checksum mismatch. With ``partition_column``, partitions whose
    stored checksums still match are kept, and only the others are written.
    """
    clones_by_path = {}
    for project, dataset in (destination.split(".") for destination in destinations):
        name = table + CLONE_SUFFIX if dataset == source_dataset else table
        path = run.path(project, dataset, name)
        clone_df = (
            _copy_partitioned(source_df, path, partition_column)
            if partition_column
            else _copy_unpartitioned(source_df, path)
        )
        clones_by_path[path] = f"{dataset}.{name}", clone_df

    clone_dfs = [clone_df for _, clone_df in clones_by_path.values()]
    source_checksum, *clone_checksums = run_concurrently(
        run.spark, *(functools.partial(checksum, df) for df in (source_df, *clone_dfs))
    )
    return [
        (
            name,
            table,
            clone_checksum.rows,
            len(clone_df.columns),
            (
                0
                if clone_checksum == source_checksum
                else differing_rows(source_df, clone_df)
            ),
        )
        for (name, clone_df), clone_checksum in zip(
            clones_by_path.values(), clone_checksums
        )
    ]


def tables_clone(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    tables: Sequence[str] = ("health_units", "episodes", "warehouse_jobs"),
    source_dataset: str = "origem",
    destinations: Sequence[str] = ("main.destino", "main.destino", "partner.origem"),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Clone tables to each ``project.dataset`` in order, verify each final clone against its source and log the result.

    Partners get their own copy, with types, nulls and duplicates preserved, and never access the source. Tables listed
    in ``partition_by`` as ``table=column`` are copied by partition, so later runs write only the changed partitions.
    """
    partition_columns = dict(entry.partition("=")[::2] for entry in partition_by)
    if not (
        partition_columns.keys() <= set(tables) and all(partition_columns.values())
    ):
        raise ValueError(
            "Each entry of partition_by must be table=column, for a table that is cloned"
        )
    run = run or Run.trial(spark)
    database = open_database(spark, data_dir)

    def clone(table: str) -> list[tuple]:
        return clone_table(
            run,
            database.read(table),
            table,
            source_dataset,
            destinations,
            partition_columns.get(table),
        )

    reports = run_concurrently(
        spark, *(functools.partial(clone, table) for table in dict.fromkeys(tables))
    )
    return run.append(
        run.table("logs", "clones"),
        create_small_df(spark, itertools.chain(*reports), REPORT_SCHEMA),
    )
