"""Ingest tables from each health unit's database into one staging table per source table."""

from __future__ import annotations

import functools
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    split,
    transform,
    when,
    zeroifnull,
)

from wardlake.functions import paths
from wardlake.functions.arrays import case_when
from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.functions.names import sanitize_column_names
from wardlake.operators.joins import SizedDataFrame, checkpoint_with_size
from wardlake.operators.rows import filter_by_values, create_small_df, union_all
from wardlake.plans.monitoring.runs import FAILURE_CAUSES
from wardlake.run import Run
from wardlake.session import (
    SPARK_ERRORS,
    run_concurrently,
    summarize_error,
    materialize,
)
from wardlake.sources.database import Database, open_database
from wardlake.sources.files import landed_files
from wardlake.sources.raw import read_raw

DATABASE_PREFIX = "unit_historic_"
MAX_CONCURRENT_UNITS = 5


class UnitTable(NamedTuple):
    """A table in a unit's database, the ``shared`` table holding all units' rows, and that table's ``unit`` ID column.

    An ``optional`` table exists in a unit's database only if it has rows.
    """

    name: str
    shared: str
    unit: str = "id_cnes"
    optional: bool = False


DATABASE_TABLES = {
    "VISITAS": UnitTable("VISITAS", "visit_records"),
    "ENVIOS": UnitTable("ENVIOS", "api_responses", optional=True),
    "EPISODIOS": UnitTable("EPISODIOS", "episodes", "estabelecimento.id_cnes"),
}


class ExtractResult(NamedTuple):
    """Extracted ``rows`` tagged with ``id_cnes``, plus the ``id_cnes`` and ``error_message`` of each failed unit."""

    rows: DataFrame
    failures: DataFrame


def get_units_with_history(
    units: DataFrame, record_system: str = "aurora"
) -> DataFrame:
    """Return the ID and database name of each registered unit that uses ``record_system`` and has data."""
    has_history = (col("prontuario_versao") == record_system) & (
        col("prontuario_episodio_tem_dado") == "sim"
    )
    database_name = concat(lit(DATABASE_PREFIX), "id_cnes")
    return units.where(has_history).select(
        "id_cnes", database_name.alias("database_name")
    )


def with_restore_status(units: DataFrame, backups: DataFrame) -> SizedDataFrame:
    """Add a ``restored`` flag to each unit. A unit's database is assumed to exist if a backup of it is listed."""
    tokens = split(lower(paths.file_name("file_path")), "_")
    prefixes = transform(
        tokens, lambda _, index: array_join(F.slice(tokens, 1, index), "_")
    )
    candidate_names = backups.select(explode(prefixes).alias("name")).where(
        col("name").startswith(DATABASE_PREFIX)
    )
    join_condition = lower("database_name") == col("name")
    restored_names = candidate_names.join(units, join_condition, "left_semi").distinct()
    return checkpoint_with_size(
        units.join(restored_names, join_condition, "left").withColumn(
            "restored", col("name").isNotNull()
        )
    )


def extract_shared_table(units: SizedDataFrame, shared_df: DataFrame) -> ExtractResult:
    """Extract a shared table's rows for units marked restored by ``with_restore_status``; report the rest as failed."""
    error_message = concat(lit("Cannot open database "), "database_name")
    return ExtractResult(
        shared_df.join(units.where(col("restored")).join_side, "id_cnes", "left_semi"),
        units.rows.where(~col("restored")).select(
            "id_cnes", error_message.alias("error_message")
        ),
    )


def extract_databases(
    units: DataFrame, connect: Callable[[str], Database], table: str
) -> ExtractResult:
    """Extract a table from each unit's database with bounded concurrency. A unit that fails midway yields no rows."""
    spark = units.sparkSession

    def extract_unit(unit_id: str, database_name: str) -> DataFrame | tuple[str, str]:
        try:
            df = sanitize_column_names(connect(database_name).read(table))
            return materialize(df.withColumn("id_cnes", lit(unit_id)))
        except SPARK_ERRORS as error:
            return unit_id, summarize_error(error)

    tasks = (
        functools.partial(extract_unit, unit.id_cnes, unit.database_name)
        for unit in units.toLocalIterator()
    )
    results = run_concurrently(spark, *tasks, limit=MAX_CONCURRENT_UNITS)
    failures = [result for result in results if isinstance(result, tuple)]
    extracted_dfs = [result for result in results if isinstance(result, DataFrame)]
    return ExtractResult(
        union_all(extracted_dfs or [units.select("id_cnes").limit(0)]),
        create_small_df(spark, failures, "id_cnes string, error_message string"),
    )


def load_table(
    run: Run,
    units: DataFrame,
    table: UnitTable,
    extract: Callable[[UnitTable], ExtractResult],
) -> DataFrame:
    """Stage one table for all units, and return each unit's result. A table-level error marks every unit as failed."""
    start_time = time.monotonic()
    target_name = table.name.lower().replace(".", "__")
    target = run.table("unit_history", target_name)
    try:
        df, failures = extract(table)
        run.land(target, df)
    except SPARK_ERRORS as error:
        failures = units.select(
            "id_cnes", lit(summarize_error(error)).alias("error_message")
        ).distinct()
    staged_counts = run.landed(target, ["id_cnes"]).groupBy("id_cnes").count()

    error_message = col("error_message")
    row_count = col("count")
    missing_table_error = when(
        lit(table.optional) & row_count.isNull(), f"Invalid object name '{table.name}'"
    )
    error_cases = (
        (error_message.contains(substring), kind)
        for kind, substring in (*FAILURE_CAUSES, ("other", ""))
    )
    return (
        units.join(failures, "id_cnes", "left")
        .join(staged_counts, "id_cnes", "left")
        .withColumn("error_message", coalesce(error_message, missing_table_error))
        .select(
            "id_cnes",
            lit(table.name).alias("source_table"),
            "database_name",
            lit(target_name).alias("target_table"),
            when(error_message.isNotNull(), "failed")
            .when(row_count > 0, "success")
            .otherwise("empty")
            .alias("status"),
            case_when(error_cases).alias("error_kind"),
            zeroifnull(row_count).alias("table_rows"),
            error_message,
            timestamp_ntz_lit(run.now).alias("started_at"),
            timestamp_ntz_lit(
                run.now + timedelta(seconds=time.monotonic() - start_time)
            ).alias("finished_at"),
        )
    )


def load_tables(
    run: Run,
    data_dir: str,
    units: DataFrame,
    tables: Sequence[str],
    location: str | None,
) -> DataFrame:
    """Stage the given tables for the given units; log and return one result per unit and table."""
    spark = run.spark
    units_with_status = (
        None
        if location
        else with_restore_status(units, landed_files(spark, data_dir, "restore/units/"))
    )

    def connect(database_name: str) -> Database:
        return open_database(spark, location.replace("{database}", database_name))

    def extract(table: UnitTable) -> ExtractResult:
        if location:
            return extract_databases(units, connect, table.name)
        shared_df = open_database(spark, data_dir).read(table.shared)
        return extract_shared_table(
            units_with_status, shared_df.withColumn("id_cnes", col(table.unit))
        )

    requested_tables = (
        DATABASE_TABLES.get(name, UnitTable(name, name))
        for name in dict.fromkeys(tables)
    )
    tasks = (
        functools.partial(load_table, run, units, table, extract)
        for table in requested_tables
    )
    # Read one table at a time from live databases to limit the load on them.
    results = materialize(
        union_all(
            run_concurrently(
                spark, *tasks, limit=1 if location else MAX_CONCURRENT_UNITS
            )
        )
    )
    run.log("unit_history", results, problem=col("status") == "failed")
    return results.drop("error_message", "started_at", "finished_at")


def unit_databases_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    tables: Sequence[str] = tuple(DATABASE_TABLES),
    record_system: str = "aurora",
    only_units: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Load every unit's tables into one staging table per source table, and log one result per unit and table.

    ``location`` is a JDBC URL or path with a ``{database}`` placeholder. If omitted, the shared tables in ``data_dir``
    are read instead. A failed unit or table does not block the others, and ``error_kind`` classifies the failure.
    """
    units = get_units_with_history(
        filter_by_values(
            read_raw(spark, data_dir, "health_units"), "id_cnes", only_units
        ),
        record_system,
    )
    return load_tables(run or Run.trial(spark), data_dir, units, tables, location)


def unit_history_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    tables: Sequence[str] = ("visit_records",),
    record_system: str = "aurora",
    only_units: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Load each unit's visits, and log its status (``success``, ``empty`` or ``failed``) and staged row count.

    Accepts the same options as ``unit_databases_load``. With multiple tables, the result includes ``source_table``.
    """
    results = unit_databases_load(
        spark,
        data_dir,
        run,
        tables=tables,
        record_system=record_system,
        only_units=only_units,
        location=location,
    )
    return results.drop(
        "target_table", "error_kind", *(["source_table"] if len(tables) == 1 else [])
    )
