"""Maintain the append-only ledger of gazette extractions and derive each day's status from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, struct, when
from pyspark.sql.types import StructType

from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.functions.text import trim
from wardlake.run import Run
from wardlake.sinks.tables import WriteMode, Table
from wardlake.sources.raw import SCHEMAS, read_raw

FEDERAL, CITY = FAMILIES = ("dou", "dorj")
LEDGER_TABLE = ("gazette", "status_ledger")


def record_outcomes(
    run: Run, daily_outcomes: DataFrame, date_column: str, gazette_type: str
) -> None:
    """Append each day's ``success``. Call this after writing the data, so success is never recorded before rows exist.

    Each gazette type writes only to its own ledger partition, so both gazettes can be loaded concurrently.
    """
    ledger_rows = daily_outcomes.select(
        date_column, "success", timestamp_ntz_lit(run.now)
    ).toDF("data_publicacao", "extracao_sucesso", "updated_at")
    Table(
        run.spark, run.path(*LEDGER_TABLE, f"tipo_diario={gazette_type}"), folders=()
    ).write(ledger_rows, WriteMode.APPEND)


def read_outcomes(run: Run) -> DataFrame:
    return run.table(*LEDGER_TABLE, folders=("tipo_diario",)).read(
        StructType.fromDDL(SCHEMAS["status_ledger"])
    )


def get_latest_outcomes(ledger: DataFrame) -> DataFrame:
    """Return the latest outcome per day and gazette type. Timestamp ties resolve to failure, then success, then null."""
    updated_at = col("updated_at")
    success = col("extracao_sucesso")
    last_updated_at = F.max(updated_at)
    last_failure_at = F.max(when(~success, updated_at))
    last_success_at = F.max(when(success, updated_at))
    outcome = when(last_failure_at == last_updated_at, False).when(
        last_success_at == last_updated_at, True
    )
    return ledger.groupBy("data_publicacao", "tipo_diario").agg(
        outcome.alias("extracao_sucesso"),
        last_updated_at.alias("updated_at"),
        count("*").alias("tries"),
    )


def summarize_family_outcomes(ledger: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return one row per day in ``ledger`` or ``dates_df``, with a (``succeeded``, ``failed``, ``ok``) struct per family.

    A family is fully extracted if at least one of its gazette types succeeded and none failed.
    """

    def aggregate_family_outcome(family: str) -> Column:
        success = when(
            lower(trim("tipo_diario")).startswith(family), col("extracao_sucesso")
        )
        success_count = count_if(success)
        failure_count = count_if(~success)
        is_complete = (success_count > 0) & (failure_count == 0)
        return struct(
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            is_complete.alias("ok"),
        ).alias(family)

    daily_outcomes = get_latest_outcomes(ledger).unionByName(
        dates_df.select("data_publicacao"), allowMissingColumns=True
    )
    return daily_outcomes.groupBy("data_publicacao").agg(
        *map(aggregate_family_outcome, FAMILIES)
    )


def latest_extraction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ledger outcome and the attempt count for each publication date and gazette type.

    The ledger is append-only, so this represents its current state.
    """
    return get_latest_outcomes(read_raw(spark, data_dir, "status_ledger"))


def gazette_family_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the federal and city gazettes were each fully extracted on each day.

    A missing outcome counts as a failure: a day with digest entries but no outcome for a gazette is not ``ok`` for it.
    """
    day_status = summarize_family_outcomes(
        read_raw(spark, data_dir, "status_ledger"),
        read_raw(spark, data_dir, "digest_entries"),
    )
    return day_status.unpivot("data_publicacao", FAMILIES, "family", "outcome").select(
        "data_publicacao", "family", "outcome.*"
    )
