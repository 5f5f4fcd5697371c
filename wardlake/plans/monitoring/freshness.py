"""Detect stale warehouse tables (not updated today) and their downstream impact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    sort_array,
    when,
)

from wardlake.clock import TRIAL_RUN_TIME
from wardlake.functions import json
from wardlake.functions.dates import parse_iso_timestamp, to_local_time
from wardlake.operators.graphs import find_nearest_origins
from wardlake.operators.rows import filter_by_values, get_latest_records
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sources.responses import (
    RECENCY_COLUMNS,
    is_successful,
    read_feed,
    with_parsed_document,
)


def _extract_distinct_names(path: str) -> Column:
    return coalesce(
        sort_array(
            array_distinct(array_compact(json.get_string_array("document", path)))
        ),
        array(),
    )


def get_latest_catalog_entries(responses: DataFrame, today: date) -> DataFrame:
    """Return each table's latest catalog entry: ``last_updated``, ``consumers``, ``sources`` and ``fresh`` (updated today)."""
    last_updated = coalesce(
        json.get_text_or_json("document", "$.modified"),
        json.text("document", "$.created"),
    )
    valid_responses = with_parsed_document(responses.where(is_successful())).where(
        json.is_object("document")
    )
    entries = valid_responses.select(
        col("endpoint").alias("table_id"),
        *RECENCY_COLUMNS,
        to_local_time(parse_iso_timestamp(last_updated)).alias("last_updated"),
        _extract_distinct_names("$.affected_projects").alias("consumers"),
        _extract_distinct_names("$.sources").alias("sources"),
    )
    tables = get_latest_records(entries, ["table_id"], RECENCY_COLUMNS).drop(
        *RECENCY_COLUMNS
    )
    return tables.withColumn(
        "fresh", col("last_updated").cast("date").eqNullSafe(today)
    )


def find_affected_consumers(tables: DataFrame) -> DataFrame:
    """Return the stale table count and the oldest known update time among those tables for each affected consumer."""
    return (
        tables.where(~col("fresh"))
        .select(explode("consumers").alias("consumer"), "last_updated")
        .groupBy("consumer")
        .agg(
            count("*").alias("stale_tables"),
            F.min("last_updated").alias("oldest_update"),
        )
    )


def table_freshness_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table_ids: Sequence[str] = (),
) -> DataFrame:
    """Return whether each warehouse table was updated today, and deliver the affected consumers or an all-clear.

    Dates are compared in local time. Tables that were never modified fall back to their creation time.
    """
    run = run or Run.trial(spark)
    tables = materialize(
        get_latest_catalog_entries(
            filter_by_values(
                read_feed(spark, data_dir, "catalog"), "endpoint", table_ids
            ),
            run.today,
        )
    )
    stale_count = count_if(~col("fresh"))
    summary = tables.agg(
        when(stale_count == 0, "all clear").otherwise("stale tables").alias("notice"),
        stale_count.alias("stale_tables"),
    )
    run.deliver(
        "table_freshness",
        summary.unionByName(find_affected_consumers(tables), allowMissingColumns=True),
    )
    affected_projects = when(col("fresh"), array()).otherwise(col("consumers"))
    return tables.select(
        "table_id",
        "last_updated",
        "fresh",
        affected_projects.alias("affected_projects"),
    )


def stale_table_consumers(
    spark: SparkSession, data_dir: str, *, now: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the consumers to notify, each with its stale table count and oldest update time."""
    return find_affected_consumers(
        get_latest_catalog_entries(read_feed(spark, data_dir, "catalog"), now.date())
    )


def stale_table_impact(
    spark: SparkSession, data_dir: str, *, now: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return stale tables and their transitive downstream dependents, each with its nearest stale table.

    A table rebuilt today from a stale source only appears fresh. Start investigating at the nearest stale table.
    """
    tables = materialize(
        get_latest_catalog_entries(
            read_feed(spark, data_dir, "catalog"), now.date()
        ).select("table_id", "fresh", "sources")
    )
    stale_tables = tables.where(~col("fresh")).select(col("table_id").alias("node"))
    lineage = tables.where("fresh").select(
        explode("sources").alias("source"), col("table_id").alias("target")
    )
    return find_nearest_origins(stale_tables, lineage).toDF(
        "table_id", "distance", "nearest_stale"
    )
