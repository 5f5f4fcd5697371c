"""Daily health unit feed: one request per unit, endpoint and day, each returning a JSON array."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_entries,
    posexplode,
    size,
    sort_array,
    transform_values,
    when,
    zeroifnull,
)

from wardlake.clock import HISTORY_START, TRIAL_RUN_TIME, resolve_date, resolve_days
from wardlake.functions import json
from wardlake.functions.arrays import case_when
from wardlake.functions.text import fill_null
from wardlake.operators.calendar import explode_date_range
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import (
    filter_by_values,
    dimension_or_total_label,
    with_columns_evaluated_once,
)
from wardlake.run import Run
from wardlake.session import (
    run_concurrently,
    materialize,
    scratch_scope,
    materialize_parquet,
)
from wardlake.sinks.tables import ROUTED_PARTITION_COLUMNS, with_route_partition
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import is_successful, read_feed, with_parsed_document

ENDPOINTS = ("posicao", "movimento", "vacina", "condicao")
# Table name prefixes that differ from the endpoint name.
TABLE_PREFIXES = {
    "posicao": "estoque_posicao",
    "movimento": "estoque_movimento",
    "vacina": "vacinacao",
}
TIMEOUT_RESULT = "Timeout after 90 seconds"


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's responses and add the requested date as ``target_date``."""
    return read_feed(spark, data_dir, "unit").withColumn(
        "target_date", col("range_start").cast("date")
    )


def with_success(requests: DataFrame) -> DataFrame:
    """Add a ``success`` flag (HTTP 200 with a complete JSON array) and the array's ``elements``."""
    return json.with_array_elements(
        requests, when(is_successful(), col("body"))
    ).withColumnRenamed("is_list", "success")


def classify_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request, with its outcome in ``result`` and, if it succeeded, its ``elements``."""
    no_response = col("status_code").isNull()
    result = (
        when(col("success"), "Status Code 200")
        .when(is_successful(), "Unexpected error: unreadable body")
        .when(no_response & (col("error_text") == "timeout"), TIMEOUT_RESULT)
        .when(
            no_response,
            concat(lit("Unexpected error: "), fill_null("error_text", "None")),
        )
        .otherwise(
            concat(
                lit("Status Code "), "status_code", lit(": "), fill_null("body", "None")
            )
        )
    )
    request_cols = (
        "response_id",
        "endpoint",
        "target_date",
        "area",
        "id_cnes",
        "fetched_at",
    )
    return with_success(requests).select(
        *request_cols, "success", result.alias("result"), "elements", "reread"
    )


def build_request_log(requests: DataFrame) -> DataFrame:
    return classify_requests(requests).drop("elements", "reread")


def build_envelopes(outcomes: DataFrame) -> DataFrame:
    """Explode successful responses to one row per array element, as a JSON string with its target table name."""
    endpoint = col("endpoint")
    area = fill_null("area")
    prefix = case_when(
        ((endpoint == name, table) for name, table in TABLE_PREFIXES.items()), endpoint
    )
    return outcomes.select(
        "response_id",
        concat(prefix, lit("_ap"), area).alias("table_name"),
        concat(lit("AP"), area).alias("source_ap"),
        col("id_cnes").alias("source_cnes"),
        "target_date",
        "endpoint",
        posexplode("elements").alias("position", "data"),
    )


def compute_extraction_rates(request_log: DataFrame) -> DataFrame:
    """Compute outcome percentages per endpoint, day and area, with an ``ALL`` rollup across areas.

    A failure message containing 404 means the unit's data is delayed; one containing 503 means an outage.
    """
    is_failed = ~col("success")
    counts_by_area = request_log.groupBy(
        "endpoint", "target_date", fill_null("area", "?").alias("area")
    ).agg(
        F.count("*").alias("requests"),
        count_if("success").alias("success"),
        count_if(is_failed & col("result").contains("404")).alias("delay"),
        count_if(is_failed & col("result").contains("503")).alias("outage"),
    )
    requests, success, delay, outage = map(
        F.sum, ("requests", "success", "delay", "outage")
    )
    outcome_counts = {"success": success, "delay": delay, "outage": outage}
    outcome_counts["other"] = greatest(requests - success - delay - outage, lit(0))
    group_cols = ["endpoint", "target_date"]
    return (
        counts_by_area.groupingSets(
            [[*group_cols, "area"], group_cols], *group_cols, "area"
        )
        .agg(
            dimension_or_total_label("area").alias("scope"),
            requests.alias("requests"),
            *(
                (count * 100.0 / requests).alias(f"{name}_pct")
                for name, count in outcome_counts.items()
            ),
        )
        .drop("area")
        .withColumnRenamed("scope", "area")
    )


def get_failed_requests(request_log: DataFrame) -> DataFrame:
    """Return failed requests, numbered within each endpoint and day by area and fetch time."""
    failures = request_log.where(~col("success")).drop("success")
    numbered = with_position(
        failures,
        ["endpoint", "target_date"],
        [asc_nulls_last("area"), "fetched_at", "response_id"],
    )
    return numbered.select(
        "response_id",
        "endpoint",
        "target_date",
        "position",
        "area",
        "id_cnes",
        "fetched_at",
        "result",
    )


def unit_api_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    endpoints: Sequence[str] = (),
    days: Sequence[str | date] = (),
) -> DataFrame:
    """Append the units' responses as JSON envelopes to one table per endpoint and area, and return the envelopes.

    Also log every request and publish the success rate and failure reports. Defaults to all endpoints and days.
    """
    run = run or Run.trial(spark)
    requests = filter_by_values(
        read_requests(spark, data_dir), "target_date", resolve_days(days, run.today)
    )
    observation = Observation()
    outcomes = classify_requests(filter_by_values(requests, "endpoint", endpoints))
    with scratch_scope(spark, "units"):
        outcomes = materialize_parquet(
            outcomes.observe(observation, count_if("reread").alias("reread")).drop(
                "reread"
            )
        )
        request_log = outcomes.drop("elements")
        routed = with_route_partition(build_envelopes(outcomes), "table_name")
        appended, *_ = run_concurrently(
            spark,
            lambda: run.append(
                run.table("units", "envelopes", ROUTED_PARTITION_COLUMNS), routed
            ),
            lambda: run.append(run.table("logs", "unit_requests"), request_log),
            lambda: run.deliver(
                "unit_extraction_rates", compute_extraction_rates(request_log)
            ),
            lambda: run.deliver(
                "unit_request_failures", get_failed_requests(request_log)
            ),
        )
    target_table = col("table_name").alias("target_table")
    return json.with_scalar_map(
        appended, "fields", col("data"), reread=observation.get["reread"] > 0
    ).select(
        "response_id",
        "position",
        target_table,
        "source_ap",
        "source_cnes",
        "target_date",
        "fields",
        "data",
    )


def unit_extraction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of successful, delayed, unavailable and otherwise failed requests, overall and per area.

    There is one set of rows per endpoint and day. The rates distinguish late-arriving data from a service outage.
    """
    return compute_extraction_rates(build_request_log(read_requests(spark, data_dir)))


def unit_request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extraction's failed requests and failure reasons, numbered by area and fetch time.

    A failure is listed even if a retry succeeded; ``unit_feed_gaps`` shows what is still missing.
    """
    return get_failed_requests(build_request_log(read_requests(spark, data_dir)))


def get_expected_units(units: DataFrame, record_system: str) -> DataFrame:
    """Collect the sorted ``units`` per ``area`` that use ``record_system``. The unit registry bounds the array size."""
    return (
        units.where(
            (col("prontuario_versao") == record_system)
            & col("area_programatica").isNotNull()
        )
        .groupBy(col("area_programatica").alias("area"))
        .agg(sort_array(collect_set("id_cnes")).alias("units"))
    )


def units_per_area(
    spark: SparkSession, data_dir: str, *, record_system: str = "aurora"
) -> DataFrame:
    """Return each planning area's expected units, its request count to date, and the units never queried."""
    expected_units = get_expected_units(
        read_raw(spark, data_dir, "health_units"), record_system
    )
    request_counts = read_feed(spark, data_dir, "unit").groupBy("id_cnes").count()
    unqueried_units = sort_array(
        collect_list(when(col("count").isNull(), col("id_cnes")))
    )
    return (
        expected_units.withColumn("id_cnes", explode("units"))
        .join(request_counts, "id_cnes", "left")
        .groupBy("area", "units")
        .agg(
            zeroifnull(F.sum("count")).alias("requests"),
            unqueried_units.alias("never_asked"),
        )
    )


def unit_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str | date = HISTORY_START,
    last: str | date = "D-1",
    endpoints: Sequence[str] = ENDPOINTS,
    record_system: str = "aurora",
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """List the registered units with no successful response per area, endpoint and day, including those never queried.

    An empty array counts as a success. A unit's area comes from the unit registry, not from the request.
    """
    first, last = (resolve_date(day, now.date()) for day in (first, last))
    expected_units = get_expected_units(
        read_raw(spark, data_dir, "health_units"), record_system
    )
    deliveries = (
        with_success(read_requests(spark, data_dir))
        .where(
            is_successful()
            & col("target_date").between(first, last)
            & col("endpoint").isin(*endpoints)
        )
        .where("success")
        .select("id_cnes", "endpoint", "target_date")
        .join(
            expected_units.select("area", explode("units").alias("id_cnes")), "id_cnes"
        )
        .groupBy("area", "endpoint", "target_date")
        .agg(collect_set("id_cnes").alias("senders"))
    )
    reporting_units = coalesce("senders", array())
    return (
        expected_units.withColumn("endpoint", explode(lit(sorted(set(endpoints)))))
        .withColumn("target_date", explode_date_range(first, last))
        .join(deliveries, ["area", "endpoint", "target_date"], "left")
        .select(
            "area",
            "endpoint",
            "target_date",
            size("units").cast("long").alias("expected"),
            size(reporting_units).cast("long").alias("delivered"),
            array_except("units", reporting_units).alias("missing_units"),
        )
    )


def _infer_element_schema(element: Column) -> Column:
    """Return an object's field names and JSON types, or null if the element is not an object."""
    return map_entries(
        transform_values(json.members(element), lambda _, value: json.kind(value))
    )


def envelope_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the units' JSON records for schema drift: fields that are added, are removed or change type.

    There are few distinct schemas, so rows are counted by schema first and fields are exploded per schema and unit
    instead of per row.
    """
    elements = with_parsed_document(read_requests(spark, data_dir)).select(
        "endpoint",
        "id_cnes",
        "target_date",
        explode(json.elements("document")).alias("element"),
    )
    schema_counts = materialize(
        with_columns_evaluated_once(
            elements, shape=_infer_element_schema(col("element"))
        )
        .where(col("shape").isNotNull())
        .groupBy("endpoint", "id_cnes", "shape")
        .agg(
            F.count("*").alias("rows"),
            F.min("target_date").alias("first"),
            F.max("target_date").alias("last"),
        )
    )
    field_stats = (
        schema_counts.select("*", inline("shape").alias("member_name", "json_type"))
        .groupBy("endpoint", "member_name", "json_type")
        .agg(
            F.sum("rows").alias("occurrences"),
            count_distinct("id_cnes").alias("units"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    totals = schema_counts.groupBy("endpoint").agg(F.sum("rows").alias("objects"))
    share = (col("occurrences") / col("objects")).alias("share")
    return field_stats.join(totals, "endpoint").select(
        "endpoint",
        "member_name",
        "json_type",
        "occurrences",
        share,
        "units",
        "first_date",
        "last_date",
    )
