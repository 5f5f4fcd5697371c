"""Flatten nested laboratory batches into three linked tables: requests, exams and results.

Providers send each child as an array or a single object, or omit it. IDs are derived from content, so a request has the
same ID in every fetch, and a corrected result has the same ID as the original.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardlake.clock import HISTORY_START, TRIAL_RUN_TIME, start_of_day, resolve_date
from wardlake.functions import json
from wardlake.functions.arrays import merge_maps, prefix_keys
from wardlake.functions.ids import uuid5
from wardlake.operators.calendar import generate_time_windows
from wardlake.operators.rows import (
    filter_by_values,
    repartition_if_few_files,
    with_columns_evaluated_once,
)
from wardlake.operators.widen import collect_fields_by_table, expand_map_to_columns
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize_parquet
from wardlake.sources.database import TimeWindow
from wardlake.sources.responses import (
    is_successful,
    filter_by_period_start,
    read_feed,
    with_parsed_document,
)

# Provider for each planning area that has laboratory service.
AREA_PROVIDERS = dict.fromkeys(
    ("10", "21", "22", "31", "32", "33", "40", "51"), "lab_a"
) | {"52": "lab_b"}
# Batch-level status codes: 200 means the batch has results, and 501 means there are none for the period.
ACCEPTED_STATUSES = ("200", "501")
# Natural key fields of a request, an exam and a result, in the order they are hashed.
REQUEST_KEY = (
    "codigoLis",
    "codigoApoio",
    "dataPedido",
    "paciente.nome",
    "codunidade",
    "origem",
    "paciente.cpf",
)
EXAM_KEY = ("codigoExame", "codigoApoio", "dataAssinatura")
RESULT_KEY = ("codigoApoio", "descricaoApoio")


def _key_parts(node: Column, key_fields: Sequence[str]) -> list[Column]:
    """Serialize the key fields. To match existing IDs, a missing field becomes ``""`` and a null one ``"None"``."""

    def serialize_field(path: str) -> Column:
        return coalesce(
            json.get_scalar_text(node, path),
            when(json.at(node, path).isNull(), "").otherwise("None"),
        )

    return [serialize_field(f"$.{name}") for name in key_fields]


def build_request_key(request: Column) -> Column:
    return concat_ws("|", *_key_parts(request, REQUEST_KEY))


def build_exam_id(exam: Column, request_id: Column) -> Column:
    return uuid5(concat_ws("|", request_id, *_key_parts(exam, EXAM_KEY)))


def result_id(result: Column, parent_id: Column) -> Column:
    return uuid5(concat_ws("|", *_key_parts(result, RESULT_KEY), parent_id))


def extract_exams(request: Column) -> Column:
    return json.get_objects(request, "$.exames.exame")


def extract_results(exam: Column) -> Column:
    return json.get_objects(exam, "$.resultados.resultado")


def _extract_prefixed_fields(node: Column, child_name: str) -> Column:
    return prefix_keys(json.get_scalar_map(node, f"$.{child_name}"), f"{child_name}_")


def extract_request_fields(request: Column, batch_fields: Column) -> Column:
    details = map_concat(
        batch_fields,
        _extract_prefixed_fields(request, "paciente"),
        _extract_prefixed_fields(request, "responsaveltecnico"),
    )
    return merge_maps(json.get_scalar_map(request), details)


def extract_exam_fields(exam: Column) -> Column:
    return merge_maps(
        json.get_scalar_map(exam), _extract_prefixed_fields(exam, "solicitante")
    )


def validate_batches(responses: DataFrame, keep_digits: bool = True) -> DataFrame:
    """Add the parsed ``document`` and the rejection reason, ``refusal``, which is null for an accepted batch."""
    rejection_reason = (
        when(~is_successful(), "request failed")
        .when(col("document").isNull(), "unreadable body")
        .when(~json.is_non_empty_object("document", "$.lote"), "no batch")
        .when(
            ~json.get_text_or_json("document", "$.lote.status").isin(
                *ACCEPTED_STATUSES
            ),
            "batch reports an error",
        )
    )
    return with_columns_evaluated_once(
        with_parsed_document(responses, keep_digits), refusal=rejection_reason
    )


def explode_requests(batches: DataFrame, keep_refused: bool = False) -> DataFrame:
    """Explode accepted batches to one row per ``request``, with its ``position``, ``key``, ``id`` and ``batch_fields``.

    In a small table one batch can hold a large share of the requests, so they are repartitioned before parsing to avoid
    skew. With ``keep_refused``, a batch that yields no requests keeps one row with a null position.
    """
    accepted_document = when(col("refusal").isNull(), col("document"))
    explode = posexplode_outer if keep_refused else posexplode
    requests = batches.withColumn(
        "batch_fields", _extract_prefixed_fields(accepted_document, "lote")
    ).select(
        "response_id",
        "fetched_at",
        col("endpoint").alias("provider"),
        "refusal",
        "batch_fields",
        explode(
            json.get_objects(accepted_document, "$.lote.solicitacoes.solicitacao")
        ).alias("position", "request"),
    )
    keyed_requests = with_columns_evaluated_once(
        repartition_if_few_files(requests, "response_id", "position"),
        key=build_request_key(col("request")),
    )
    return keyed_requests.withColumn("id", uuid5(col("key")))


def explode_exams(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode requests to one row per ``exam``, with its ``position`` in the request and its ``id``.

    The request's position and ID are renamed to ``request_position`` and ``solicitacao_id``. With ``keep_empty``, a row
    without exams is kept with a null position.
    """
    explode = posexplode_outer if keep_empty else posexplode
    parents = requests.withColumnsRenamed(
        {"position": "request_position", "id": "solicitacao_id"}
    )
    exams = parents.select(
        "*", explode(extract_exams(col("request"))).alias("position", "exam")
    ).drop("request")
    return exams.withColumn("id", build_exam_id(col("exam"), col("solicitacao_id")))


def lab_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per laboratory request, with its batch, patient and technician details.

    ``fields`` holds the scalar fields as strings. Batch, patient and technician fields are prefixed with the name of
    their parent object. A request has the same ``id`` in every fetch.
    """
    request = col("request")
    return explode_requests(validate_batches(read_feed(spark, data_dir, "lab"))).select(
        "response_id",
        "position",
        "id",
        size(extract_exams(request)).alias("exams"),
        extract_request_fields(request, col("batch_fields")).alias("fields"),
    )


def lab_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per laboratory exam, linked to its request, with the requester's details.

    Exams that have no results yet are included; ``results`` holds each exam's result count.
    """
    exam = col("exam")
    return explode_exams(
        explode_requests(validate_batches(read_feed(spark, data_dir, "lab")))
    ).select(
        "response_id",
        "request_position",
        "position",
        "solicitacao_id",
        "id",
        size(extract_results(exam)).alias("results"),
        extract_exam_fields(exam).alias("fields"),
    )


def _parse_requests(responses: DataFrame) -> DataFrame:
    """Parse requests with their exams and results still nested, so that one parse serves all three tables."""

    def parse_exam(exam: Column, exam_id: Column) -> Column:
        results = transform(
            extract_results(exam),
            lambda result: struct(
                result_id(result, exam_id).alias("id"),
                json.get_scalar_map(result).alias("fields"),
            ),
        )
        return struct(
            exam_id.alias("id"),
            extract_exam_fields(exam).alias("fields"),
            results.alias("results"),
        )

    request = col("request")
    requests = explode_requests(validate_batches(responses), keep_refused=True)
    requests = with_columns_evaluated_once(
        requests, request_id=col("id"), exams=extract_exams(request)
    )
    exam_ids = transform("exams", lambda exam: build_exam_id(exam, col("request_id")))
    return requests.select(
        "response_id",
        "fetched_at",
        "provider",
        "refusal",
        "position",
        col("request_id").alias("id"),
        extract_request_fields(request, col("batch_fields")).alias("fields"),
        zip_with("exams", exam_ids, parse_exam).alias("exams"),
    )


def _explode_children(
    parents: DataFrame, array_col: str, parent_id_col: str, position_col: str
) -> DataFrame:
    """Explode an array of parsed structs to one row per child, keeping the parent's lineage columns."""
    lineage = parents.drop("fields").withColumnRenamed("id", parent_id_col)
    return (
        lineage.select("*", posexplode(array_col).alias(position_col, "one"))
        .select("*", "one.*")
        .drop(array_col, "one")
    )


def _field_names_by_level(table_names: Iterable[str]) -> Column:
    """Map each of the three table names to the field names a parsed request has at that nesting level."""

    def get_field_names(nodes: Column) -> Column:
        return array_distinct(
            flatten(transform(nodes, lambda node: map_keys(node["fields"])))
        )

    field_names = array(
        map_keys("fields"),
        get_field_names(col("exams")),
        get_field_names(flatten("exams.results")),
    )
    return map_from_arrays(lit(list(table_names)), field_names)


def lab_results_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    areas: Sequence[str] = (),
    since: str | date | None = None,
    through: str | date | None = None,
) -> DataFrame:
    """Append laboratory requests, exams and results to three staging tables, parents first; return the results.

    The load can be filtered by area and by the start date of the batch period. Rejected batches are logged.
    Rows keep their positions in the batch, because a later occurrence of a result corrects an earlier one.
    """
    run = run or Run.trial(spark)
    responses = filter_by_period_start(
        filter_by_values(read_feed(spark, data_dir, "lab"), "area", areas),
        run.today,
        since,
        through,
    )
    parsed = materialize_parquet(_parse_requests(responses))

    source_cols = ("response_id", "fetched_at", "provider")
    requests = (
        parsed.dropna(subset="position")
        .drop("refusal")
        .withColumnRenamed("position", "request_position")
    )
    exams = _explode_children(requests, "exams", "solicitacao_id", "exam_position")
    results = _explode_children(exams, "results", "exame_id", "result_position")
    dfs_by_table = {
        "solicitacoes": requests.drop("exams"),
        "exames": exams.drop("results"),
        "resultados": results,
    }

    def write_staging_tables() -> None:
        fields_by_table = collect_fields_by_table(
            requests.select(F.explode(_field_names_by_level(dfs_by_table))),
            "key",
            col("value"),
        )
        for name, df in dfs_by_table.items():
            table = run.table("lab", name)
            run.land(table, expand_map_to_columns(df, table, fields_by_table[name]))

    rejected_batches = parsed.where(col("refusal").isNotNull()).select(
        *source_cols, "refusal"
    )
    run_concurrently(
        spark,
        write_staging_tables,
        lambda: run.log("lab_refused_batches", rejected_batches),
    )
    return results.select(
        "response_id", "solicitacao_id", "exame_id", "id", "provider", "fields"
    )


def lab_window_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str | date = HISTORY_START,
    until: str | date = "D-0",
    hours_per_window: float = 1.5,
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Classify each expected extraction window and area, up to the start of ``until``, as loaded, failed or missing.

    The extraction client uses this to decide what to refetch. A window has failed if it was fetched but never accepted.
    """
    start, end = (start_of_day(resolve_date(day, now.date())) for day in (first, until))
    area_providers = map_from_arrays(
        lit(list(AREA_PROVIDERS)), lit(list(AREA_PROVIDERS.values()))
    )
    expected_windows = generate_time_windows(
        spark, start, end, hours_per_window
    ).select("*", F.explode(area_providers).alias("area", "provider"))
    responses = read_feed(spark, data_dir, "lab").where(
        TimeWindow("range_start", start, end).condition()
    )
    fetch_counts = (
        validate_batches(responses, keep_digits=False)
        .groupBy(col("range_start").alias("window_start"), "area")
        .agg(
            count("*").alias("fetches"),
            count_if(col("refusal").isNull()).alias("accepted"),
        )
    )
    status = (
        when(col("accepted") > 0, "loaded")
        .when(col("fetches") > 0, "failed")
        .otherwise("missing")
    )
    return (
        expected_windows.join(fetch_counts, ["window_start", "area"], "left")
        .fillna(0)
        .withColumn("status", status)
    )
