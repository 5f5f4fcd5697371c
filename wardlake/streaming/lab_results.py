"""Maintain the latest value of each lab result as batches and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    posexplode_outer,
    regexp_extract,
    unix_date,
)
from pyspark.sql.types import StructType

from wardlake.functions import json
from wardlake.functions.dates import ISO_DATE
from wardlake.operators.rows import get_latest_records
from wardlake.plans.feeds import lab
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sinks.keyed import KeyedTable
from wardlake.sinks.tables import WriteMode
from wardlake.sources.responses import RECENCY_COLUMNS
from wardlake.streaming.deliveries import process_available_batches, open_stream

REJECTED_BATCH_LOG = "lab_stream_refused_batches"
OCCURRENCE_COLUMNS = (*RECENCY_COLUMNS, "request_position", "exam_position", "position")
STORED_SCHEMA = """
    id string, exame_id string, resultado string, fetched_at timestamp_ntz, response_id bigint, request_position int,
    exam_position int, position int, week bigint"""


def extract_result_occurrences(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per result, with its source position and the ``week`` of its request.

    The week is parsed from the key used to build the request id, so it is the same for every occurrence of a result,
    and a batch of recent requests affects few shards. Rows without results are kept, with a null position, to preserve
    their ``refusal`` reason.
    """
    request_date = regexp_extract("key", ISO_DATE, 0).try_cast("date")
    exams = lab.explode_exams(
        requests.withColumn("week", floor(unix_date(request_date) / 7)), keep_empty=True
    )
    exams = exams.withColumnsRenamed({"id": "exame_id", "position": "exam_position"})
    return exams.select(
        "*",
        posexplode_outer(lab.extract_results(col("exam"))).alias("position", "result"),
    ).select(
        lab.result_id(col("result"), col("exame_id")).alias("id"),
        "exame_id",
        json.text("result", "$.resultado").alias("resultado"),
        *OCCURRENCE_COLUMNS,
        "week",
        "refusal",
    )


def last_occurrences(results: DataFrame) -> DataFrame:
    return get_latest_records(results, ["id"], OCCURRENCE_COLUMNS)


def stream_lab_results_upsert(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    deliveries: str | None = None,
) -> DataFrame:
    """Upsert the most recently fetched lab results into ``current/lab_results`` and log rejected batches.

    A correction overwrites the previous value, even with null. Results missing from a later fetch are retained.
    """
    run = run or Run.trial(spark)
    results_table = KeyedTable(
        spark,
        run.path("current", "lab_results"),
        StructType.fromDDL(STORED_SCHEMA),
        col("week"),
    )

    def log_rejected(parsed: DataFrame, batch_id: int) -> None:
        rejected = parsed.select(
            "response_id", "refusal", lit(batch_id).alias("batch_no")
        ).dropna()
        run.table("logs", REJECTED_BATCH_LOG, folders=("batch_no",)).write(
            rejected, WriteMode.REPLACE_PARTITIONS
        )
        run.count_problems(REJECTED_BATCH_LOG, rejected.count())

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            extract_result_occurrences(
                lab.explode_requests(lab.validate_batches(batch), keep_refused=True)
            )
        )
        occurrences = parsed.dropna(subset="position").drop("refusal")
        run_concurrently(
            spark,
            lambda: results_table.merge(occurrences, last_occurrences),
            lambda: log_rejected(parsed, batch_id),
        )

    responses = open_stream(
        run, "lab_results", data_dir, "api_responses", deliveries, col("feed") == "lab"
    )
    process_available_batches(run, "lab_results", responses, upsert_batch)
    return results_table.read().select(
        "id", "exame_id", "resultado", "response_id", "fetched_at"
    )
