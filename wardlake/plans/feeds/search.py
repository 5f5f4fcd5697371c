"""Paginated results from a search service. Each call covers a date range (slice) and is loaded only if complete."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    forall,
    greatest,
    lit,
    map_filter,
    map_keys,
    posexplode,
    size,
    transform,
    trunc,
    when,
    zeroifnull,
    zip_with,
)

from wardlake.functions import json
from wardlake.functions.dates import parse_iso_timestamp, local_date
from wardlake.functions.names import is_column_name, zip_to_map, apply_naming_rule
from wardlake.operators.joins import join_lookup, checkpoint_with_size
from wardlake.operators.rows import (
    filter_by_values,
    get_latest_records,
    with_columns_evaluated_once,
)
from wardlake.plans.feeds.routing import stage_by_endpoint
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sources.responses import (
    RECENCY_COLUMNS,
    filter_by_period_start,
    read_feed,
    with_parsed_document,
)

HITS = "$.hits.hits"
TOLERANCE_PERCENT = 5


def _count(path: str) -> Column:
    return json.text("document", path).try_cast("long")


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Summarize the latest response per page, preferring usable ones. ``usable`` is false if no attempt was usable."""
    hits = F.filter(
        json.elements("document", HITS),
        lambda hit: json.is_non_empty_object(hit, "$._source"),
    )
    has_exact_total = (col("page_no") == 1) & (
        json.text("document", "$.hits.total.relation") == "eq"
    )
    summaries = with_parsed_document(responses).select(
        "call_id",
        "page_no",
        *RECENCY_COLUMNS,
        (col("document").isNotNull() & ~json.is_true("document", "$.timed_out")).alias(
            "usable"
        ),
        array_size(hits).alias("hits"),
        when(has_exact_total, _count("$.hits.total.value")).alias("total"),
        (greatest(_count("$._shards.failed"), _count("$._shards.skipped")) > 0).alias(
            "partial"
        ),
    )
    return get_latest_records(
        summaries, ["call_id", "page_no"], ["usable", *RECENCY_COLUMNS]
    )


def reconcile_hit_counts(
    pages: DataFrame, tolerance_percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Return each call's usable page count, received and reported hit counts, and reconciliation ``verdict``."""
    is_usable = col("usable")
    received = col("received")
    reported = col("reported")
    calls = pages.groupBy("call_id").agg(
        count_if(is_usable).alias("pages"),
        zeroifnull(F.sum(when(is_usable, col("hits")))).alias("received"),
        F.max(when(is_usable, col("total"))).alias("reported"),
        bool_or(is_usable & col("partial")).alias("partial"),
    )
    status = (
        when(col("partial"), "shards")
        .when(reported.isNull(), "no_total")
        .when(
            F.abs(received - reported) * 100.0 > reported * float(tolerance_percent),
            "mismatch",
        )
        .when(received == 0, "empty")
        .otherwise("ok")
    )
    return calls.select(
        "call_id", "pages", "received", "reported", status.alias("verdict")
    )


def explode_hits(responses: DataFrame, default_month: date) -> DataFrame:
    """Return one row per hit. ``fields`` holds all fields by normalized name; ``nested`` lists the non-scalar ones."""
    pages = with_columns_evaluated_once(
        with_parsed_document(responses, keep_digits=True),
        source=transform(
            json.elements("document", HITS), lambda hit: json.members(hit, "$._source")
        ),
    )
    # Names that collide after normalization are numbered in source order, which requires parsing the body again.
    may_collide = exists(
        "source", lambda source: ~forall(map_keys(source), is_column_name)
    )
    key_orders = when(may_collide, json.get_key_orders(col("body"), HITS, "$._source"))
    exploded_hits = posexplode(
        arrays_zip("source", coalesce(key_orders, array()).alias("order"))
    )
    hits = pages.select(
        "response_id", "call_id", "endpoint", exploded_hits.alias("position", "hit")
    ).select("*", "hit.*")
    source = col("source")
    sources = with_columns_evaluated_once(
        hits,
        written=json.get_ordered_keys(source, col("order")),
        requested=json.text(source["data_solicitacao"]),
    )
    request_month = trunc(local_date(parse_iso_timestamp(col("requested"))), "month")
    parsed = with_columns_evaluated_once(
        sources.where(size("source") > 0),
        names=apply_naming_rule("written"),
        texts=transform("written", lambda key: json.get_text_or_json(source[key])),
    )
    nested_fields = zip_with(
        "names", "written", lambda name, key: when(~json.is_scalar(source[key]), name)
    )
    return parsed.select(
        "response_id",
        "position",
        "call_id",
        "endpoint",
        coalesce(request_month, lit(default_month)).alias("data_particao"),
        zip_to_map(col("names"), col("texts")).alias("fields"),
        array_compact(nested_fields).alias("nested"),
    )


def search_slices_reconcile(
    spark: SparkSession, data_dir: str, *, tolerance_percent: float = TOLERANCE_PERCENT
) -> DataFrame:
    """Compare the hits received for each search slice with the total that the service reported.

    The verdict is ``shards`` if any shard failed or was skipped, ``no_total`` if no exact total was reported,
    ``mismatch`` if the difference exceeds the tolerance, and otherwise ``empty`` or ``ok``.
    """
    return reconcile_hit_counts(
        summarize_pages(read_feed(spark, data_dir, "search")), tolerance_percent
    )


def search_hits_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    indexes: Sequence[str] = (),
    since: str | date | None = None,
    through: str | date | None = None,
) -> DataFrame:
    """Append hits from complete slices to one staging table per index, partitioned by request month; log other slices.

    A partial slice would look like a period of low activity, so each slice is loaded in full or not at all. A hit
    without a parsable request timestamp goes to the current month's partition.
    """
    run = run or Run.trial(spark)
    responses = filter_by_period_start(
        filter_by_values(read_feed(spark, data_dir, "search"), "endpoint", indexes),
        run.today,
        since,
        through,
    )
    pages = materialize(summarize_pages(responses))
    calls = reconcile_hit_counts(pages)
    is_complete = col("verdict").isin("ok", "empty")
    valid_pages = join_lookup(
        pages.where("usable"), calls.where(is_complete), "call_id", "left_semi"
    )
    valid_responses = responses.join(
        checkpoint_with_size(valid_pages.select("response_id")).join_side,
        "response_id",
        "left_semi",
    )
    hits = materialize(explode_hits(valid_responses, run.today.replace(day=1)))
    run_concurrently(
        spark,
        lambda: stage_by_endpoint(
            run, "search", hits.drop("nested"), col("data_particao")
        ),
        lambda: run.log("search_refused_slices", calls.where(~is_complete)),
    )
    scalar_fields = map_filter(
        "fields", lambda name, _: ~array_contains("nested", name)
    )
    return (
        hits.withColumn("fields", scalar_fields)
        .drop("nested")
        .withColumnRenamed("endpoint", "target_table")
    )
