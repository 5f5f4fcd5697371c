"""Monthly extracts from an API that returns either a plain array or pages linked by a ``next`` pointer."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    is_variant_null,
    lag,
    lit,
    map_entries,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    trunc,
    when,
    year,
)

from wardlake.clock import TRIAL_RUN_TIME, reporting_month, resolve_date
from wardlake.functions import json
from wardlake.functions.names import zip_to_map, apply_naming_rule
from wardlake.operators.graphs import BfsLevels
from wardlake.operators.rows import (
    filter_by_values,
    first_rows,
    get_latest_records,
    with_columns_evaluated_once,
)
from wardlake.plans.feeds.routing import stage_by_endpoint
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sources.responses import (
    RECENCY_COLUMNS,
    is_successful,
    read_feed,
    with_parsed_document,
)

# This endpoint returns free-form field names and duplicate items.
REGISTER_ENDPOINT = "cadastro"
# The service finalizes each month's data during the first days of the following month.
GRACE_DAYS = 7


def period_label(day: Column) -> Column:
    iso_date = day.cast("date").cast("string")
    return concat(substring(iso_date, 6, 2), lit("/"), substring(iso_date, 1, 4))


def get_latest_result_pages(responses: DataFrame) -> DataFrame:
    """Return the latest HTTP 200 response for each call and page, if it has a non-null ``result``.

    For the register endpoint, ``orders`` holds each item's field names in source order.
    """
    attempts = responses.where(is_successful()).select(
        "call_id",
        "page_no",
        "endpoint",
        "range_start",
        *RECENCY_COLUMNS,
        "status_code",
        "body",
    )
    pages = with_parsed_document(
        get_latest_records(attempts, ["call_id", "page_no"], RECENCY_COLUMNS),
        keep_digits=True,
    )
    pages = with_columns_evaluated_once(
        pages, result=json.at("document", "$.resultado")
    )
    key_orders = coalesce(
        *(
            json.get_key_orders(col("body"), path)
            for path in ("$.resultado.items", "$.resultado")
        )
    )
    register_key_orders = when(col("endpoint") == REGISTER_ENDPOINT, key_orders).alias(
        "orders"
    )
    return pages.where(col("result").isNotNull() & ~is_variant_null("result")).select(
        "call_id",
        "page_no",
        "endpoint",
        period_label(col("range_start")).alias("period"),
        "result",
        register_key_orders,
    )


def _find_page_breaks(pages: DataFrame) -> DataFrame:
    """Find each page that ends a consecutive range (``last``) and the fetched page it links to (``jump``), if any."""
    next_page = json.text("result", "$.next").try_cast("int")
    links = pages.select(
        "call_id", col("page_no").alias("last"), next_page.alias("next")
    )
    fetched_pages = pages.select(
        "call_id", col("page_no").alias("next"), col("page_no").alias("jump")
    )
    return links.join(fetched_pages, ["call_id", "next"], "left").where(
        ~(col("jump") - 1).eqNullSafe(col("last"))
    )


def _in_page_range(page_col: str) -> Column:
    return (col("call_id") == col("call")) & col(page_col).between(
        col("first"), col("last")
    )


def _trace_page_ranges(pages: DataFrame) -> BfsLevels:
    """Follow ``next`` from page 1 of every call. Each ``leg`` is a range of consecutive pages, ``first`` to ``last``.

    Each iteration traverses a whole range, so the iteration count depends on a call's jumps, not its page count.
    """
    page_breaks = _find_page_breaks(pages)
    page_ranges = BfsLevels()
    frontier = pages.where(col("page_no") == 1).select(
        "call_id", col("page_no").alias("start")
    )
    for depth in itertools.count():
        next_ranges = (
            frontier.join(page_breaks, "call_id")
            .where(col("last") >= col("start"))
            .groupBy(col("call_id").alias("call"), col("start").alias("first"))
            .agg(
                F.min("last").alias("last"),
                min_by("jump", "last").alias("jump"),
                lit(depth).alias("leg"),
            )
        )
        if not page_ranges.add(next_ranges):
            return page_ranges
        jump_targets = page_ranges.last.rows.select(
            col("call").alias("call_id"), col("jump").alias("start")
        ).dropna()
        frontier = jump_targets.join(
            page_ranges.whole.join_side, _in_page_range("start"), "left_anti"
        )


def get_reachable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages reachable from page 1 via ``next``. Sorting by ``leg`` and ``page_no`` gives traversal order."""
    page_ranges = _trace_page_ranges(pages).whole
    # Truncate a range that overlaps a previously visited one, so that it ends just before that one starts.
    previous_start = lag("first").over(
        Window.partitionBy("call", "last").orderBy("leg")
    )
    disjoint_ranges = page_ranges._replace(
        rows=page_ranges.rows.withColumn("last", coalesce(previous_start - 1, "last"))
    )
    return pages.join(disjoint_ranges.join_side, _in_page_range("page_no")).select(
        *pages.columns, "leg"
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode reachable pages to one row per item. For the register endpoint, normalize field names and deduplicate."""
    item_array = coalesce(json.elements("result"), json.elements("result", "$.items"))
    exploded = pages.select(
        "*", posexplode(item_array).alias("position", "item")
    ).withColumn("fields", json.get_scalar_map("item"))
    items = exploded.select(
        "call_id", "leg", "page_no", "position", "endpoint", "period", "fields"
    )
    is_register = col("endpoint") == REGISTER_ENDPOINT
    ordered_keys = json.get_ordered_keys("fields", get("orders", "position"))
    normalized = with_columns_evaluated_once(
        with_columns_evaluated_once(exploded.where(is_register), written=ordered_keys),
        names=apply_naming_rule("written"),
        texts=transform("written", lambda key: col("fields")[key]),
    )
    entries = normalized.withColumn(
        "fields", sort_array(map_entries(zip_to_map(col("names"), col("texts"))))
    )
    deduplicated = first_rows(
        entries.select(*items.columns),
        ["call_id", "fields"],
        ["leg", "page_no", "position"],
    )
    return (
        items.where(~is_register)
        .unionByName(deduplicated.withColumn("fields", map_from_entries("fields")))
        .drop("leg")
    )


def period_api_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    endpoints: Sequence[str] = (),
    month: str | date | None = None,
    years: int | None = None,
) -> DataFrame:
    """Append monthly extracts to one staging table per endpoint, partitioned by extraction date; return their items.

    By default all landed data is loaded. ``month`` is any ISO or relative date within the month to load, and
    ``years`` limits the load to that many years, ending with the current year.
    """
    run = run or Run.trial(spark)
    responses = filter_by_values(
        read_feed(spark, data_dir, "period"), "endpoint", endpoints
    )
    period_start = col("range_start").cast("date")
    if month:
        responses = responses.where(
            trunc(period_start, "month")
            == resolve_date(month, run.today).replace(day=1)
        )
    if years:
        responses = responses.where(
            year(period_start).between(run.today.year - years + 1, run.today.year)
        )
    items = materialize(
        explode_page_items(
            get_reachable_pages(materialize(get_latest_result_pages(responses)))
        )
    )
    stage_by_endpoint(run, "periods", items, lit(run.today))
    return items


def get_complete_calls(pages: DataFrame) -> DataFrame:
    """Return the calls whose first page is a plain array, or that have every page up to the reported page count."""
    page_no = col("page_no").cast("long")
    expected_page_count = when(json.is_array("result"), 1).otherwise(
        json.text("result", "$.pageCount").try_cast("long")
    )
    current_and_next = array(
        struct(page_no.alias("number"), lit(True).alias("arrived")),
        struct((page_no + 1).alias("number"), lit(False).alias("arrived")),
    )
    page_numbers = (
        with_columns_evaluated_once(
            pages.where(page_no >= 1), announced=when(page_no == 1, expected_page_count)
        )
        .select("call_id", "announced", inline(current_and_next))
        .groupBy("call_id", "number")
        .agg(bool_or("arrived").alias("arrived"), F.max("announced").alias("announced"))
    )
    first_missing_page = F.min(when(~col("arrived"), col("number")))
    calls = page_numbers.groupBy("call_id").agg(
        (first_missing_page > F.max("announced")).alias("complete")
    )
    return calls.where("complete")


def period_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    years: int = 5,
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Count attempted and complete extracts per endpoint and month over the last ``years`` years.

    Months that were never requested are included. ``due`` flags the months that should be available by now.
    """
    responses = read_feed(spark, data_dir, "period")
    calls = responses.select(
        "endpoint", period_label(col("range_start")).alias("period"), "call_id"
    ).distinct()
    call_counts = (
        calls.join(
            get_complete_calls(get_latest_result_pages(responses)), "call_id", "left"
        )
        .groupBy("endpoint", "period")
        .agg(count("*").alias("calls"), count("complete").alias("complete_calls"))
    )
    months = sequence(
        lit(date(now.year - years + 1, 1, 1)),
        lit(date(now.year, 12, 1)),
        expr("interval 1 month"),
    )
    is_due = col("month") <= reporting_month(now.date(), GRACE_DAYS)
    return (
        responses.select("endpoint")
        .distinct()
        .withColumn("month", explode(months))
        .withColumn("period", period_label(col("month")))
        .join(call_counts, ["endpoint", "period"], "left")
        .select("endpoint", "period", "calls", "complete_calls", is_due.alias("due"))
        .fillna(0)
    )
