"""Read landed responses from external APIs and landed pages from public portals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlake.clock import start_of_day, resolve_date
from wardlake.functions import json
from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.operators.joins import checkpoint_with_size
from wardlake.operators.rows import get_latest_records
from wardlake.sources.raw import read_raw

# Ordering columns used to select the latest response to each request.
RECENCY_COLUMNS = ("fetched_at", "response_id")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_raw(spark, data_dir, "api_responses").where(col("feed") == feed)


def filter_by_period_start(
    responses: DataFrame,
    today: date,
    since: str | date | None,
    through: str | date | None,
) -> DataFrame:
    """Keep responses whose period starts within an inclusive range of ISO or relative dates. Bounds are optional."""
    period_start = col("range_start")
    if since:
        responses = responses.where(
            period_start >= timestamp_ntz_lit(start_of_day(resolve_date(since, today)))
        )
    if through:
        responses = responses.where(
            period_start
            < timestamp_ntz_lit(
                start_of_day(resolve_date(through, today) + timedelta(days=1))
            )
        )
    return responses


def is_successful() -> Column:
    """Check for HTTP 200. The comparison is null-safe because a request with no response has a null status."""
    return col("status_code").eqNullSafe(200)


def with_parsed_document(responses: DataFrame, keep_digits: bool = False) -> DataFrame:
    """Add a ``document`` column with the parsed JSON body for HTTP 200 responses, and null otherwise."""
    return json.with_parsed_json(
        responses, "document", when(is_successful(), col("body")), keep_digits
    )


def get_latest_pages(
    pages: DataFrame, page_kind: str, *columns: str, only: DataFrame | None = None
) -> DataFrame:
    """Return the latest fetch attempt, successful or not, for each page of ``page_kind``.

    The result includes ``page_key``, ``status_code`` and ``columns``. Only the selected columns are shuffled, so
    status queries do not shuffle page bodies. ``only`` is a single-column DataFrame of page keys to keep; if it is
    small, other pages are filtered out before the shuffle.
    """

    def get_latest_attempts(attempts: DataFrame) -> DataFrame:
        projected = attempts.select(
            "page_key", "fetched_at", "fetch_id", "status_code", *columns
        )
        return get_latest_records(
            projected, ["page_key"], ["fetched_at", "fetch_id"]
        ).drop("fetched_at")

    filtered_pages = pages.where(col("page_kind") == page_kind)
    if only is None:
        return get_latest_attempts(filtered_pages)
    keys = checkpoint_with_size(only.toDF("page_key").distinct())
    if keys.is_small:
        return get_latest_attempts(
            filtered_pages.join(keys.join_side, "page_key", "left_semi")
        )
    return get_latest_attempts(filtered_pages).join(
        keys.join_side, "page_key", "left_semi"
    )
