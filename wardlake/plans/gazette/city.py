"""Publish the city gazette, all or nothing per day: a digest built from a partial day would silently miss acts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from wardlake.clock import resolve_days
from wardlake.operators.calendar import create_dates_df
from wardlake.operators.joins import join_lookup, checkpoint_with_size
from wardlake.operators.rows import filter_by_values
from wardlake.plans.gazette.articles import (
    get_article_pages,
    is_html,
    extract_paragraphs,
    assign_sections,
)
from wardlake.plans.gazette.index import (
    extract_daily_editions,
    get_edition_articles,
    with_index_status,
)
from wardlake.plans.gazette.ledger import CITY, record_outcomes
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import is_successful, get_latest_pages


def get_daily_contents(pages: DataFrame, days: Sequence[date] = ()) -> DataFrame:
    """Return each day's editions and articles, with the fetch ``state`` of each article's page.

    IDs are null where a day has no edition or an edition has no article. If ``days`` is given, only the indexes of
    those days are parsed.
    """
    editions = filter_by_values(extract_daily_editions(pages), "do_data", days)
    articles = get_edition_articles(
        pages, only=editions.select("do_id") if days else None
    )
    if days:
        editions = editions.unionByName(
            create_dates_df(pages.sparkSession, days, "do_data"),
            allowMissingColumns=True,
        )
    state = when(is_successful(), when(is_html(), "html").otherwise("skipped")).alias(
        "state"
    )
    states = get_latest_pages(pages, "article", "content_type").select(
        col("page_key").alias("materia_id"), state
    )
    articles_with_state = join_lookup(articles, states, "materia_id").fillna(
        "failed", "state"
    )
    return with_index_status(editions, pages).join(articles_with_state, "do_id", "left")


def summarize_daily_outcomes(contents: DataFrame) -> DataFrame:
    """Count each day's editions, articles, failures and skipped articles, and flag whether it can be published."""

    def count_distinct_if(key: str, condition: Column) -> Column:
        return count_distinct(when(condition, col(key)))

    counts = contents.groupBy("do_data").agg(
        count_distinct("do_id").alias("editions"),
        count_distinct_if("do_id", ~col("indexed")).alias("failed_indexes"),
        count_distinct("materia_id").alias("articles"),
        count_distinct_if("materia_id", col("state") == "failed").alias(
            "failed_articles"
        ),
        count_distinct_if("materia_id", col("state") == "skipped").alias(
            "skipped_articles"
        ),
    )
    return counts.withColumn(
        "success",
        (col("editions") > 0) & (col("failed_indexes") + col("failed_articles") == 0),
    )


def gazette_day_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's city gazette is complete enough to publish, and report what is missing.

    A day requires at least one edition, every edition's index, and every monitored article's page. Non-HTML articles
    are counted as skipped and do not fail the check.
    """
    return summarize_daily_outcomes(
        get_daily_contents(read_raw(spark, data_dir, "portal_pages"))
    )


def city_gazette_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    days: Sequence[str | date] = (),
) -> DataFrame:
    """Stage the numbered paragraphs of every complete day, record each day's outcome, and return the paragraphs.

    A day with any failed page produces no rows. All days are processed by default.
    """
    run = run or Run.trial(spark)
    pages = read_raw(spark, data_dir, "portal_pages")
    contents = materialize(get_daily_contents(pages, resolve_days(days, run.today)))
    outcomes = checkpoint_with_size(summarize_daily_outcomes(contents))
    publishable = contents.where(col("state") == "html").join(
        outcomes.join_side.where("success"), "do_data", "left_semi"
    )

    paragraphs = assign_sections(
        extract_paragraphs(
            get_article_pages(pages, only=publishable.select("materia_id"))
        )
    )
    # Use a sort-merge join: the paragraphs are already partitioned and sorted by article, and are far larger than
    # Spark's size estimate.
    joined = publishable.join(paragraphs.hint("merge"), "materia_id")
    rows = joined.select(
        "do_data", "do_id", "materia_id", "secao", "titulo", *paragraphs.columns[1:]
    )
    table = run.table("gazette", "city")
    run.land(table, rows)
    record_outcomes(run, outcomes.rows, "do_data", CITY)
    return run.landed(table, rows.columns).select(
        *(col(name).cast(dtype) for name, dtype in rows.dtypes)
    )
