"""Build the daily gazette digest: add links to publishable entries, group them by heading and render them as HTML."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    max_by,
    when,
    zeroifnull,
)

from wardlake.clock import resolve_days
from wardlake.functions.arrays import case_when
from wardlake.functions.text import escape_html
from wardlake.operators.calendar import create_dates_df
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import filter_by_values
from wardlake.plans.gazette.court import stage_cases, read_staged_cases
from wardlake.plans.gazette.entries import (
    SOURCES,
    get_cited_case_numbers,
    format_excerpt,
    filter_publishable_entries,
    with_vote_links,
)
from wardlake.plans.gazette.ledger import (
    CITY,
    FAMILIES,
    FEDERAL,
    summarize_family_outcomes,
)
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sinks.files import write_daily_documents
from wardlake.sources.raw import read_raw

TITLE_HTML = "<h1>Resumo dos diários oficiais de %s, edição %d</h1>"
ONE_FAILED_HTML = '<p class="notice">Atenção: o %s não pôde ser extraído.</p>'
BOTH_FAILED_HTML = '<p class="error">Erro: nenhum dos diários pôde ser extraído.</p>'
NO_ENTRIES_HTML = '<p class="error">Erro: nenhuma publicação foi encontrada.</p>'


def _any_gazette_succeeded() -> Column:
    return col(f"{FEDERAL}.ok") | col(f"{CITY}.ok")


def build_daily_status(
    entries: DataFrame, ledger: DataFrame, days: Sequence[date] = ()
) -> DataFrame:
    """Return one row per day with each gazette's outcome, the ``failed_family`` if any, and the ``edition``."""
    edition_order_key = when(col("edicao") != 0, col("entry_id"))
    editions = entries.groupBy("data_publicacao").agg(
        max_by("edicao", edition_order_key).alias("edition")
    )
    known_days = (
        create_dates_df(entries.sparkSession, days, "data_publicacao")
        if days
        else editions
    )
    failed_family = case_when((~col(f"{family}.ok"), family) for family in FAMILIES)
    return (
        summarize_family_outcomes(
            filter_by_values(ledger, "data_publicacao", days), known_days
        )
        .join(editions, "data_publicacao", "left")
        .withColumns({"edition": zeroifnull("edition"), "failed_family": failed_family})
    )


def build_digest_items(publishable_entries: DataFrame, cases: DataFrame) -> DataFrame:
    """Add vote links to publishable entries, format them, and number them alphabetically per day and heading."""
    linked = with_vote_links(publishable_entries, cases).select(
        "entry_id",
        "data_publicacao",
        "edition",
        "heading",
        "failed_family",
        concat("content", "link_html").alias("text"),
    )
    # Materialize these expensive columns because a sort scans its input twice, the first time to sample it.
    # The full text is kept only here, as the sort key; downstream steps carry just the excerpt.
    text_columns = {
        "sort_text": lower("text"),
        "item_html": format_excerpt(col("text")),
    }
    sort_input = materialize(linked.withColumns(text_columns).drop("text"))
    group_keys = ["data_publicacao", "heading"]
    ranked = with_position(
        sort_input,
        group_keys,
        ["sort_text", "entry_id"],
        "heading_entries",
        ["sort_text"],
    )
    return ranked.select(
        "entry_id",
        "data_publicacao",
        "edition",
        "heading",
        col("position").cast("int"),
        "heading_entries",
        "item_html",
        "failed_family",
    )


def render_digest_lines(items: DataFrame, day_status: DataFrame) -> DataFrame:
    """Render each day's HTML as a header ``line`` plus one per item, with ``heading`` and ``position`` as sort keys."""
    day = col("data_publicacao").alias("day")
    section = format_string(
        "<h2>%s (%d)</h2><ul>", escape_html("heading"), "heading_entries"
    )
    item = concat_ws(
        "",
        when(col("position") == 1, section),
        concat(lit("<li>"), "item_html", lit("</li>")),
        when(col("position") == col("heading_entries"), "</ul>"),
    )
    notice = case_when(
        [
            (~_any_gazette_succeeded(), BOTH_FAILED_HTML),
            (col("count").isNull(), NO_ENTRIES_HTML),
            *(
                (col("failed_family") == family, ONE_FAILED_HTML % name)
                for family, name in SOURCES.items()
            ),
        ]
    )
    header = concat_ws(
        "", format_string(TITLE_HTML, day.cast("string"), "edition"), notice
    )
    header_rows = day_status.join(
        items.groupBy("data_publicacao").count(), "data_publicacao", "left"
    )
    return items.select(day, "heading", "position", item.alias("line")).unionByName(
        header_rows.select(day, header.alias("line")), allowMissingColumns=True
    )


def publish_digest(
    run: Run,
    entries: DataFrame,
    ledger: DataFrame,
    pages: DataFrame | None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write each day's digest, or its error notice, to ``reports/gazette_digest``, and return the items.

    The cited cases are extracted from ``pages`` and staged. Without pages, those staged earlier today are used.
    """
    entries = filter_by_values(entries, "data_publicacao", days)
    day_status, cases = run_concurrently(
        run.spark,
        lambda: materialize(build_daily_status(entries, ledger, days)),
        lambda: (
            read_staged_cases(run)
            if pages is None
            else stage_cases(run, pages, get_cited_case_numbers(entries))
        ),
    )
    items = materialize(
        build_digest_items(
            filter_publishable_entries(
                entries, day_status.where(_any_gazette_succeeded())
            ),
            cases,
        )
    )
    write_daily_documents(
        render_digest_lines(items, day_status),
        run.path("reports", "gazette_digest"),
        ["heading", "position"],
    )
    return items


def gazette_digest(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    days: Sequence[str | date] = (),
    reuse_cases: bool = False,
) -> DataFrame:
    """Build the digest for ``days`` (all by default). On a rerun, pass ``reuse_cases`` to skip court case extraction.

    Each day gets one HTML document in ``reports/gazette_digest``, with a notice if a gazette failed or no entries were
    found. The result has one row per digest item.
    """
    run = run or Run.trial(spark)
    entries, ledger, pages = (
        read_raw(spark, data_dir, name)
        for name in ("digest_entries", "status_ledger", "portal_pages")
    )
    return publish_digest(
        run,
        entries,
        ledger,
        None if reuse_cases else pages,
        resolve_days(days, run.today),
    )
