"""Filter digest entries, resolve their links and format their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)

from wardlake.functions.arrays import case_when, let
from wardlake.functions.ids import extract_case_number
from wardlake.functions.text import (
    blank_to_null,
    escape_html,
    fill_null,
    replace_if_present,
    title_case,
    trim,
)
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.plans.gazette.articles import TABLE_PLACEHOLDER
from wardlake.plans.gazette.court import extract_cases
from wardlake.plans.gazette.ledger import CITY, FEDERAL, summarize_family_outcomes
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import is_successful, get_latest_pages

# Source name prefix for each gazette.
SOURCES = {FEDERAL: "Diário Oficial da União", CITY: "Diário Oficial do Município"}
DEFAULT_SOURCE_LABEL = "Não categorizado"
# Folder path segments that are stripped because they do not identify the publisher.
FOLDER_PREFIX = "AVISOS EDITAIS E TERMOS DE CONTRATOS/"
FOLDER_SUFFIXES = ("/RESOLUÇÕES/RESOLUÇÃO N", "/DECRETOS N", "/OUTROS")

LINK_START = "<br/><a href="
NO_VOTE_NOTICE = "<br/><small>Não foi possível obter o voto</small>"
EXCERPT_LENGTH = 500
# (keyword, pattern, replacement) rules that bold leading rulings, case headings and act titles. Every match must
# contain the keyword, and checking for it first is much faster than running a regex that does not match.
EMPHASIS_RULES = (
    (
        "Relator",
        r"^([^\n]+)\s+nos\s+termos\s+do\s+voto\s+do\s+Relator",
        "<b>$1</b> nos termos do voto do Relator",
    ),
    (
        "Processo",
        r"^([^<a-z\n][^a-z\n]+[^a-z\s-])[^\S\n]*-?[^\S\n]*Processo\b",
        "<b>$1</b> - Processo",
    ),
    (
        "2",
        r"(?i)^[*.]*((DECRETO|RESOLUÇÃO|ATA|PORTARIA)\b[^\n]+\bDE\s+2[0-9]{3})\b",
        "<b>$1</b>",
    ),
)


def format_folder_heading(folder: Column | str) -> Column:
    """Derive a heading, such as ``Secretaria de Saúde``, from a folder path. The result may be empty."""
    path = regexp_replace(trim(folder), rf"^\Q{FOLDER_PREFIX}\E", "")
    for suffix in FOLDER_SUFFIXES:
        path = regexp_replace(path, rf"\Q{suffix}\E\z", "")
    return title_case(substring_index(path, "/", -1))


def _format_link(url: Column, label: str) -> Column:
    return concat(lit(f'{LINK_START}"'), url, lit(f'">{label}</a>'))


def format_gazette_link(url: Column | str) -> Column:
    return fill_null(_format_link(blank_to_null(url), "Abrir no D.O."))


def _truncate_text(text: Column) -> Column:
    link = concat(lit(LINK_START), substring_index(text, LINK_START, -1))
    is_too_long = (length(text) > EXCERPT_LENGTH) & (
        length(text) - length(link) > EXCERPT_LENGTH
    )
    return when(
        is_too_long, concat(substring(text, 1, EXCERPT_LENGTH), lit("..."), link)
    ).otherwise(text)


def format_excerpt(text: Column) -> Column:
    """Format text as an HTML excerpt, truncating it before its last link and applying the emphasis rules."""
    excerpt = let(
        trim(replace_if_present(replace(text, lit("\r")), "\n\n", "\n++", "\n")),
        _truncate_text,
    )
    for keyword, pattern, replacement in EMPHASIS_RULES:
        excerpt = replace_if_present(excerpt, keyword, f"(?U){pattern}", replacement)
    return replace_if_present(
        replace(excerpt, lit("\n"), lit("<br/>")), "<br/><br/>", "(?:<br/>)++", "<br/>"
    )


def filter_publishable_entries(entries: DataFrame, day_status: DataFrame) -> DataFrame:
    """Drop noise and entries whose gazette extraction failed that day, and add ``heading`` and ``content``.

    ``day_status`` comes from ``summarize_family_outcomes``. It is broadcast because it has one row per calendar day.
    """
    source = col("source")
    content = col("content")
    extraction_ok = case_when(
        (
            (source.startswith(prefix), col(f"{family}.ok"))
            for family, prefix in SOURCES.items()
        ),
        True,
    )
    entries_with_status = with_columns_evaluated_once(
        entries, source=trim("fonte")
    ).join(broadcast(day_status), "data_publicacao")
    cleaned = with_columns_evaluated_once(
        entries_with_status.where(extraction_ok),
        content=trim(replace(escape_html("content_email"), lit(TABLE_PLACEHOLDER))),
        from_folder=format_folder_heading("pasta"),
    )
    is_noise = (
        content.isin("", "Anexo") | content.startswith("•") | content.startswith("·")
    )
    heading = coalesce(
        nullif("from_folder", lit("")),
        nullif(source, lit("")),
        lit(DEFAULT_SOURCE_LABEL),
    )
    return (
        cleaned.where(~is_noise)
        .withColumn("heading", heading)
        .drop("source", "from_folder")
    )


def get_cited_case_numbers(entries: DataFrame) -> DataFrame:
    """Return the distinct ``processo_id`` values cited by the given entries."""
    return (
        with_columns_evaluated_once(
            entries.select("voto").dropna(), processo_id=extract_case_number("voto")
        )
        .select("processo_id")
        .dropna()
        .distinct()
    )


def with_vote_links(entries: DataFrame, cases: DataFrame) -> DataFrame:
    """Left join entries to their cited cases, adding ``processo_id``, the lookup ``outcome`` and ``link_html``."""
    votes = cases.select(
        col("processo_id").alias("case_key"), "decisao_data", "voto_conselheiro"
    )
    case_number = col("processo_id")
    decision_date = col("decisao_data")
    # Most entries cite no case. Give each a unique, non-matching join key to avoid skew from null keys.
    join_key = coalesce(case_number, concat(lit("\0"), "entry_id"))
    joined = with_columns_evaluated_once(
        entries, processo_id=extract_case_number("voto")
    ).join(votes, join_key == col("case_key"), "left")

    gazette_link = format_gazette_link("link")
    vote_link = _format_link(col("voto_conselheiro"), "Abrir voto")
    outcome_rules = (
        (case_number.isNull(), "no_case", gazette_link),
        (
            col("case_key").isNull(),
            "missing",
            concat(gazette_link, lit(NO_VOTE_NOTICE)),
        ),
        (decision_date == "", "undated", vote_link),
        (
            decision_date != "",
            "dated",
            concat(vote_link, lit(" ("), decision_date, lit(")")),
        ),
    )
    return joined.select(
        *entries.columns,
        case_number,
        case_when(
            (condition, outcome) for condition, outcome, _ in outcome_rules
        ).alias("outcome"),
        case_when((condition, link) for condition, _, link in outcome_rules).alias(
            "link_html"
        ),
    )


def digest_entries_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop digest entries that are noise or come from a failed extraction, and add a heading to the rest.

    Noise is empty text, a bare annex reference or a standalone list item. The heading is derived from the entry's
    folder, falling back to its source.
    """
    entries = read_raw(spark, data_dir, "digest_entries")
    day_status = summarize_family_outcomes(
        read_raw(spark, data_dir, "status_ledger"), entries
    )
    return filter_publishable_entries(entries, day_status).select(
        "entry_id", "data_publicacao", "heading", "content"
    )


def cited_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per day and normalised case number, and flag whether each case has been fetched.

    The fetch client uses this to find the court pages that the digest still needs.
    """
    entries = read_raw(spark, data_dir, "digest_entries").dropna(subset="voto")
    citations = (
        with_columns_evaluated_once(entries, processo_id=extract_case_number("voto"))
        .dropna(subset="processo_id")
        .groupBy("data_publicacao", "processo_id")
        .agg(count("*").alias("citations"))
    )
    pages = get_latest_pages(read_raw(spark, data_dir, "portal_pages"), "case")
    joined = citations.join(pages, col("processo_id") == col("page_key"), "left")
    return joined.select(*citations.columns, is_successful().alias("fetched"))


def digest_case_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join digest entries to their cited court cases and resolve each entry's link.

    An entry links to the vote if its case was parsed. Otherwise it links to the gazette, with a notice if it cited a case.
    """
    entries = read_raw(spark, data_dir, "digest_entries")
    cases = extract_cases(
        read_raw(spark, data_dir, "portal_pages"), get_cited_case_numbers(entries)
    )
    linked_entries = with_vote_links(entries, cases.where(col("problem").isNull()))
    return linked_entries.select("entry_id", "processo_id", "outcome", "link_html")


def digest_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each entry's text while preserving its link, and bold rulings and act titles.

    Text without a link is never truncated, since the reader would have no way to open the full text.
    """
    entries = read_raw(spark, data_dir, "digest_entries").dropna(subset="content_email")
    return entries.select(
        "entry_id",
        format_excerpt(concat("content_email", format_gazette_link("link"))).alias(
            "excerpt"
        ),
    )
