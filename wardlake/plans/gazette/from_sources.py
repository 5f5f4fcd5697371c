"""Build the digest directly from raw gazette pages, filtering for relevance here instead of in warehouse models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    datediff,
    lit,
    regexp_instr,
    regexp_replace,
    sort_array,
    struct,
    upper,
)

from wardlake.clock import HISTORY_START, resolve_days
from wardlake.functions.ids import extract_case_number
from wardlake.functions.text import blank_to_null
from wardlake.operators.ranking import with_position
from wardlake.plans.gazette.city import city_gazette_load
from wardlake.plans.gazette.digest import publish_digest
from wardlake.plans.gazette.entries import SOURCES
from wardlake.plans.gazette.federal import parse_archive_date, federal_gazette_load
from wardlake.plans.gazette.ledger import CITY, FEDERAL, read_outcomes
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sources.raw import read_raw

ARTICLE_URL = "https://diario.example/materia/"
# An act is relevant if it mentions one of these subjects, or if it is one of these kinds of binding act.
SUBJECTS = (
    "saúde",
    "hospital",
    "medicamento",
    "medicamentos",
    "vacina",
    "vacinação",
    "vigilância sanitária",
    "SUS",
)
BINDING_ACTS = ("decreto", "resolução", "portaria")
# Dates in free text also match the case number pattern, so they are stripped to avoid false positives.
DATE_PATTERN = r"\b(?:[0-2]?\d|3[01])/(?:0?\d|1[0-2])/\d{4}"


def _build_keyword_pattern(keywords: Sequence[str]) -> str:
    return r"(?iU)\b(?:" + "|".join(rf"\Q{keyword}\E" for keyword in keywords) + r")\b"


def build_city_candidates(paragraphs: DataFrame) -> DataFrame:
    """Build one candidate entry per city article section: its headers (or the article title) followed by its text."""
    sorted_paragraphs = sort_array(
        collect_set(struct("bloco_indice", "conteudo_indice", "conteudo"))
    )["conteudo"]
    return (
        paragraphs.groupBy(
            col("do_data").alias("data_publicacao"),
            "materia_id",
            "secao_indice",
            "cabecalho",
        )
        .agg(
            F.min("secao").alias("pasta"),
            F.min("titulo").alias("titulo"),
            array_join(sorted_paragraphs, "\n").alias("body"),
        )
        .select(
            "data_publicacao",
            lit(SOURCES[CITY]).alias("fonte"),
            concat_ws(
                "\n", coalesce(blank_to_null("cabecalho"), "titulo"), "body"
            ).alias("content_email"),
            # Folder casing varies in the indexes, and the heading rules expect uppercase.
            upper("pasta").alias("pasta"),
            concat(lit(ARTICLE_URL), "materia_id").alias("link"),
            col("pasta").alias("issuer"),
        )
    )


def build_federal_candidates(acts: DataFrame) -> DataFrame:
    """Build one candidate entry per distinct federal act."""
    candidates = acts.select(
        parse_archive_date().alias("data_publicacao"),
        concat(lit(f"{SOURCES[FEDERAL]} - "), "section").alias("fonte"),
        coalesce(blank_to_null("act_text"), "title").alias("content_email"),
        col("url").alias("link"),
        col("agency").alias("issuer"),
    )
    return candidates.dropna(subset="data_publicacao").distinct()


def is_relevant(subjects: Sequence[str]) -> Column:
    """Check whether a candidate cites a court case, is a binding act, or mentions a subject in its issuer or text."""
    text = col("content_email")
    is_binding_act = (
        regexp_instr(text, lit(r"(?m)^\W*" + _build_keyword_pattern(BINDING_ACTS))) > 0
    )
    return (
        col("voto").isNotNull()
        | is_binding_act
        | concat_ws("\n", "issuer", text).rlike(_build_keyword_pattern(subjects))
    )


def build_relevant_entries(
    paragraphs: DataFrame, acts: DataFrame, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Return relevant entries in the ``digest_entries`` schema. Editions are numbered by day from ``HISTORY_START``."""
    city_candidates = build_city_candidates(paragraphs).withColumn(
        "voto", extract_case_number(regexp_replace("content_email", DATE_PATTERN, ""))
    )
    relevant_entries = city_candidates.unionByName(
        build_federal_candidates(acts), allowMissingColumns=True
    ).where(is_relevant(subjects))
    numbered_entries = with_position(
        relevant_entries.drop("issuer"),
        [],
        ["data_publicacao", "fonte", "link", "content_email"],
    )
    edition = datediff("data_publicacao", lit(HISTORY_START)) + 1
    return numbered_entries.withColumnRenamed("position", "entry_id").withColumn(
        "edicao", edition
    )


def gazette_digest_from_sources(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    days: Sequence[str | date] = (),
    subjects: Sequence[str] = SUBJECTS,
) -> DataFrame:
    """Load both gazettes, filter to relevant acts, look up the cited cases and publish the digest in a single run.

    An act is relevant if it cites a court case, is a decree, resolution or ordinance, or mentions one of ``subjects``.
    """
    run = run or Run.trial(spark)
    days = resolve_days(days, run.today)
    paragraphs, acts = run_concurrently(
        spark,
        lambda: city_gazette_load(spark, data_dir, run, days=days),
        lambda: federal_gazette_load(spark, data_dir, run, days=days),
    )
    entries = materialize(build_relevant_entries(paragraphs, acts, subjects))
    return publish_digest(
        run,
        entries,
        read_outcomes(run),
        read_raw(spark, data_dir, "portal_pages"),
        days,
    )
