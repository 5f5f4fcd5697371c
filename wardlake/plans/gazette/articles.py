"""Parse city gazette articles from HTML into paragraphs, and group the paragraphs into sections and blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    when,
)

from wardlake.functions import markup
from wardlake.functions.text import trim
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import is_successful, get_latest_pages

TABLE_PLACEHOLDER = "[tabela]"

# Boilerplate patterns, matched case-insensitively at the start of a paragraph.
DATE_LINE_PATTERN = r"marilume, \d+ de"
BODY_BOILERPLATE = (DATE_LINE_PATTERN, r"decreta:?\z", r"resolve:?\z")
HEADER_BOILERPLATE = (
    DATE_LINE_PATTERN,
    r"tribunal de contas de marilume\z",
    "atos? d[ao]",
    "subsecretaria",
    "superintendência",
    "administração setorial",
    "subcontroladoria de",
    "coordenadoria técnica",
    "secretári[ao]",
    "controlador",
)


def is_html() -> Column:
    return coalesce(col("content_type").rlike("(?i)^text/html"), lit(False))


def get_article_pages(pages: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return the ``materia_id`` and ``body`` of each article whose latest fetch succeeded and returned HTML.

    ``only`` restricts the result to the given articles.
    """
    latest_pages = get_latest_pages(
        pages, "article", "content_type", "body", only=only
    ).where(is_successful() & is_html())
    return latest_pages.select(col("page_key").alias("materia_id"), "body")


def extract_paragraphs(articles: DataFrame) -> DataFrame:
    """Extract each article's paragraphs in order, as single-line text. A table becomes one ``[tabela]`` paragraph."""
    parsed = articles.select(
        "materia_id",
        markup.parse_html_elements("body", text=("p",), opaque=("table",)).alias(
            "elements"
        ),
    )
    is_paragraph = col("element.tag") == "p"
    attributes = col("element.attributes")
    is_centred = (attributes["align"] == "center") | attributes["style"].rlike(
        r"(?U)text-align\s*:\s*center"
    )
    content = regexp_replace(
        replace(trim("element.text"), lit("\r")), "[\n\u00a0\u202f]", " "
    )
    return parsed.select(
        "materia_id", posexplode("elements").alias("position", "element")
    ).select(
        "materia_id",
        "position",
        when(is_paragraph, content).otherwise(TABLE_PLACEHOLDER).alias("content"),
        coalesce(is_paragraph & is_centred, lit(False)).alias("centred"),
    )


def _matches_any(patterns: Sequence[str]) -> Column:
    return col("content").rlike(f"(?iu)^(?:{'|'.join(patterns)})")


def assign_sections(
    article_paragraphs: DataFrame,
    header_boilerplate: Sequence[str] = HEADER_BOILERPLATE,
    body_boilerplate: Sequence[str] = BODY_BOILERPLATE,
) -> DataFrame:
    """Assign section, block and paragraph indexes to body paragraphs, and attach their section's headers.

    The first paragraph and all centred ones are headers, and each group of consecutive headers starts a section. An
    empty paragraph ends a block. Sections and blocks are numbered before boilerplate is dropped, and paragraphs
    afterwards. All windows share one shuffle by article, and each window partition is bounded by a single source page.
    """
    article_window = Window.partitionBy("materia_id").orderBy("position")
    content = col("content")
    is_header = col("header")
    classified = (
        with_columns_evaluated_once(
            article_paragraphs, dotted=content.rlike(r"(?U)^[.\s]++\z")
        )
        .where(~col("dotted"))
        .withColumn("after_break", lag(content).over(article_window) == "")
        .where(content != "")
        .withColumn("header", col("centred") | (row_number().over(article_window) == 1))
        .withColumn("after_header", lag(is_header, default=False).over(article_window))
        # Every header group except possibly the last is followed by a body, so counting groups leaves no index gaps.
        .withColumn(
            "secao_indice",
            (count_if(is_header & ~col("after_header")).over(article_window) - 1).cast(
                "int"
            ),
        )
        .withColumn(
            "kept",
            ~when(is_header, _matches_any(header_boilerplate)).otherwise(
                _matches_any(body_boilerplate)
            ),
        )
    )
    section_window = Window.partitionBy("materia_id", "secao_indice").orderBy(
        "position"
    )
    full_section_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_block_start = ~is_header & (col("after_header") | col("after_break"))
    body_paragraphs = classified.withColumns(
        {
            "bloco_indice": (count_if(is_block_start).over(section_window) - 1).cast(
                "int"
            ),
            "cabecalho": array_join(
                collect_list(when(is_header & col("kept"), content)).over(
                    full_section_window
                ),
                "\n",
            ),
        }
    ).where(~is_header & col("kept"))
    block_window = Window.partitionBy(
        "materia_id", "secao_indice", "bloco_indice"
    ).orderBy("position")
    return body_paragraphs.select(
        "materia_id",
        "secao_indice",
        "bloco_indice",
        (row_number().over(block_window) - 1).alias("conteudo_indice"),
        "cabecalho",
        content.alias("conteudo"),
    )


def gazette_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gazette article as ordered plain-text paragraphs, each with a ``centred`` flag.

    Empty paragraphs are kept because they are the only marker of a block boundary.
    """
    return extract_paragraphs(
        get_article_pages(read_raw(spark, data_dir, "portal_pages"))
    )


def gazette_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gazette article's body paragraphs, indexed by section and block, with their headers.

    An article may contain several acts. Indexing them separately, without boilerplate, lets each be evaluated alone.
    """
    return assign_sections(gazette_paragraphs(spark, data_dir))
