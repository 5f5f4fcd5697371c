"""Extract city gazette editions and the articles under the watched folders of each edition's index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from wardlake.functions import json, markup
from wardlake.functions.arrays import find_first
from wardlake.functions.dates import parse_iso_date
from wardlake.functions.text import blank_to_null, starts_with_any, trim
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import (
    is_successful,
    get_latest_pages,
    with_parsed_document,
)

# Index folders whose articles are relevant to the health service.
WATCHED_FOLDERS = (
    "atos do prefeito/decretos n",
    "secretaria de saúde/resoluções/resolução n",
    "controladoria-geral/resoluções/resolução n",
    "controladoria-geral/comissão",
    "tribunal de contas/resoluções/resolução n",
    "tribunal de contas/outros",
    "avisos editais e termos de contratos/secretaria de saúde/avisos",
    "avisos editais e termos de contratos/secretaria de saúde/outros",
    "avisos editais e termos de contratos/controladoria-geral/outros",
    "avisos editais e termos de contratos/tribunal de contas/outros",
)
ID_ATTRIBUTES = ("identificador", "data-materia-id")
# Terminates each segment when comparing paths, because folder names can contain slashes.
NAME_TERMINATOR = "\0"


def extract_daily_editions(pages: DataFrame) -> DataFrame:
    """Return distinct ``do_data`` and ``do_id`` pairs from edition searches. A search with no results yields a null ID."""
    searches = pages.where(col("page_kind") == "editions").withColumn(
        "do_data", parse_iso_date(col("page_key"))
    )
    parsed = with_parsed_document(searches.dropna(subset="do_data"), keep_digits=True)
    buckets = explode_outer(json.elements("document", "$.aggregations.Edicoes.buckets"))
    search_results = parsed.select("do_data", buckets.alias("bucket"))
    return search_results.select(
        "do_data", json.text("bucket", "$.key").alias("do_id")
    ).distinct()


def with_index_status(editions: DataFrame, pages: DataFrame) -> DataFrame:
    """Add an ``indexed`` flag that is true if the latest fetch of the edition's index page succeeded."""
    index_status = get_latest_pages(pages, "index").select(
        col("page_key").alias("do_id"), is_successful().alias("indexed")
    )
    return editions.join(index_status, "do_id", "left").fillna(False, "indexed")


def extract_index_links(index_pages: DataFrame) -> DataFrame:
    """Return one row per article link in each index page's tree, with the names of its ancestor ``folders``.

    A list item is a folder if it has a label. Its first label is used as the folder name.
    """
    elements = col("elements")

    def get_folder_name(element: Column) -> Column:
        return when(
            element["tag"] == "li",
            trim(get(markup.children(elements, element, "span"), 0)["text"]),
        )

    def parse_article_link(element: Column) -> Column:
        ids = [element["attributes"][name] for name in ID_ATTRIBUTES]
        article = struct(
            coalesce(*map(blank_to_null, ids)).alias("materia_id"),
            trim(element["text"]).alias("titulo"),
            array_compact(
                transform(element["ancestors"], lambda index: col("names")[index])
            ).alias("folders"),
        )
        return when((element["tag"] == "a") & concat_ws("", *ids).rlike(r"\d"), article)

    parsed_elements = markup.parse_html_elements(
        "body", text=("a", "span.folder"), outline=("#tree", "li")
    )
    trees = with_columns_evaluated_once(
        index_pages.select(
            col("page_key").alias("do_id"), parsed_elements.alias("elements")
        ),
        root=find_first(
            elements, lambda element: element["attributes"]["id"] == "tree"
        ),
        names=transform(elements, get_folder_name),
    )
    articles = array_compact(
        transform(markup.descendants(elements, col("root")), parse_article_link)
    )
    return trees.select("do_id", inline(articles))


def get_edition_articles(
    pages: DataFrame,
    watched: Sequence[str] = WATCHED_FOLDERS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return distinct articles under the watched folders of each edition's latest index. ``only`` limits the editions."""
    links = extract_index_links(
        get_latest_pages(pages, "index", "body", only=only).where(is_successful())
    )
    path = concat(lower(array_join("folders", NAME_TERMINATOR)), lit(NAME_TERMINATOR))
    prefixes = [
        f"{folder}/".lower().replace("/", NAME_TERMINATOR) for folder in watched
    ]
    return (
        with_columns_evaluated_once(links, path=path)
        .where(starts_with_any(col("path"), prefixes))
        .select(
            "do_id", "materia_id", array_join("folders", "/").alias("secao"), "titulo"
        )
        .distinct()
    )


def gazette_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city gazette editions found for each day, and whether each edition's index has been fetched."""
    pages = read_raw(spark, data_dir, "portal_pages")
    return with_index_status(extract_daily_editions(pages).dropna(), pages).select(
        "do_data", "do_id", "indexed"
    )


def gazette_index_articles(
    spark: SparkSession, data_dir: str, *, watched: Sequence[str] = WATCHED_FOLDERS
) -> DataFrame:
    """List the articles in each edition's watched folders and their subfolders, with folder paths and titles.

    These articles are relevant to the health service, so their pages need to be fetched.
    """
    return get_edition_articles(read_raw(spark, data_dir, "portal_pages"), watched)
