"""Extract audit court cases from the court portal's pages.

A request for a case number returns either the case page or a search result that links to it. The court's internal ID
(``ctid``) is the join key to the case's document list, which indicates whether the documents are public.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from wardlake.functions import markup
from wardlake.functions.arrays import find_first, let
from wardlake.functions.ids import extract_case_number
from wardlake.functions.text import clean_text, extract, trim
from wardlake.operators.joins import join_lookup
from wardlake.operators.rows import (
    get_latest_records,
    create_small_df,
    union_all,
    with_columns_evaluated_once,
)
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sinks.tables import Table
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import is_successful, get_latest_pages

PORTAL_URL = "https://tribunal.example"
SEARCH_TITLE = "resultado de pesquisa a processos"
CASE_LINK = "/processo/Ficha?Ctid="
RESTRICTION = "interesse pessoal"
DECISIONS_HEADING = "decisões do processo"
PARTIES_HEADING = "partes"

# Maps each output column to the ``for`` attribute of its HTML label.
LABELS = {
    "objeto": "Processo_Objeto",
    "detalhes": "Processo_Detalhamento_ObjetoDetalhado",
    "valor": "Processo_IdentificacaoInstrumento_ValorComMoeda",
    "autuacao_data": "Processo_Autuacao",
    "entrada_data": "Processo_Entrada",
}
# Maps each output column to the role pattern that selects its names from the parties table.
ROLE_PATTERNS = {"partes": r"^parte\z", "procuradores": "^(?:advogado|procurador)"}
DECISION_COLUMNS = ("decisao_data", "decisao_texto")
CASE_COLUMNS = (
    "processo_id",
    *LABELS,
    *DECISION_COLUMNS,
    *ROLE_PATTERNS,
    "voto_conselheiro",
)


def _parse_case_elements(body: Column | str) -> Column:
    text_tags = ("title", "label", "p", "h5", "td", "th")
    structural_tags = ("a", "div.row", "table", "tbody", "tr")
    return markup.parse_html_elements(body, text_tags, structural_tags)


def _extract_labelled_texts(elements: Column) -> Column:
    """For each of ``LABELS``, extract the text of the first paragraph in the first matching label's parent."""

    def get_label_value(label: Column) -> Column:
        return markup.find_first_by_tag(
            markup.elements_within_parent(elements, label), "p"
        )["text"]

    def extract_values(labels: Column) -> Column:
        matched_labels = (
            find_first(labels, lambda label: label["attributes"]["for"] == field_id)
            for field_id in LABELS.values()
        )
        return transform(array(*matched_labels), get_label_value)

    return let(markup.filter_by_tag(elements, "label"), extract_values)


def _extract_table_after_heading(elements: Column, heading: str) -> Column:
    """Extract the body rows, as arrays of cell text, of the table in the ``div.row`` after the one with ``heading``."""

    def find_on_axis(
        start: Column, axis: Callable[[Column, Column], Column], tag: str
    ) -> Column:
        return let(
            start,
            lambda element: markup.find_first_by_tag(axis(elements, element), tag),
        )

    def extract_body_rows(table: Column) -> Column:
        bodies = array_prepend(markup.children(elements, table, "tbody"), table)
        rows = flatten(
            transform(bodies, lambda body: markup.children(elements, body, "tr"))
        )
        return transform(
            rows, lambda row: markup.children(elements, row, "td", "th")["text"]
        )

    heading_element = find_first(
        markup.filter_by_tag(elements, "h5"),
        lambda element: lower(trim(element["text"])).startswith(heading),
    )
    next_row = find_on_axis(
        find_on_axis(heading_element, markup.ancestors, "div"),
        markup.later_siblings,
        "div",
    )
    return let(find_on_axis(next_row, markup.descendants, "table"), extract_body_rows)


def with_parties(pages: DataFrame) -> DataFrame:
    """Add ``partes`` and ``procuradores`` from each case page's ``elements``: names in page order, or null if none."""
    complete_rows = F.filter(
        _extract_table_after_heading(col("elements"), PARTIES_HEADING),
        lambda row: size(row) >= 2,
    )
    parties = transform(
        complete_rows,
        lambda row: struct(
            lower(clean_text(row[0])).alias("role"), clean_text(row[1]).alias("name")
        ),
    )

    def concat_names(pattern: str) -> Column:
        matching = F.filter("parties", lambda party: party["role"].rlike(pattern))[
            "name"
        ]
        return when(size(matching) > 0, array_join(matching, ";"))

    return with_columns_evaluated_once(pages, parties=parties).withColumns(
        {column: concat_names(pattern) for column, pattern in ROLE_PATTERNS.items()}
    )


def _get_fetched_pages(
    pages: DataFrame, kind: str, *columns: str, only: DataFrame | None = None
) -> DataFrame:
    return (
        get_latest_pages(pages, kind, "body", *columns, only=only)
        .where(is_successful())
        .drop("status_code")
    )


def _parse_case_responses(
    pages: DataFrame, case_numbers: DataFrame | None
) -> DataFrame:
    """Parse each case response into its ``elements``, a search result flag (``searched``) and the ``ctid``."""
    elements = col("elements")
    title = lower(trim(markup.find_first_by_tag(elements, "title")["text"]))
    link = find_first(
        markup.filter_by_tag(elements, "a"),
        lambda anchor: anchor["attributes"]["href"].startswith(CASE_LINK),
    )
    parsed = _get_fetched_pages(pages, "case", "url", only=case_numbers).withColumn(
        "elements", _parse_case_elements("body")
    )
    responses = with_columns_evaluated_once(
        parsed,
        searched=coalesce(title.endswith(SEARCH_TITLE), lit(False)),
        link=link["attributes"]["href"],
    )
    ctid = extract(
        when(col("searched"), col("link")).otherwise(col("url")), r"(?i)ctid=(\d*)"
    )
    return responses.select(
        col("page_key").alias("processo_id"),
        "fetch_id",
        elements,
        "searched",
        ctid.alias("ctid"),
    )


def resolve_cases(pages: DataFrame, case_numbers: DataFrame | None = None) -> DataFrame:
    """Return one row per fetched case number with its ``ctid``, case page ``elements`` and vote link.

    ``problem`` describes what is missing, if anything. If ``case_numbers`` is given, only their pages are parsed.
    """

    def get_pages_by_ctid(kind: str) -> DataFrame:
        return _get_fetched_pages(pages, kind).select(
            col("page_key").alias("ctid"), struct("fetch_id", "body").alias(kind)
        )

    is_search_result = col("searched")
    linked_pages = get_pages_by_ctid("case_detail").join(
        get_pages_by_ctid("case_files"), "ctid", "full"
    )
    parsed = join_lookup(
        _parse_case_responses(pages, case_numbers), linked_pages, "ctid"
    ).withColumns(
        {
            "detail_elements": _parse_case_elements(
                when(is_search_result, col("case_detail.body"))
            ),
            "warnings": markup.parse_html_elements(
                "case_files.body", ("div.alert-warning",)
            ),
        }
    )
    case_fetch_id = when(is_search_result, col("case_detail.fetch_id")).otherwise(
        col("fetch_id")
    )
    is_restricted = coalesce(
        get("warnings", 0)["text"].contains(RESTRICTION), lit(False)
    )
    vote_url_prefix = when(
        is_restricted, f"{PORTAL_URL}/processo/Ficha?ctid="
    ).otherwise(f"{PORTAL_URL}/pecas?ctid=")
    problem = (
        when(col("ctid").isNull(), "no court id")
        .when(case_fetch_id.isNull(), "no case page")
        .when(col("case_files").isNull(), "no list of documents")
    )
    return parsed.select(
        "processo_id",
        "ctid",
        case_fetch_id.alias("case_fetch_id"),
        is_restricted.alias("restricted"),
        concat(vote_url_prefix, "ctid").alias("voto_conselheiro"),
        when(is_search_result, col("detail_elements"))
        .otherwise(col("elements"))
        .alias("elements"),
        problem.alias("problem"),
    )


def extract_cases(pages: DataFrame, case_numbers: DataFrame | None = None) -> DataFrame:
    """Extract ``CASE_COLUMNS`` for each fetched case number, setting ``problem`` if it is unresolved or undecided."""
    elements = col("elements")
    decision = F.slice(
        get(_extract_table_after_heading(elements, DECISIONS_HEADING), 0), 1, 2
    )
    texts = transform(
        concat(_extract_labelled_texts(elements), decision),
        lambda text: clean_text(text),
    )
    cases = with_columns_evaluated_once(resolve_cases(pages, case_numbers), texts=texts)
    cases = cases.withColumns(
        {
            name: get("texts", index)
            for index, name in enumerate((*LABELS, *DECISION_COLUMNS))
        }
    )
    problem = coalesce("problem", when(col("decisao_texto").isNull(), "no decision"))
    return with_parties(cases).select(*CASE_COLUMNS, problem.alias("problem"))


def _get_cases_table(run: Run) -> Table:
    return run.table("court", "cases", csv_separator=",")


def stage_cases(
    run: Run, pages: DataFrame, case_numbers: DataFrame | None = None
) -> DataFrame:
    """Extract cases, append the valid ones to the CSV staging table, log the rest, and return the staged rows."""
    extracted = materialize(extract_cases(pages, case_numbers))
    cases = extracted.where(col("problem").isNull()).drop("problem")
    if case_numbers is None:
        case_numbers = (
            pages.where(col("page_kind") == "case")
            .select(col("page_key").alias("processo_id"))
            .distinct()
        )
    unfetched = case_numbers.join(extracted, "processo_id", "left_anti").select(
        "processo_id", lit("not fetched")
    )
    problems = extracted.select("processo_id", "problem").dropna().union(unfetched)
    run_concurrently(
        run.spark,
        lambda: run.land(_get_cases_table(run), cases),
        lambda: run.log("court_case_problems", problems),
    )
    return cases


def read_staged_cases(run: Run) -> DataFrame:
    """Return the latest record for each case staged today."""
    staged = _get_cases_table(run).read_text(
        [*CASE_COLUMNS, "loaded_at", "load_id"], run.today
    )
    return get_latest_records(staged, ["processo_id"], ["loaded_at", "load_id"]).select(
        *CASE_COLUMNS
    )


def court_case_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each case number to the court's internal ID, its case page and its vote link.

    The documents of a restricted case are not public, so its link points to the case page instead.
    """
    resolved = resolve_cases(read_raw(spark, data_dir, "portal_pages"))
    return resolved.where(col("problem").isNull()).drop("elements", "problem")


def court_case_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parties and their representatives on each case page, in page order.

    Lawyers and attorneys count as representatives. Names are semicolon-separated, or null if the page has none.
    """
    pages = read_raw(spark, data_dir, "portal_pages")
    fetched = union_all(
        _get_fetched_pages(pages, kind).withColumn("page_kind", lit(kind))
        for kind in ("case", "case_detail")
    )
    return with_parties(
        fetched.withColumn("elements", _parse_case_elements("body"))
    ).select("page_kind", "page_key", *ROLE_PATTERNS)


def court_cases_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    cases: Sequence[str] = (),
) -> DataFrame:
    """Stage one row per decided case, with its header fields, latest decision, parties and vote link.

    ``cases`` limits the load to the given case numbers, such as ``40/100420/2019``.
    """
    case_numbers = None
    if cases:
        case_numbers = create_small_df(spark, zip(cases), "number string").select(
            extract_case_number("number").alias("processo_id")
        )
    return stage_cases(
        run or Run.trial(spark), read_raw(spark, data_dir, "portal_pages"), case_numbers
    )
