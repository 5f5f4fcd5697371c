"""Ingest the federal gazette: one ZIP per day and section, containing one XML file per act with embedded HTML."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    lit,
    map_keys,
    regexp_extract,
    size,
    when,
)

from wardlake.clock import resolve_days
from wardlake.functions import markup
from wardlake.functions.arrays import find_first
from wardlake.functions.dates import parse_iso_date
from wardlake.operators.calendar import create_dates_df
from wardlake.operators.rows import (
    filter_by_values,
    spread,
    union_all,
    with_columns_evaluated_once,
)
from wardlake.plans.gazette.ledger import record_outcomes
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sources.archives import extract_zip_members
from wardlake.sources.files import landed_files

SECTIONS = ("DO1", "DO2", "DO3")
LEDGER_TYPE = "dou-api"
FILE_NAME_PATTERN = r"/(\d{4}-\d\d-\d\d)-([^/]+)\.zip\z"

# Maps each output column to its source attribute on the act's ``article`` element.
ATTRIBUTES = {
    "id": "id",
    "act_id": "idOficio",
    "published_at": "pubDate",
    "agency": "artCategory",
    "url": "pdfPage",
    "number_page": "numberPage",
    "edition": "editionNumber",
    "section": "pubName",
}
# Maps each output column to its source HTML class and the separator used to join multiple matches.
CLASSES = {
    "text_title": ("identifica", " "),
    "signatures": ("assina", "/"),
    "roles": ("cargo", " / "),
}


def parse_archive_date() -> Column:
    return parse_iso_date(regexp_extract("file_path", FILE_NAME_PATTERN, 1))


def parse_acts(members: DataFrame) -> DataFrame:
    """Parse acts, returning one row per XML member or unreadable archive. ``problem`` is null for valid acts."""
    xml_elements = col("xml")
    html_elements = col("elements")
    required_attributes = lit(list(ATTRIBUTES.values()))

    def has_required_attributes(element: Column) -> Column:
        return (
            size(array_except(required_attributes, map_keys(element["attributes"])))
            == 0
        )

    def join_text_by_class(class_name: str, separator: str) -> Column:
        return array_join(
            F.filter(
                html_elements, lambda element: markup.has_class(element, class_name)
            )["text"],
            separator,
        )

    documents = with_columns_evaluated_once(
        members.withColumn(
            "xml",
            markup.parse_xml_elements("payload", {"article", "Identifica", "Texto"}),
        ).drop("payload"),
        attributes=find_first(
            markup.filter_by_tag(xml_elements, "article"), has_required_attributes
        )["attributes"],
        title=array_join(markup.filter_by_tag(xml_elements, "Identifica")["text"], " "),
        html=markup.find_first_by_tag(xml_elements, "Texto")["text"],
        ill_formed=xml_elements.isNull(),
    )
    problem = coalesce(
        "error",
        when(col("ill_formed"), "ill-formed XML")
        .when(col("attributes").isNull(), "no article with all its attributes")
        .when(col("html").isNull(), "no text"),
    )
    selectors = ("p", *(f".{class_name}" for class_name, _ in CLASSES.values()))
    return documents.withColumn(
        "elements", markup.parse_html_elements("html", selectors)
    ).select(
        "file_path",
        "member_name",
        *(
            col("attributes")[attribute].alias(name)
            for name, attribute in ATTRIBUTES.items()
        ),
        "title",
        array_join(markup.filter_by_tag(html_elements, "p")["text"], "\n").alias(
            "act_text"
        ),
        *(join_text_by_class(*spec).alias(name) for name, spec in CLASSES.items()),
        "html",
        problem.alias("problem"),
    )


def read_daily_archives(
    spark: SparkSession, data_dir: str, days: Sequence[date], sections: Sequence[str]
) -> DataFrame:
    archives = filter_by_values(
        landed_files(spark, data_dir, "federal/", f"[^/]+{FILE_NAME_PATTERN}"),
        parse_archive_date(),
        days,
    )
    return archives.where(
        regexp_extract("file_path", FILE_NAME_PATTERN, 2).isin(*sections)
    )


def extract_archive_acts(archives: DataFrame) -> DataFrame:
    """Unzip archives and parse their acts. Members are repartitioned, as parsing costs far more than decompression."""
    return parse_acts(
        spread(extract_zip_members(archives, ".xml"), "file_path", "member_name")
    )


def summarize_daily_outcomes(
    archives: DataFrame, parsed_acts: DataFrame, days: Sequence[date] = ()
) -> DataFrame:
    """Count archives, acts and errors for each day that has an archive or was requested. Success needs one valid act."""
    is_invalid = col("problem").isNotNull()
    is_member = col("member_name").isNotNull()
    kind = (
        when(~is_invalid, "acts").when(is_member, "bad_acts").otherwise("bad_archives")
    )
    input_dfs = [
        archives.select(
            parse_archive_date().alias("day"), lit("archives").alias("kind")
        ),
        parsed_acts.select(parse_archive_date().alias("day"), kind.alias("kind")),
        create_dates_df(archives.sparkSession, days),
    ]
    kinds = ("archives", "bad_archives", "acts", "bad_acts")
    counts = (
        union_all(input_dfs)
        .groupBy("day")
        .agg(*(count_if(col("kind") == name).alias(name) for name in kinds))
    )
    return counts.dropna(subset="day").withColumn("success", col("acts") > 0)


def federal_day_outcomes(
    spark: SparkSession, data_dir: str, *, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Report whether each day's federal gazette can be loaded, and count its invalid archives and acts."""
    archives = read_daily_archives(spark, data_dir, (), sections)
    return summarize_daily_outcomes(archives, extract_archive_acts(archives))


def federal_gazette_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    days: Sequence[str | date] = (),
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Stage one row per official act, log invalid archives and acts, record each day's outcome, and return the acts.

    Each act includes its issuer, publication details, titles, text, signers and their roles. Staged rows also keep the HTML.
    """
    run = run or Run.trial(spark)
    days = resolve_days(days, run.today)
    archives = read_daily_archives(spark, data_dir, days, sections)
    parsed_acts = materialize(extract_archive_acts(archives))
    is_valid = col("problem").isNull()
    valid_acts = parsed_acts.where(is_valid).drop("problem")

    def write_acts_and_outcomes() -> None:
        run.land(run.table("gazette", "federal"), valid_acts)
        record_outcomes(
            run,
            summarize_daily_outcomes(archives, parsed_acts, days),
            "day",
            LEDGER_TYPE,
        )

    problems = parsed_acts.where(~is_valid).select(
        "file_path", "member_name", "problem"
    )
    run_concurrently(
        spark,
        write_acts_and_outcomes,
        lambda: run.log("federal_gazette_problems", problems),
    )
    text_columns = ("title", "text_title", "act_text", "signatures", "roles")
    return valid_acts.select("file_path", "member_name", *ATTRIBUTES, *text_columns)
