"""Daily report of care episodes with an external cause, such as accidents and violence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    nvl2,
    regexp_count,
    struct,
    when,
)

from wardlake.clock import TRIAL_RUN_TIME, resolve_days
from wardlake.functions.dates import age_years, format_short_datetime
from wardlake.functions.ids import person_display_name, format_cpf
from wardlake.functions.text import clean_label, has_text, fill_null, null_if_blank
from wardlake.operators.calendar import create_dates_df
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import (
    filter_by_values,
    dimension_or_total_label,
    union_all,
)
from wardlake.plans.clinical.areas import with_area
from wardlake.plans.clinical.code_groups import (
    UNKNOWN_CODE,
    UNKNOWN_GROUP,
    CodeGrouper,
    build_code_grouper,
    with_built_in_group,
)
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sinks.files import write_daily_documents
from wardlake.sources.raw import read_raw

NO_DESCRIPTION = "(CID sem descrição)"
# Source systems send the same description with and without accents. Prefer the variant with the most accents.
ACCENTED_CHARS = "çãáàéõóíú"

TITLE_TEMPLATE = "# Atendimentos por causas externas em %s"
TOTALS_TEMPLATE = (
    "\nAtendimentos: %d. Pessoas: %d. Não identificados: %d. CIDs distintos: %d."
)
NO_EPISODES_MESSAGE = "\nNenhum atendimento foi registrado neste dia."


def _diagnosis_code() -> Column:
    return fill_null("cid.id", UNKNOWN_CODE).alias("code")


def _count_aggregates() -> list[Column]:
    cpf = null_if_blank(col("paciente.cpf"))
    return [
        count("*").alias("episodes"),
        count_distinct(cpf).alias("people"),
        count_if(cpf.isNull()).alias("unidentified"),
    ]


def select_best_descriptions(episodes: DataFrame) -> DataFrame:
    """Select the description with the most accents per day and code, breaking ties by lowest ``episode_id``."""
    variants = episodes.groupBy(
        "data_particao", _diagnosis_code(), col("cid.descricao").alias("text")
    ).agg(F.min("episode_id").alias("first_episode"))
    accent_count = regexp_count(
        "text", lit(f"[{ACCENTED_CHARS}{ACCENTED_CHARS.upper()}]")
    )
    sort_key = when(has_text("text"), struct(-accent_count, "first_episode", "text"))
    return variants.groupBy("data_particao", "code").agg(
        F.min(sort_key)["text"].alias("text")
    )


def summarize_by_code(
    episodes: DataFrame, code_grouper: CodeGrouper = with_built_in_group
) -> DataFrame:
    """Aggregate counts per day and diagnosis code, and add each code's group and preferred description."""
    counts = episodes.groupBy("data_particao", _diagnosis_code()).agg(
        *_count_aggregates()
    )
    return code_grouper(
        counts.join(select_best_descriptions(episodes), ["data_particao", "code"])
    ).select(
        "data_particao",
        "code",
        "code_group",
        "title",
        clean_label(fill_null("text", NO_DESCRIPTION)).alias("description"),
        "episodes",
        "people",
        "unidentified",
    )


def _patient_label() -> Column:
    return person_display_name(
        col("paciente.nome_social"), col("paciente.nome"), col("paciente.cpf")
    )


def _sort_name() -> Column:
    return coalesce("paciente.nome_social", "paciente.nome").alias("sort_name")


def _age(today: date) -> Column:
    return age_years(col("paciente.data_nascimento"), lit(today))


def flatten_episodes(episodes: DataFrame, today: date) -> DataFrame:
    """Flatten episodes and add the patient's display name, sort name and age as of ``today``."""
    return episodes.select(
        "data_particao",
        "episode_id",
        col("cid.id").alias("code"),
        _patient_label().alias("person_label"),
        format_cpf(col("paciente.cpf")).alias("cpf_shown"),
        _age(today).alias("age"),
        col("estabelecimento.id_cnes").alias("cnes"),
        col("prontuario.id_prontuario_local").alias("record_id"),
        "entrada_datahora",
        "saida_datahora",
        _sort_name(),
    )


def build_report_headings(
    episodes: DataFrame, summary: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build a Markdown ``heading`` for each day (with its totals), code group and code."""
    totals = episodes.groupBy("data_particao").agg(
        *_count_aggregates(), count_distinct("cid.id").alias("codes")
    )
    if days:
        totals = create_dates_df(episodes.sparkSession, days, "data_particao").join(
            totals, "data_particao", "left"
        )
    day = col("data_particao").alias("day")
    totals_line = format_string(
        TOTALS_TEMPLATE, "episodes", "people", "unidentified", "codes"
    )
    day_heading = concat(
        format_string(TITLE_TEMPLATE, day.cast("string")),
        nvl2("episodes", totals_line, lit(NO_EPISODES_MESSAGE)),
    )
    group_heading = concat(
        lit("\n## "), "code_group", lit(": "), coalesce("title", lit(UNKNOWN_GROUP))
    )
    code_heading = format_string("\n### %s %s (%d)", "code", "description", "episodes")
    return union_all(
        [
            totals.select(day, day_heading.alias("heading")),
            summary.select(
                day, "code_group", group_heading.alias("heading")
            ).distinct(),
            summary.select(day, "code_group", "code", code_heading.alias("heading")),
        ]
    )


def format_patient_line(today: date) -> Column:
    """Format an episode as a Markdown list item, omitting null fields."""
    return concat_ws(
        "; ",
        concat(lit("- "), _patient_label()),
        concat(_age(today), lit(" anos")),
        "estabelecimento.nome",
        concat(lit("entrada "), format_short_datetime(col("entrada_datahora"))),
        concat(lit("saída "), format_short_datetime(col("saida_datahora"))),
        concat(lit("prontuário "), "prontuario.id_prontuario_local"),
    )


def write_reports(
    run: Run,
    episodes: DataFrame,
    summary: DataFrame,
    days: Sequence[date],
    code_grouper: CodeGrouper,
) -> None:
    """Write one Markdown report per day. Headings have null lower-level sort keys, so they precede their sections."""
    patients = episodes.select(
        "*", col("data_particao").alias("day"), _diagnosis_code(), _sort_name()
    )
    report_df = build_report_headings(episodes, summary, days).unionByName(
        code_grouper(patients).drop("title"), allowMissingColumns=True
    )
    order_by = [
        "code_group",
        "code",
        asc_nulls_last("heading"),
        asc_nulls_last("sort_name"),
        "episode_id",
    ]
    line = coalesce("heading", format_patient_line(run.today))
    write_daily_documents(report_df, run.path("reports", "incidents"), order_by, line)


def incident_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    days: Sequence[str | date] = (),
    groups: str | None = None,
) -> DataFrame:
    """Write the report of some days, or of every day, to ``reports/incidents``; return the counts per day and code.

    A report has the day's totals, then each group and code with its patients. A requested day without episodes gets a
    notice, so that its silence is not mistaken for a failed job. ``groups`` names a Parquet table of code ranges, as in
    ``code_group_totals``, to use in place of the built-in groups.
    """
    run = run or Run.trial(spark)
    days = resolve_days(days, run.today)
    episodes = filter_by_values(
        read_raw(spark, data_dir, "episodes"), "data_particao", days
    )
    code_grouper = (
        build_code_grouper(
            episodes.select(_diagnosis_code()), spark.read.parquet(groups)
        )
        if groups
        else with_built_in_group
    )
    summary = materialize(summarize_by_code(episodes, code_grouper))
    write_reports(run, episodes, summary, days, code_grouper)
    return summary.drop("title")


def daily_incident_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    days: Sequence[str | date] = ("D-1",),
    groups: str | None = None,
) -> DataFrame:
    """Run ``incident_report`` as a scheduled job, defaulting to yesterday."""
    return incident_report(spark, data_dir, run, days=days, groups=groups)


def incident_list(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[str | date] = (),
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Return flattened episodes with display name and age, numbered within each day by code and then name.

    The display name uses the patient's preferred name, and ages are as of ``now``.
    """
    episodes = filter_by_values(
        read_raw(spark, data_dir, "episodes"),
        "data_particao",
        resolve_days(days, now.date()),
    )
    flattened_df = flatten_episodes(episodes, now.date()).drop("unit_name")
    detail_columns = [
        name
        for name in flattened_df.columns
        if name not in ("data_particao", "sort_name")
    ]
    order_by = [
        "code",
        asc_nulls_last("sort_name"),
        *(name for name in detail_columns if name != "code"),
    ]
    return with_position(flattened_df, ["data_particao"], order_by).select(
        "data_particao", "position", *detail_columns
    )


def incident_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes, distinct people and distinct codes per day and planning area, with a citywide ``ALL`` total.

    A person seen in two areas counts in both, but only once in the citywide total. Unknown units fall under ``?``.
    """
    episodes = read_raw(spark, data_dir, "episodes")
    units = read_raw(spark, data_dir, "health_units")
    return (
        with_area(episodes, col("estabelecimento.id_cnes"), units)
        .groupingSets(
            [["data_particao", "area"], ["data_particao"]], "data_particao", "area"
        )
        .agg(
            dimension_or_total_label("area").alias("scope"),
            *_count_aggregates(),
            count_distinct("cid.id").alias("codes"),
        )
        .drop("area")
        .withColumnRenamed("scope", "area")
    )
