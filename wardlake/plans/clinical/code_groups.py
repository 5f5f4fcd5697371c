"""Classify episodes into diagnosis code groups using a configurable table of code ranges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    substring,
    when,
)

from wardlake.clock import TRIAL_RUN_TIME, resolve_days
from wardlake.functions.arrays import case_when
from wardlake.operators.joins import checkpoint_with_size
from wardlake.operators.ranges import join_first_range
from wardlake.operators.rows import filter_by_values, create_small_df
from wardlake.sources.raw import read_raw

# ICD-10 external cause groups covered by the report, as (first code, last code, title).
CODE_GROUPS = (
    ("W20", "W49", "Exposição a forças mecânicas inanimadas"),
    ("W50", "W64", "Exposição a forças mecânicas animadas"),
    ("X00", "X09", "Exposição à fumaça, ao fogo e às chamas"),
    ("X40", "X49", "Intoxicação acidental por e exposição a substâncias nocivas"),
    ("X50", "X57", "Excesso de esforços, viagens e privações"),
    ("X58", "X59", "Exposição acidental a outros fatores e aos não especificados"),
    ("X60", "X84", "Lesões autoprovocadas intencionalmente"),
    ("X85", "Y09", "Agressões"),
    ("Y10", "Y34", "Eventos cuja intenção é indeterminada"),
    ("Y35", "Y36", "Intervenções legais e operações de guerra"),
    ("Y40", "Y84", "Complicações de assistência médica e cirúrgica"),
    ("Y85", "Y89", "Sequelas de causas externas de morbidade e de mortalidade"),
)
UNKNOWN_GROUP = "Grupo desconhecido"
UNKNOWN_CODE = "?"
CODE_GROUP_SCHEMA = "priority bigint, first_code string, last_code string, title string"

# A transformation that adds ``code_group`` and ``title`` to a DataFrame with a ``code`` column.
CodeGrouper = Callable[[DataFrame], DataFrame]


def _holds(first_code: str, last_code: str, code: Column) -> Column:
    """Check whether a code is in an inclusive range, counting subcodes of the upper bound: Y891 is in Y85–Y89."""
    return (code >= first_code) & (substring(code, 1, len(last_code)) <= last_code)


def with_built_in_group(rows: DataFrame) -> DataFrame:
    """Add ``code_group`` and ``title`` from ``CODE_GROUPS``, which is small enough for CASE WHEN instead of a join."""
    cases = [
        (_holds(first, last, col("code")), f"{first}–{last}", title)
        for first, last, title in CODE_GROUPS
    ]
    return rows.withColumns(
        {
            "code_group": case_when(
                ((condition, group) for condition, group, _ in cases), UNKNOWN_CODE
            ),
            "title": case_when(
                ((condition, title) for condition, _, title in cases), UNKNOWN_GROUP
            ),
        }
    )


def with_code_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``code_group`` and ``title`` from the range with the lowest priority number that contains each ``code``.

    Ranges include subcodes of their upper bound. Codes are compared by code point, and unmatched codes get ``?``.
    """
    code, lower_bound, upper_bound = (
        col(name).cast("binary") for name in ("code", "first_code", "last_code")
    )
    # 0xFF never occurs in valid UTF-8, so the upper bound sorts after all of its subcodes.
    upper_bound = concat(upper_bound, lit(b"\xff"))
    ranges = groups.select("priority", "first_code", "last_code", "title")
    joined_df = join_first_range(
        rows, ranges, code, lower_bound, upper_bound, ["priority"]
    ).withColumns(
        {
            "code_group": coalesce(
                concat("first_code", lit("–"), "last_code"), lit(UNKNOWN_CODE)
            ),
            "title": when(col("first_code").isNull(), UNKNOWN_GROUP).otherwise(
                col("title")
            ),
        }
    )
    return joined_df.drop("priority", "first_code", "last_code")


def build_code_grouper(codes: DataFrame, groups: DataFrame) -> CodeGrouper:
    """Build a ``CodeGrouper`` from a range table. Codes passed to it must be non-null and present in ``codes``.

    The range join runs once, on the distinct codes only. The missing-code placeholder ``?`` never matches a range.
    """
    distinct_codes = (
        codes.select("code")
        .distinct()
        .withColumn("code", nullif(col("code"), lit(UNKNOWN_CODE)))
    )
    group_lookup = checkpoint_with_size(
        with_code_group(distinct_codes, groups).fillna(UNKNOWN_CODE, "code")
    )
    return lambda rows: rows.join(group_lookup.join_side, "code", "left")


def code_group_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: str | None = None,
    days: Sequence[str | date] = (),
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Count episodes and distinct codes per day and diagnosis code group.

    ``groups`` is the path to a Parquet table of possibly overlapping ranges, with columns ``priority``, ``first_code``,
    ``last_code`` and ``title``. Defaults to the ranges used by the incident report.
    """
    default_groups = create_small_df(
        spark,
        ((priority, *group) for priority, group in enumerate(CODE_GROUPS)),
        CODE_GROUP_SCHEMA,
    )
    episodes = filter_by_values(
        read_raw(spark, data_dir, "episodes"),
        "data_particao",
        resolve_days(days, now.date()),
    )
    counts = episodes.groupBy("data_particao", col("cid.id").alias("code")).count()
    counts_with_group = with_code_group(
        counts, spark.read.parquet(groups) if groups else default_groups
    )
    return counts_with_group.groupBy("data_particao", "code_group", "title").agg(
        F.sum("count").alias("episodes"), count("code").alias("codes")
    )
