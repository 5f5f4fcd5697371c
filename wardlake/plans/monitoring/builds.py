"""Report each warehouse build's failures, errors and warnings, and the teams that own them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    replace,
    when,
)

from wardlake.functions.text import fill_null
from wardlake.operators.ranking import with_position
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sources.raw import read_raw

# Reported statuses, most severe first. Warnings alone do not fail a build.
REPORTED_STATUSES = ("fail", "error", "warn")
FAILING_STATUSES = ("fail", "error")
# Teams that own models. The first is the default for models with no known owner.
TEAMS = ("dados", "farmacia", "regulacao", "vigilancia")


def summarize_builds(results: DataFrame) -> DataFrame:
    """Return one row per build, including those with no findings, with counts by status and a failure flag."""
    status = col("result_status")
    return results.groupBy("build_id").agg(
        count("*").alias("results"),
        *(
            count_if(status == name).alias(f"{name}_results")
            for name in REPORTED_STATUSES
        ),
        bool_or(status.isin(*FAILING_STATUSES)).alias("build_failed"),
    )


def rank_findings(results: DataFrame, teams: Sequence[str] = TEAMS) -> DataFrame:
    """Rank each build's reported results by severity, adding an owner and a one-line summary."""
    status = col("result_status")
    message = fill_null("message")
    has_known_owner = coalesce(col("owner_team").isin(*teams), lit(False))
    relation = replace(fill_null("relation_name"), lit("`"))
    threshold_suffix = concat_ws(
        "",
        lit(" (>="),
        col("limit_count").cast("string"),
        lit(" "),
        "limit_period",
        lit(")"),
    )
    summary = (
        when(
            col("result_kind") == "freshness",
            concat_ws("", relation, when(status != "fail", threshold_suffix)),
        )
        .when(status == "error", replace(message, lit("__"), lit("_")))
        .otherwise(concat_ws(":", message, relation))
    )
    findings = results.where(status.isin(*REPORTED_STATUSES)).select(
        "build_id",
        status,
        "model_name",
        when(has_known_owner, col("owner_team")).otherwise(teams[0]).alias("owner"),
        (~has_known_owner).alias("unowned"),
        summary.alias("summary"),
    )
    sort_keys = ["gravity", *map(desc, ("owner", "model_name", "summary", "unowned"))]
    findings_with_severity = findings.withColumn(
        "gravity", array_position(lit(list(REPORTED_STATUSES)), status)
    )
    ranked_findings = with_position(findings_with_severity, ["build_id"], sort_keys)
    return ranked_findings.select(
        "build_id", col("position").cast("int"), *findings.columns[1:]
    )


def build_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each warehouse build failed, with its failure, error and warning counts."""
    return summarize_builds(read_raw(spark, data_dir, "model_results"))


def build_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    teams: Sequence[str] = TEAMS,
) -> DataFrame:
    """Write a status summary for each build, and return its failures, errors and warnings with their owners.

    Findings are ranked most severe first. Models with no known owner are assigned to the first team in ``teams``.
    """
    run = run or Run.trial(spark)
    results = read_raw(spark, data_dir, "model_results")
    findings, build_summaries = run_concurrently(
        spark,
        lambda: rank_findings(results, teams),
        lambda: run.append(
            run.table("reports", "build_verdicts"), summarize_builds(results)
        ),
    )
    return findings.join(build_summaries.select("build_id", "build_failed"), "build_id")
