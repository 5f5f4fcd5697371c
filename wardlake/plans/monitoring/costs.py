"""Warehouse cost reporting in USD and local currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    desc,
    length,
    lit,
    map_from_arrays,
    max_by,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from wardlake.functions import json
from wardlake.functions.dates import timestamp_lit, parse_iso_date, local_date
from wardlake.functions.text import fill_null
from wardlake.operators.calendar import create_dates_df
from wardlake.operators.intervals import sum_events_in_intervals
from wardlake.operators.joins import join_lookup
from wardlake.operators.ranking import with_position
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sources.raw import read_raw
from wardlake.sources.responses import (
    RECENCY_COLUMNS,
    is_successful,
    read_feed,
    with_parsed_document,
)

DEFAULT_EXCHANGE_RATE = 5.0
# On-demand pricing: USD per TiB billed, with price multipliers by statement type.
DOLLARS_PER_TIB = 6.25
PRICE_FACTORS = {"CREATE_MODEL": 50, "SCRIPT": 0}
BUILD_QUERY_PREFIX = '/* {"app": "builder",'
AUTOMATION_PREFIX = "scheduler"
LOCAL_COST_THRESHOLD = 5
TABLE_DISPLAY_LENGTH = 20


def with_exchange_rates(
    daily_df: DataFrame,
    date_col: str,
    responses: DataFrame,
    default_rate: float = DEFAULT_EXCHANGE_RATE,
) -> DataFrame:
    """Add ``rate`` and ``rate_source`` to a DataFrame with one row per day.

    Uses the primary source's previous-day close, falling back to the secondary source's latest quote as of that day,
    then to ``default_rate``. Quotes are first deduplicated by source and date, so the date range bounds their count.
    """
    is_primary = col("endpoint") == "primary"
    parsed_responses = with_columns_evaluated_once(
        with_parsed_document(
            responses.where(
                is_successful() & col("endpoint").isin("primary", "secondary")
            )
        ),
        quoted_on=when(is_primary, col("range_start").cast("date")).otherwise(
            parse_iso_date(json.text("document", "$.date"))
        ),
        quote=when(
            is_primary, json.number("document", "$.value[0].cotacaoCompra")
        ).otherwise(json.number("document", "$.usd.brl")),
    )
    quotes = (
        parsed_responses.dropna(subset=["quoted_on", "quote"])
        .groupBy("endpoint", "quoted_on")
        .agg(max_by("quote", struct(*RECENCY_COLUMNS)).alias("quote"))
    )
    closing_rates = quotes.where(is_primary).select(
        date_add("quoted_on", 1).alias(date_col), col("quote").alias("close")
    )
    secondary_quotes = (
        quotes.where(~is_primary)
        .agg(collect_list(struct("quoted_on", "quote")))
        .scalar()
    )
    fallback_rate = array_max(
        F.filter("history", lambda quote: quote["quoted_on"] <= col(date_col))
    )["quote"]
    rate_source = (
        when(col("close").isNotNull(), "primary")
        .when(fallback_rate.isNotNull(), "secondary")
        .otherwise("default")
    )
    return with_columns_evaluated_once(
        daily_df.join(broadcast(closing_rates), date_col, "left"),
        history=secondary_quotes,
    ).select(
        *daily_df.columns,
        coalesce("close", fallback_rate, lit(default_rate)).alias("rate"),
        rate_source.alias("rate_source"),
    )


def daily_cost_conversion(
    spark: SparkSession, data_dir: str, *, default_rate: float = DEFAULT_EXCHANGE_RATE
) -> DataFrame:
    """Return the warehouse cost per local date, converted at that day's exchange rate, along with the rate source.

    The primary source has no weekend rates, so the lookup falls back to the secondary source and then to the default.
    """
    daily_costs = (
        read_raw(spark, data_dir, "warehouse_jobs")
        .groupBy(local_date("creation_time").alias("cost_date"))
        .agg(zeroifnull(F.sum("billing_estimated_charge_in_usd")).alias("cost_usd"))
    )
    costs_with_rates = with_exchange_rates(
        daily_costs, "cost_date", read_feed(spark, data_dir, "fx"), default_rate
    )
    return costs_with_rates.withColumn("cost_local", col("cost_usd") * col("rate"))


def find_costly_jobs(jobs: DataFrame, above_usd: float) -> DataFrame:
    """Return ad hoc (unscheduled) jobs that cost more than ``above_usd``, with user emails masked."""
    email = col("job_user.email")
    cost = col("billing_estimated_charge_in_usd")
    dataset = col("destination.dataset_id")
    table = fill_null("destination.table_id")
    destination = (
        when(dataset != "", concat(dataset, lit("."), table))
        .when(
            length(table) > TABLE_DISPLAY_LENGTH,
            concat(substring(table, 1, TABLE_DISPLAY_LENGTH), lit("...")),
        )
        .otherwise(table)
    )
    return jobs.where((cost > above_usd) & ~email.startswith(AUTOMATION_PREFIX)).select(
        "job_id",
        concat(substring_index(email, "@", 1), lit("@...")).alias("masked_user"),
        destination.alias("destination"),
        cost.alias("cost_usd"),
    )


def expensive_jobs_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    above_usd: float = 0.5,
    hours: float = 24,
) -> DataFrame:
    """Report recent expensive ad hoc queries by descending cost in local currency, or an all-clear if there are none.

    Scheduled queries are excluded because ``build_cost`` covers them. Emails are masked because the report is shared.
    """
    run = run or Run.trial(spark)
    now = timestamp_lit(run.now)
    window_start = timestamp_micros(unix_micros(now) - round(hours * 3600 * 10**6))
    recent_jobs = read_raw(spark, data_dir, "warehouse_jobs").where(
        col("creation_time").between(window_start, now)
    )
    ranked_jobs, rate_row = run_concurrently(
        spark,
        lambda: with_position(
            find_costly_jobs(recent_jobs, above_usd), [], [desc("cost_usd"), "job_id"]
        ),
        lambda: with_exchange_rates(
            create_dates_df(spark, [run.today]), "day", read_feed(spark, data_dir, "fx")
        ).first(),
    )
    local_cost = col("cost_usd") * rate_row.rate
    report = ranked_jobs.select(
        "job_id",
        "position",
        "masked_user",
        "destination",
        "cost_usd",
        local_cost.alias("cost_local"),
        (local_cost > LOCAL_COST_THRESHOLD).alias("flagged"),
    )
    notice = when(count("*") == 0, "all clear").otherwise("costly jobs")
    summary = report.agg(
        notice.alias("notice"),
        count("*").alias("jobs"),
        F.sum("cost_local").alias("cost_local"),
    )
    saved_report, _ = run_concurrently(
        spark,
        lambda: run.append(run.table("reports", "expensive_jobs"), report),
        lambda: run.deliver("expensive_jobs_headline", summary),
    )
    return saved_report


def compute_build_costs(results: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each build's ``end``, job count and USD cost, matching build tool jobs by time range and dataset."""
    builds = results.groupBy("build_id").agg(
        F.min("build_started").alias("start"), F.max("build_finished").alias("end")
    )
    intervals = join_lookup(
        results.select("build_id", "dataset_id").distinct(), builds, "build_id", "inner"
    )
    price_factor = map_from_arrays(
        lit(list(PRICE_FACTORS)), lit(list(PRICE_FACTORS.values()))
    )[col("statement_type")]
    build_jobs = jobs.where(col("query_text").startswith(BUILD_QUERY_PREFIX)).select(
        "destination.dataset_id",
        col("creation_time").alias("at"),
        lit(1).alias("jobs"),
        (
            col("total_bytes_billed").cast("decimal(20,0)")
            * coalesce(price_factor, lit(1))
        ).alias("priced_bytes"),
    )
    totals = sum_events_in_intervals(
        intervals, build_jobs, "dataset_id", "build_id", ["jobs", "priced_bytes"]
    )
    cost_usd = zeroifnull("priced_bytes").cast("double") * (DOLLARS_PER_TIB / 2**40)
    return builds.join(totals, "build_id", "left").select(
        "build_id", "end", zeroifnull("jobs").alias("jobs"), cost_usd.alias("cost_usd")
    )


def build_cost(
    spark: SparkSession, data_dir: str, *, default_rate: float = DEFAULT_EXCHANGE_RATE
) -> DataFrame:
    """Compute the cost of each warehouse build, converted at the exchange rate for its local end date.

    A build tool query is attributed to a build if it ran during the build and wrote to one of its datasets.
    Overlapping builds may both be charged for the same query.
    """
    results = read_raw(spark, data_dir, "model_results")
    build_dates = results.select(local_date("build_finished").alias("day")).distinct()
    # Small enough to broadcast: one row per calendar day.
    rates = broadcast(
        with_exchange_rates(
            build_dates, "day", read_feed(spark, data_dir, "fx"), default_rate
        )
    )
    costs = compute_build_costs(results, read_raw(spark, data_dir, "warehouse_jobs"))
    return costs.join(rates, local_date("end") == col("day"), "left").select(
        "build_id",
        "jobs",
        "cost_usd",
        (col("cost_usd") * col("rate")).alias("cost_local"),
    )
