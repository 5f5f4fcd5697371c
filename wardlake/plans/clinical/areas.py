"""Planning area lookup and approximate distinct patient counts per area."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    substring,
)

from wardlake.clock import start_of_day, resolve_date
from wardlake.functions.dates import timestamp_ntz_lit
from wardlake.functions.text import has_text, fill_null
from wardlake.operators.rows import dimension_or_total_label
from wardlake.run import Run
from wardlake.sinks.tables import WriteMode
from wardlake.sources.raw import read_raw

# 2^14 registers: at most 16 KiB per sketch, with a standard error below 1%.
SKETCH_BITS = 14


def with_area(df: DataFrame, unit_id: Column, units: DataFrame) -> DataFrame:
    """Add the ``area`` of each row's unit, or ``?`` if unknown. Spark broadcasts the lookup table while it is small."""
    area_lookup = units.select(
        col("id_cnes").alias("_unit"), col("area_programatica").alias("area")
    )
    return (
        df.join(area_lookup, unit_id == col("_unit"), "left")
        .withColumn("area", fill_null("area", "?"))
        .drop("_unit")
    )


def build_daily_sketches(visits: DataFrame, units: DataFrame) -> DataFrame:
    """Aggregate visits that have a CPF into a record count and a HyperLogLog sketch of CPFs per area and day."""
    return (
        with_area(visits.where(has_text("cpf")), col("id_cnes"), units)
        .groupBy("area", col("created_at").cast("date").alias("day"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("cpf", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", substring(col("day").cast("string"), 1, 7))
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct people per area and month, with ``ALL`` totals for each dimension."""
    distinct_people = hll_sketch_estimate(hll_union_agg("sketch"))
    cube_df = sketches.cube("area", "period").agg(
        dimension_or_total_label("area"),
        dimension_or_total_label("period"),
        F.sum("records"),
        distinct_people,
    )
    return cube_df.drop("area", "period").toDF("area", "period", "records", "people")


def people_reach_approx(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    since: str | date | None = None,
    first: str | date | None = None,
    last: str | date | None = None,
) -> DataFrame:
    """Estimate distinct people seen per area and month from the daily sketches in ``summaries/people_reach``.

    If ``since`` is set, sketches are rebuilt only from that month onward; earlier months reuse the stored sketches.
    ``first`` and ``last`` bound the date range to aggregate.
    """
    run = run or Run.trial(spark)
    visits = read_raw(spark, data_dir, "visit_records")
    if since:
        month_start = resolve_date(since, run.today).replace(day=1)
        visits = visits.where(
            col("created_at") >= timestamp_ntz_lit(start_of_day(month_start))
        )
    new_sketches = build_daily_sketches(
        visits, read_raw(spark, data_dir, "health_units")
    )
    sketch_table = run.table("summaries", "people_reach", folders=("period",))
    sketch_table.write(new_sketches, WriteMode.REPLACE_PARTITIONS, rebalance=False)

    sketches = sketch_table.read(new_sketches.schema)
    if first:
        sketches = sketches.where(col("day") >= resolve_date(first, run.today))
    if last:
        sketches = sketches.where(col("day") <= resolve_date(last, run.today))
    return estimate_distinct_people(sketches)
