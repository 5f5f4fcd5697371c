"""Measure warehouse query load during each build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from wardlake.operators.ranges import join_first_range
from wardlake.sources.raw import read_raw


def queries_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse queries by the earliest build running when each started, or a null ``build_id`` if none was.

    ``build_cost`` attributes a query to every overlapping build. Here each query counts once, so totals are additive.
    """
    builds = read_raw(spark, data_dir, "model_results").select(
        "build_started", "build_id", "build_finished"
    )
    queries = read_raw(spark, data_dir, "warehouse_jobs").select(
        "creation_time", "total_bytes_billed"
    )
    time_columns = map(col, ("creation_time", "build_started", "build_finished"))
    attributed_queries = join_first_range(
        queries, builds, *time_columns, order=["build_started", "build_id"]
    )
    return attributed_queries.groupBy("build_id").agg(
        count("*").alias("queries"),
        zeroifnull(F.sum(col("total_bytes_billed") / 2**30)).alias("gib_billed"),
    )
