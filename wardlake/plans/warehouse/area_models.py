"""Models that aggregate visits by planning area. They are sourced from raw tables and built on different schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.operators.rows import get_latest_records
from wardlake.plans.warehouse.models import Model

DATASET = "areas"


def versions(visit_records: DataFrame, run_time: Column) -> DataFrame:
    """Return the distinct visit versions received at or before ``run_time``."""
    return visit_records.where(col("received_at") <= run_time).distinct()


def visits(versions: DataFrame) -> DataFrame:
    """Return the latest version of each visit."""
    return get_latest_records(versions, ["id"], ["created_at", "row_id"])


def units(health_units: DataFrame) -> DataFrame:
    return health_units


def area_days(visits: DataFrame, units: DataFrame) -> DataFrame:
    """Count visits to known units by area and day. Pre-aggregates by unit to avoid join skew from high-volume units."""
    unit_counts = visits.groupBy(
        "id_cnes", col("created_at").cast("date").alias("day")
    ).count()
    return (
        unit_counts.join(units, "id_cnes")
        .groupBy("area_programatica", "day")
        .agg(F.sum("count").alias("visits"))
    )


def area_totals(area_days: DataFrame) -> DataFrame:
    return area_days.groupBy("area_programatica").agg(F.sum("visits").alias("visits"))


AREA_MODELS = (
    Model(versions, "dados", tags=("daily",), dataset=DATASET),
    Model(visits, "dados", ("id",), tags=("daily", "digest"), dataset=DATASET),
    Model(units, "dados", tags=("monthly",), dataset=DATASET),
    Model(area_days, "regulacao", tags=("weekly",), dataset=DATASET),
    Model(area_totals, "regulacao", tags=("monthly",), dataset=DATASET),
)
