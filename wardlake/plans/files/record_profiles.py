"""Profile the fields of hospitals' fixed-width tables without loading them into the lake."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    length,
    substring_index,
    when,
    zeroifnull,
)

from wardlake import storage
from wardlake.functions.text import extract, null_if_blank
from wardlake.operators.rows import filter_by_values
from wardlake.session import materialize, scratch_folder
from wardlake.sinks.files import write_files
from wardlake.sources.files import landed_files
from wardlake.sources.record_format import FixedWidthSource

# Matches a table's data or layout file in a unit's folder.
TABLE_FILE_PATTERN = r"(?!\.\.?/)[^/]+/[^/]+\._Sd?"


def _with_source_columns(df: DataFrame) -> DataFrame:
    path = col("file_path")
    return df.withColumns(
        {
            "unit": extract(path, r"([^/]+)/[^/]+\z"),
            "source_table": extract(path, r"([^/]+)\._Sd?\z"),
        }
    )


@contextmanager
def _materialize_files(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    units: Sequence[str],
    tables: Sequence[str],
) -> Iterator[str]:
    """Yield the location of a folder's files. If stored inline, the selected files are written to a temporary folder."""
    landing_zone = storage.Folder(
        storage.qualify_path(spark, f"{data_dir}/landed_files")
    )
    if landing_zone.entries():
        yield landing_zone.location(folder)
        return
    files = _with_source_columns(
        landed_files(spark, data_dir, folder, TABLE_FILE_PATTERN)
    )
    selected_files = filter_by_values(
        filter_by_values(files, "unit", units), "source_table", tables
    )
    with scratch_folder(spark, "records") as scratch_dir:
        write_files(
            selected_files.select(
                "payload", substring_index("file_path", "/", -2).alias("target_path")
            ),
            scratch_dir,
        )
        yield scratch_dir


def profile_fields(records: DataFrame) -> DataFrame:
    """Aggregate records with ``unit``, ``source_table`` and ``fields`` columns into one row per table and field.

    Values are pre-aggregated per unit before the shuffle, so a heavily skewed value costs only one row per task.
    """
    cells = records.select(
        "source_table", "unit", explode("fields").alias("field", "value")
    )
    value_counts = cells.groupBy(
        "source_table", "field", "unit", null_if_blank(col("value")).alias("value")
    ).count()
    is_blank = col("value").isNull()
    return value_counts.groupBy("source_table", "field").agg(
        count_distinct("unit").alias("units"),
        count_distinct(when(~is_blank, col("unit"))).alias("filling_units"),
        F.sum("count").alias("records"),
        F.sum(when(is_blank, col("count")).otherwise(0)).alias("blank_records"),
        count_distinct("value").alias("different_values"),
        zeroifnull(F.max(length("value"))).alias("longest_value"),
    )


def record_fields_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "unpacked/",
    units: Sequence[str] = (),
    tables: Sequence[str] = (),
) -> DataFrame:
    """Profile each field of the units' fixed-width tables for unit coverage, completeness and cardinality.

    The profile shows which fields are worth loading. It contains only counts, so it can be shared where the records
    cannot. Files outside the given ``units`` and ``tables`` are not opened. Files without a layout produce no records.
    """
    spark.dataSource.register(FixedWidthSource)
    with _materialize_files(spark, data_dir, folder, units, tables) as root:
        options = {"folders": "/".join(units), "tables": "/".join(tables), "depth": 1}
        records = spark.read.load(root, FixedWidthSource.name(), **options)
        return materialize(profile_fields(_with_source_columns(records)))
