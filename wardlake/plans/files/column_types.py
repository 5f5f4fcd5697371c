"""Infer column types for CSV exports by scanning every cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, explode, when

from wardlake.functions.names import zip_to_map
from wardlake.operators.joins import join_lookup
from wardlake.plans.files.rosters import read_roster_files, parse_roster_rows
from wardlake.session import materialize
from wardlake.sources.files import matches_glob

# Null and NaN markers written by spreadsheets and statistical software.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
)
NAN_VALUES = ("NaN", "nan", "1.#IND", "1.#QNAN")
INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
BOOLEAN_PATTERN = r"^(?i:true|false)\z"


def _build_cell_aggregates(text: Column) -> list[Column]:
    is_missing = text.isin(
        *NULL_VALUES, *NAN_VALUES, *(f"-{marker}" for marker in NAN_VALUES)
    )
    inferred_type = (
        when(
            bool_and(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()),
            "bigint",
        )
        .when(bool_and(is_missing | text.rlike(DECIMAL_PATTERN)), "double")
        .when(bool_and(is_missing | text.rlike(BOOLEAN_PATTERN)), "boolean")
        .otherwise("string")
    )
    counts = [
        count_if(~is_missing).alias("present_cells"),
        count_if(is_missing).alias("missing_cells"),
    ]
    return [*counts, inferred_type.alias("file_type")]


def infer_column_types(rows: DataFrame) -> DataFrame:
    """Return cell counts, ``file_type`` and ``table_type`` per file and named column of ``read_csv_rows`` output."""
    cells = explode(zip_to_map(col("header"), col("cells"))).alias(
        "column_name", "text"
    )
    file_types = materialize(
        rows.select("file_path", cells)
        .groupBy("file_path", "column_name")
        .agg(*_build_cell_aggregates(col("text")))
    )
    file_type = col("file_type")
    common_type = when(F.min(file_type) == F.max(file_type), F.min(file_type)).when(
        bool_and(file_type.isin("bigint", "double")), "double"
    )
    table_types = file_types.groupBy("column_name").agg(
        common_type.otherwise("string").alias("table_type")
    )
    return join_lookup(file_types, table_types, "column_name").select(
        *file_types.columns, "table_type"
    )


def csv_types_infer(
    spark: SparkSession, data_dir: str, *, files: str = "*"
) -> DataFrame:
    """Infer the type of every roster column, both per file and for a table combining all files.

    A column is ``bigint`` if no value is missing and all are 64-bit integers. Otherwise it is ``double`` or
    ``boolean`` if all non-missing values match that type, falling back to ``string``. ``files`` is a path glob.
    """
    return infer_column_types(
        parse_roster_rows(
            read_roster_files(spark, data_dir).where(
                matches_glob(col("file_path"), files)
            )
        )
    )
