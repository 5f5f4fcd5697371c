"""Helpers for filtering, deduplicating, repartitioning, combining and serializing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    grouping,
    inline,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.names import quoted

# Keep null fields and microseconds, both of which Spark's JSON writer drops by default.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A filter on a table sorted by kind matches only a fraction of its files, so one file per core is not enough.
FILES_PER_CORE = 8


def filter_by_values(
    rows: DataFrame, column: Column | str, values: Sequence
) -> DataFrame:
    """Return the rows where ``column`` is in ``values``, or all rows if ``values`` is empty."""
    return (
        rows.where((col(column) if isinstance(column, str) else column).isin(*values))
        if values
        else rows
    )


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark optimizes this window into a group limit applied before the shuffle, so a hot key shuffles one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, sorting by the ``order`` columns descending with nulls last."""
    return first_rows(rows, keys, [desc(name) for name in order])


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once.

    Spark inlines a plain projection into every downstream filter on it, but does not inline a generator's output.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` to parallelize expensive per-row work. The keys must distinguish the units of work.

    AQE chooses the number of partitions based on the data size.
    """
    return rows.repartition(*keys)


def repartition_if_few_files(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a table that has too few input files to keep the cluster busy. Large tables are not shuffled."""
    min_files = FILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return rows if len(rows.inputFiles()) >= min_files else spread(rows, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. A balanced union tree keeps the plan shallow."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("There is nothing to stack")
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as job results. Using Arrow avoids starting Python tasks."""
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def pack_json_envelope(
    rows: DataFrame, keep: Sequence[str] = (), name: str = "json"
) -> DataFrame:
    """Pack all columns except ``keep`` into one JSON object per row, so source schema drift cannot break a table."""
    payload_cols = [quoted(column) for column in rows.columns if column not in keep]
    return rows.select(
        to_json(struct(*payload_cols), LOSSLESS_JSON_OPTIONS).alias(name),
        *map(quoted, keep),
    )


def dimension_or_total_label(dimension: str, label: str = "ALL") -> Column:
    """Return a dimension's value in a grouping sets aggregation, or ``label`` in rows where it is rolled up."""
    return when(grouping(dimension) == 1, label).otherwise(col(dimension))
