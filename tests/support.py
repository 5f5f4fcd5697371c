"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.run import Run
from wardlake.sources.raw import SCHEMAS


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to a folder as Parquet. Omitted tables are empty, and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, ddl in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(table_name, ())), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sql_rows(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


def x() -> Column:
    return col("x")


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return {key: _normalize_value(value[key]) for key in sorted(value)}
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value


def _rows_match(left: dict, right: dict) -> bool:
    def values_match(left_value: object, right_value: object) -> bool:
        if isinstance(left_value, float) and isinstance(right_value, float):
            return math.isclose(left_value, right_value, rel_tol=1e-9)
        return left_value == right_value

    return left.keys() == right.keys() and all(
        values_match(left[column], right[column]) for column in left
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""

    def normalize_and_sort(rows: Iterable[dict]) -> list[dict]:
        return sorted(
            map(_normalize_value, rows),
            key=lambda row: [repr(v) for v in row.values() if not isinstance(v, float)],
        )

    actual_rows = normalize_and_sort(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = normalize_and_sort(expected)
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual_rows, expected_rows)
            if not _rows_match(left, right)
        ),
        None,
    )
    assert (
        mismatch is None
    ), f"{len(actual_rows)} rows for {len(expected_rows)}\n   got {mismatch[0]}\nwanted {mismatch[1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"first unmatched row: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[0]}"


def read_output_rows(
    run: Run, dataset: str, table_name: str, *columns: str
) -> list[tuple]:
    """Return the selected columns of a job's Parquet output table as sorted tuples."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_rows(
                run.table(dataset, table_name).read().select(*columns)
            )
        ),
        key=repr,
    )


def read_daily_document(folder: Path, day: str) -> str:
    return "".join(
        part.read_text() for part in sorted((folder / f"day={day}").glob("part-*"))
    )
