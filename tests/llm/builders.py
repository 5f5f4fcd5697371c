"""Builders for small test corpora. All texts, names and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SYLLABLES = "ba de fi go hu ka le mi no pu ra sé ti vö".split()
STOP_WORDS = "a of the and in to".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS)
        stem = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return stem + rng.choice([""] * 8 + [".", ","])

    return " ".join(generate_word() for _ in range(words))


def make_documents(
    texts: Iterable[str | None], first: int = 0, **overrides: object
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} | overrides
        for doc_id, text in enumerate(texts, first)
    ]


def _make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add a column whose name needs escaping, plus ``columns`` that collide with names an operator uses."""
    return df.withColumns(dict.fromkeys(("odd.`name", *columns), lit("mine")))


def write_corpus(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every corpus table as Parquet. Omitted tables are empty, and missing fields are null."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
