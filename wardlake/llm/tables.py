"""Read corpus tables. Each is stored as Parquet at ``<data_dir>/<name>.parquet`` and may have additional columns.

- ``documents``: ``doc_id``, ``text``, ``source`` and ``n_chars``.
- ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of the documents.
- ``pages``: ``page_id``, ``url`` and ``html``.
- ``embeddings``: ``vec_id`` and ``embedding``.
- ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.raw import raw_path

SMALL_TABLE_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files so that it uses all cores. Other tables are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )
    return (
        df.repartition(parallelism)
        if is_small and len(df.inputFiles()) < parallelism
        else df
    )
