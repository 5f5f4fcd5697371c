"""Exact top-k search by inner product.

Vectors are partitioned evenly into bounded blocks, so each is shuffled once. Each task builds sorted lists for its
block once (see ``sorted_lists``), then streams all queries in batches from a table in the shared scratch space. The
per-block results are merged with a top-k that each task applies before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from wardlake import storage
from wardlake.llm.sorted_lists import BlockSearch
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.session import scratch_path, materialize_parquet

BLOCK_COMPONENTS = 2**20
# Minimum block size when shrinking blocks so that every core gets one.
MIN_BLOCK_COMPONENTS = 2**16
# Query batch size, in vector components.
BATCH_COMPONENTS = 2**18
# Minimum cost of a vector, in components.
ROW_COMPONENTS = 16


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Return null for a null vector or a null or non-finite component."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dim`` components."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    truncated = pc.list_slice(vectors, 0, dim) if lengths.max() > dim else vectors
    matrix[np.arange(dim) < lengths[:, None]] = truncated.flatten().to_numpy()
    return matrix


def _read_batches(folder: storage.Folder, batch_size: int) -> Iterator[pa.RecordBatch]:
    for name in folder.names():
        with storage.open_file(folder.location(name)) as file:
            yield from pq.ParquetFile(file).iter_batches(batch_size, use_threads=False)


def _search_block(
    block: pa.RecordBatch, query_folder: storage.Folder, k: int
) -> Iterator[pa.RecordBatch]:
    dim = int(block["vector"].value_lengths().to_numpy().max(initial=1))
    index = BlockSearch(block["id"].to_numpy(), _to_matrix(block["vector"], dim), k)
    for query_batch in _read_batches(
        query_folder, BATCH_COMPONENTS // max(dim, k, ROW_COMPONENTS) + 1
    ):
        query_indices, ids, scores = index.winners(
            query_batch["id"].to_numpy(), _to_matrix(query_batch["vector"], dim)
        )
        query_id, variant = (
            query_batch.select(["id", "variant"]).take(query_indices).columns
        )
        yield pa.record_batch(
            {"query_id": query_id, "variant": variant, "vec_id": ids, "score": scores}
        )


def _partition_into_blocks(vectors: DataFrame, block_components: int) -> DataFrame:
    """Repartition into one block per partition. Partitioning is round-robin, so duplicate rows do not cause skew."""
    num_rows, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    total_components = num_rows * max(dim or 0, ROW_COMPONENTS)
    min_partitions = min(
        total_components // MIN_BLOCK_COMPONENTS,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return vectors.repartition(
        max(math.ceil(total_components / block_components), min_partitions, 1)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    raw_vectors = df.select(
        col("vec_id").cast("bigint").alias("id"), col("vector").alias("given")
    )
    int_vectors = with_columns_evaluated_once(
        raw_vectors, vector=col("given").cast("array<bigint>")
    ).drop("given")
    return int_vectors.where(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector`` (see ``quantize``); other columns are ignored. Vectors with
    the query's own id are excluded, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Queries are deduplicated, while duplicate vectors are ranked separately.
    Scores are clamped to the 64-bit integer range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_folder = storage.Folder(scratch_path(queries.sparkSession, "queries"))
    _filter_valid_vectors(queries).distinct().withColumn(
        "variant", xxhash64("vector")
    ).write.parquet(query_folder.root)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield from _search_block(pa.concat_batches(block), query_folder, k)

    blocks = _partition_into_blocks(
        materialize_parquet(_filter_valid_vectors(vectors)), block_components
    )
    candidates = blocks.mapInArrow(
        search_partition, "query_id bigint, variant bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
