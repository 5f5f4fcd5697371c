"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from wardlake.operators.joins import join_lookup
from wardlake.session import materialize_parquet


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node", "inner"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
    )
    return (
        bounds.where(
            (col("least") < col("node")) & (col("least") < col("greatest"))
        ).count()
        == 0
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node of a component has no output row. The iteration count is logarithmic in the component size,
    and a node's neighbours are only ever aggregated to their minimum, never collected.
    """
    edges = materialize_parquet(
        input_edges.select("node", "root").where(col("root") < col("node")).distinct()
    )
    while not _is_star_forest(edges):
        # Link each node's larger neighbours to its neighbourhood minimum, then its smaller neighbours and itself.
        large_star = (
            _with_min_neighbour(_symmetrize_edges(edges))
            .where(col("root") > col("node"))
            .select(col("root").alias("node"), least("node", "least").alias("root"))
        )
        source_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        small_star = _with_min_neighbour(large_star).select(
            source_node.alias("node"), col("least").alias("root")
        )
        edges = materialize_parquet(small_star.distinct())
    return edges
