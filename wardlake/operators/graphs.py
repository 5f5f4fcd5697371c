"""Graph traversals over edge tables with ``source`` and ``target`` columns, using one join per level, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    concat_ws,
    lit,
    size,
)

from wardlake.operators.joins import SizedDataFrame, checkpoint_with_size
from wardlake.operators.rows import union_all

# Completed levels are merged into one checkpoint at this interval, to keep query plans small in deep graphs.
LEVELS_PER_MERGE = 16


class BfsLevels:
    """The levels of a breadth-first search. Each is checkpointed with its size so that small ones can be broadcast."""

    def __init__(self) -> None:
        self._levels: list[SizedDataFrame] = []

    def add(self, level: DataFrame) -> bool:
        """Checkpoint and append the next level. Return whether it has any rows."""
        if len(self._levels) >= LEVELS_PER_MERGE:
            self._levels = [checkpoint_with_size(self.whole.rows.hint("rebalance"))]
        self._levels.append(checkpoint_with_size(level))
        return self.last.size_bytes > 0

    @property
    def last(self) -> SizedDataFrame:
        return self._levels[-1]

    @property
    def whole(self) -> SizedDataFrame:
        dfs, sizes = zip(*self._levels)
        return SizedDataFrame(union_all(dfs), sum(sizes))


def _expand_frontier(levels: BfsLevels, edges: DataFrame) -> DataFrame:
    """Join the current frontier to its outgoing edges."""
    return levels.last.join_side.join(edges, col("node") == col("source"))


def find_simple_paths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every path from a root that visits no node twice, as ``node``, ``path`` and ``depth``.

    ``roots`` has ``node`` and ``path`` columns. Each edge appends a slash and its ``label`` to the path.
    """
    levels = BfsLevels()
    frontier = roots.select("node", "path", array("node").alias("visited"))
    while levels.add(frontier):
        frontier = (
            _expand_frontier(levels, edges)
            .where(~array_contains("visited", col("target")))
            .select(
                col("target").alias("node"),
                concat_ws("/", "path", "label").alias("path"),
                array_append("visited", col("target")).alias("visited"),
            )
        )
    return levels.whole.rows.select(
        "node", "path", (size("visited") - 1).alias("depth")
    )


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and ``distance``. Ties go to the smallest origin."""
    levels = BfsLevels()
    frontier = origins.select(
        "node", lit(0).alias("distance"), col("node").alias("origin")
    )
    while levels.add(frontier):
        frontier = (
            _expand_frontier(levels, edges)
            .groupBy(col("target").alias("node"))
            .agg(
                (F.min("distance") + 1).alias("distance"),
                F.min("origin").alias("origin"),
            )
            .join(levels.whole.join_side, "node", "left_anti")
        )
    return levels.whole.rows
