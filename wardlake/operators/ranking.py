"""Row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardlake.operators.joins import checkpoint_with_size
from wardlake.session import materialize


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    group_size_col: str | None = None,
    sort_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group (or over all rows), and optionally the group's size.

    ``row_number`` would sort a whole group in one task. Here the rows are sorted across range partitions, so a large
    group spans many tasks. A row's position is its group-local index in its partition plus the group's row counts in
    earlier partitions. Only those counts, one row per group and partition, go through a window. The sorted rows are
    checkpointed because range boundaries are sampled, and would differ between the counting and numbering passes.

    Order by plain columns: Spark re-evaluates a sort expression for every comparison. Columns in ``sort_only_cols``
    are dropped immediately after the sort.
    """
    group_key = struct(*group_cols) if group_cols else lit(0)
    sorted_df = materialize(
        df.orderBy(*group_cols, *order)
        .drop(*sort_only_cols)
        .withColumns(
            {
                "_group": group_key,
                "_piece": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    counts = sorted_df.groupBy("_group", "_piece").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    window = Window.partitionBy("_group").orderBy("_piece")
    offsets = counts.select(
        "_group",
        "_piece",
        (F.sum("_rows").over(window) - col("_rows") - col("_first") + 1).alias(
            "_shift"
        ),
        F.sum("_rows")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_size"),
    )
    return sorted_df.join(
        checkpoint_with_size(offsets).join_side, ["_group", "_piece"]
    ).select(
        *df.drop(*sort_only_cols).columns,
        (col("_serial") + col("_shift")).alias("position"),
        *([col("_size").alias(group_size_col)] if group_size_col else []),
    )
