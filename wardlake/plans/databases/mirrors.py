"""Keep an exact mirror of a large partitioned table by writing only the partitions that differ.

Each target version stores per-partition checksums in its metadata. Detecting changes therefore takes one source scan
that shuffles only aggregates, and the target's data is read only to verify newly written partitions.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType

from wardlake.functions.names import quoted
from wardlake.operators.compare import Checksum, compute_partition_checksums
from wardlake.operators.rows import create_small_df
from wardlake.run import Run
from wardlake.sinks.tables import WriteMode, Table, build_schema_metadata
from wardlake.sinks.versions import (
    NULL_FOLDER,
    ConcurrentWriteError,
    parse_partition_values,
)
from wardlake.sources.database import open_database

# Types that round-trip losslessly through a partition directory name, regardless of session configuration.
PARTITION_COLUMN_TYPES = (BooleanType, DateType, IntegralType, StringType)


class PartitionChange(NamedTuple):
    """Sync result for one partition: its value as a string, the action taken and the resulting target row count."""

    partition_value: str | None
    action: str
    row_count: int


def _get_target_checksums(
    source: DataFrame, target: Table, column: str, verify: bool
) -> dict[str | None, Checksum]:
    """Return the target's partition checksums. A missing target or schema mismatch gives none, forcing a full write."""
    if (
        not target.exists()
        or target.read().drop(column).dtypes != source.drop(column).dtypes
    ):
        return {}
    metadata = target.history.start().notes
    if verify or "checksums" not in metadata:
        return compute_partition_checksums(target.read(source.schema), column)
    return {
        value: Checksum(row_count, Decimal(hash_sum))
        for value, row_count, hash_sum in metadata["checksums"]
    }


def _filter_partitions(
    source: DataFrame, column: str, values: list[str | None]
) -> DataFrame:
    """Filter the source to the given partition values, using a predicate that allows partition pruning."""
    partition_col = col(quoted(column))
    data_type = source.schema[column].dataType
    is_selected = partition_col.isin(
        [lit(value).cast(data_type) for value in values if value is not None]
    )
    return source.where(
        is_selected | partition_col.isNull() if None in values else is_selected
    )


def mirror_table(
    source: DataFrame, destination: str, column: str, verify: bool = False
) -> list[PartitionChange]:
    """Sync the table at ``destination`` to match ``source``, preserving all columns, types, duplicates and nulls.

    Partitions are ``added``, ``removed``, ``replaced`` or ``unchanged`` in one atomic commit, which leaves the files of
    unchanged partitions untouched. Null is a regular partition value. Target checksums are recomputed from the data,
    rather than read from metadata, if ``verify`` is set or another writer has modified the table. ``Table.read``
    returns the target with the source's schema.
    """
    if not isinstance(source.schema[column].dataType, PARTITION_COLUMN_TYPES):
        raise ValueError(f"{column} must be a date, an integer, a boolean or text")
    source_checksums = compute_partition_checksums(source, column)
    if source_checksums.keys() & {"", NULL_FOLDER}:
        raise ValueError(
            f"{column} has a text, such as the empty one, whose folder could not be told from null's"
        )
    target = Table(source.sparkSession, destination, (column,))
    target_checksums = _get_target_checksums(source, target, column, verify)
    target_partitions = {
        parse_partition_values(part)[0]: part
        for part in target.partitions()
        if part.rpartition("=")[0] == column
    }
    unchanged = {
        value
        for value in source_checksums
        if value in target_partitions
        and source_checksums[value] == target_checksums.get(value)
    }

    draft = target.draft()
    changed = {
        value: checksum
        for value, checksum in source_checksums.items()
        if value not in unchanged
    }
    if changed:
        draft.write(_filter_partitions(source, column, list(changed)), WriteMode.APPEND)
        if compute_partition_checksums(draft.read(source.schema), column) != changed:
            raise ConcurrentWriteError("The source changed while it was being copied")
    stale_partitions = target.partitions().keys() - {
        target_partitions[value] for value in unchanged
    }
    checksum_entries = sorted(
        (
            [value, row_count, int(hash_sum)]
            for value, (row_count, hash_sum) in source_checksums.items()
        ),
        key=str,
    )
    metadata = build_schema_metadata(source.schema) | {"checksums": checksum_entries}
    if changed or stale_partitions or metadata != target.history.start().notes:
        target.publish(draft, stale_partitions, metadata)

    def get_action(value: str | None) -> str:
        return (
            "unchanged"
            if value in unchanged
            else "replaced" if value in target_partitions else "added"
        )

    removed = [
        PartitionChange(value, "removed", 0)
        for value in target_partitions
        if value not in source_checksums
    ]
    return [
        PartitionChange(value, get_action(value), checksum.rows)
        for value, checksum in source_checksums.items()
    ] + removed


def table_mirror(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    source: str = "episodes",
    partition_column: str = "data_particao",
    dataset: str = "mirrors",
    verify: bool = False,
) -> DataFrame:
    """Incrementally sync a partitioned table to its mirror in the lake, and log the result for each partition.

    ``verify`` also scans the entire mirror, which detects and repairs partitions whose files were modified manually.
    """
    run = run or Run.trial(spark)
    source_df = open_database(spark, data_dir).read(source)
    changes = mirror_table(
        source_df,
        run.path(dataset, source.replace(".", "__")),
        partition_column,
        verify,
    )
    report = create_small_df(
        spark, changes, "partition_value string, action string, row_count bigint"
    )
    return run.append(
        run.table("logs", "mirrors"), report.withColumn("source_table", lit(source))
    )
