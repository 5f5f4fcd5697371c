"""Diff two versions of a table, to audit an overwrite or propagate only the changes downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import StructType

from wardlake.operators.compare import diff_rows
from wardlake.operators.rows import LOSSLESS_JSON_OPTIONS, create_small_df, union_all
from wardlake.run import Run
from wardlake.sinks.tables import Table, create_empty_df
from wardlake.sinks.versions import Partitions, Version

REPORT_SCHEMA = "change string, times bigint, json string"


def _subtract_partitions(left: Version, right: Version) -> Partitions:
    remaining = {
        partition: sorted(set(writes) - set(right.partitions.get(partition, ())))
        for partition, writes in left.partitions.items()
    }
    return {partition: writes for partition, writes in remaining.items() if writes}


def _rows(table: Table, partitions: Partitions) -> DataFrame:
    """Read the given partitions with the merged schema of their files, and partition columns as strings."""
    if not partitions:
        return create_empty_df(table.spark, StructType())
    partition_columns = [
        segment.partition("=")[0]
        for segment in next(iter(partitions)).split("/")
        if segment
    ]
    schema = StructType(
        list(
            union_all(
                scan.drop(*partition_columns) for scan in table.scans(partitions)
            ).schema
        )
    )
    for name in partition_columns:
        schema.add(name, "string")
    return union_all(table.scans(partitions, schema, enforceSchema=False))


def diff_versions(
    table: Table, before: int, after: int, ignored_columns: Sequence[str] = ()
) -> DataFrame:
    """Compare two versions of a table with ``diff_rows``, excluding ``ignored_columns``.

    Directories shared by both versions are skipped, so the cost scales with the data written between them, not the
    table size. Rows that only moved, as in a compaction, cancel out. A version's CSV files must have the same columns.
    """
    old, new = map(table.history.version, (before, after))
    return diff_rows(
        *(
            _rows(table, _subtract_partitions(*pair)).drop(*ignored_columns)
            for pair in ((old, new), (new, old))
        )
    )


def table_changes(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    table: str,
    dataset: str = "databases",
    before: int | None = None,
    after: int | None = None,
    ignore: Sequence[str] = ("loaded_at", "load_id"),
    csv_separator: str | None = None,
) -> DataFrame:
    """Report the rows added and removed between two table versions, by default the latest and its predecessor.

    Each distinct row appears once, as ``json``, with the number of ``times`` it was ``added`` or ``removed``. Reloading
    an identical row does not count as a change. Returns an empty report if the table has no versions.
    """
    run = run or Run.trial(spark)
    source_table = run.table(dataset, table, csv_separator=csv_separator)
    if after is None and before is None and not source_table.history.numbers():
        return create_small_df(spark, [], REPORT_SCHEMA)
    after = max(source_table.history.numbers(), default=0) if after is None else after
    before = max(after - 1, 0) if before is None else before
    changes = diff_versions(source_table, before, after, ignore)
    report = changes.select(
        "change", "times", to_json("row", LOSSLESS_JSON_OPTIONS).alias("json")
    )
    metadata_columns = {
        "table_name": lit(f"{dataset}.{table}"),
        "version_before": lit(before),
        "version_after": lit(after),
    }
    return (
        run.at(run.now)
        .append(
            run.table("reports", "table_changes"), report.withColumns(metadata_columns)
        )
        .drop(*metadata_columns)
    )
