"""Route semi-structured rows to one staging table per endpoint, each with its own schema."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, map_keys

from wardlake.functions.names import Names, apply_naming_rule, sanitize_name
from wardlake.operators.widen import collect_fields_by_table, expand_map_to_columns
from wardlake.run import Run
from wardlake.session import run_concurrently, scratch_folder
from wardlake.sinks.tables import LONGEST_ROUTE, ROUTE, ROUTE_HASH_DIGITS, WriteMode
from wardlake.storage import Folder


def table_names(endpoints: Sequence[str | None]) -> Names:
    """Return sanitized table names. A name too long for a directory is truncated and suffixed with its hash."""

    def truncate_name(name: str) -> str:
        digest = hashlib.sha1(name.encode()).hexdigest()[:ROUTE_HASH_DIGITS]
        return (
            name if len(name) <= LONGEST_ROUTE else f"{name[:LONGEST_ROUTE]}-{digest}"
        )

    return [
        truncate_name(sanitize_name(endpoint or "") or "unnamed")
        for endpoint in endpoints
    ]


def stage_by_endpoint(
    run: Run, dataset: str, df: DataFrame, partition_date: Column
) -> None:
    """Append each row to the staging table for its ``endpoint``, expanding the ``fields`` map into columns.

    Endpoints with the same sanitized name share a table, so routing is consistent across loads. Rows are first written
    to a scratch directory partitioned by table, so each table scans only its own partition, regardless of table count.
    """
    routed = df.withColumn(ROUTE, apply_naming_rule(array("endpoint"), table_names)[0])
    with scratch_folder(run.spark, "routed") as scratch_dir:
        routed.hint("rebalance", ROUTE).write.partitionBy(ROUTE).parquet(
            scratch_dir, mode="append"
        )
        fields_by_table = collect_fields_by_table(
            run.spark.read.schema(routed.schema).parquet(scratch_dir),
            ROUTE,
            map_keys("fields"),
        )

        def stage_partition(partition_dir: str) -> None:
            name = partition_dir.removeprefix(f"{ROUTE}=")
            table = run.table(dataset, name)
            partition_df = run.spark.read.schema(df.schema).parquet(
                f"{scratch_dir}/{partition_dir}"
            )
            table.stage(
                run.stamp(
                    expand_map_to_columns(partition_df, table, fields_by_table[name])
                ),
                partition_date,
                WriteMode.APPEND,
            )

        run_concurrently(
            run.spark,
            *(
                functools.partial(stage_partition, partition_dir)
                for partition_dir in Folder(scratch_dir).names()
            ),
        )
