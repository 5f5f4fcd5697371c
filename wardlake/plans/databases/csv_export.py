"""Export each unit's database as a ZIP archive of CSV files, in the format used to ingest registry exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    raise_error,
    url_decode,
    url_encode,
    when,
)

from wardlake import storage
from wardlake.functions.names import quoted
from wardlake.operators.joins import SizedDataFrame, checkpoint_with_size
from wardlake.operators.rows import filter_by_values, union_all
from wardlake.run import Run
from wardlake.sinks.files import write_zipped_lines
from wardlake.sinks.tables import cast_columns_to_string
from wardlake.sources.archives import make_chunk_extractor, extract_zip_members
from wardlake.sources.database import open_database
from wardlake.sources.delimited import COMMA, read_csv_rows
from wardlake.sources.files import resolve_locations

# Maps each table in a unit's database to the shared table that holds its rows for all units.
TABLES = {
    "UNIDADE": "health_units",
    "VISITAS": "visit_records",
    "ENVIOS": "api_responses",
}
COLUMNS_FILENAME = "COLUNAS.csv"


def build_csv_lines(
    units: SizedDataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one row per CSV ``line`` in each unit's archive. Even an empty table gets a header (``line_no`` 0)."""
    column_metadata = [
        (name, column, data_type)
        for name, df in tables.items()
        for column, data_type in df.dtypes
    ]
    static_records = {f"{name}.csv": [df.columns] for name, df in tables.items()}
    static_records[COLUMNS_FILENAME] = [
        ["table_name", "column_name", "data_type"],
        *map(list, column_metadata),
    ]
    members = map_from_arrays(
        lit(list(static_records)), lit(list(static_records.values()))
    )
    record_dfs = [
        units.rows.select(
            "id_cnes", explode(members).alias("member_name", "records")
        ).select(
            "id_cnes", "member_name", posexplode("records").alias("line_no", "cells")
        )
    ]
    for name, df in tables.items():
        string_df = cast_columns_to_string(
            df.join(units.join_side, "id_cnes", "left_semi")
        )
        cells = array(*map(quoted, df.columns))
        record_dfs.append(
            string_df.select("id_cnes", lit(f"{name}.csv"), lit(1), cells).toDF(
                *record_dfs[0].columns
            )
        )
    return (
        union_all(record_dfs).withColumn("line", COMMA.line(col("cells"))).drop("cells")
    )


def read_exported_rows(archives: DataFrame, root: str) -> DataFrame:
    """Read exported tables back from the given archives. An empty table yields one row with empty ``fields``."""
    listing = resolve_locations(
        archives.withColumn("file_path", url_decode("target_path")), root, "target_path"
    )
    members = extract_zip_members(listing, take=make_chunk_extractor(COMMA.pieces))
    member_name = when(col("error").isNull(), col("member_name")).otherwise(
        raise_error(col("error"))
    )
    chunks = members.select(
        "file_path", member_name.alias("member_name"), "rows_before", "payload"
    )
    parsed_df = read_csv_rows(
        chunks.where(col("member_name") != COLUMNS_FILENAME),
        COMMA,
        keep_empty_files=True,
    )
    fields = coalesce(map_from_arrays("header", "cells"), create_map())
    return parsed_df.select(
        col("file_path").alias("archive_name"), "member_name", fields.alias("fields")
    )


def database_csv_export(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    units: Sequence[str] = (),
    folder: str | None = None,
) -> DataFrame:
    """Export one ZIP of CSV files per selected unit (default: all), and return the rows read back from the archives.

    Archives are written to ``folder`` (default: ``exports/`` in the lake) and include a column listing. Nulls become
    empty strings; all other values are preserved exactly. Row counts per unit and table are delivered as a report.
    """
    run = run or Run.trial(spark)
    database = open_database(spark, data_dir)
    root = storage.qualify_path(spark, folder) if folder else run.path("exports")
    tables = {
        name: database.read(shared_table) for name, shared_table in TABLES.items()
    }
    selected_units = checkpoint_with_size(
        filter_by_values(tables["UNIDADE"], "id_cnes", units)
        .select("id_cnes")
        .dropna()
        .distinct()
    )
    archive_path = url_encode(concat("id_cnes", lit(".zip")))
    written_members = write_zipped_lines(
        build_csv_lines(selected_units, tables).withColumn("target_path", archive_path),
        root,
    )
    row_counts = written_members.select(
        "target_path", "member_name", (col("lines") - 1).alias("table_rows")
    )
    run.deliver(
        "database_exports", row_counts.where(col("member_name") != COLUMNS_FILENAME)
    )
    return read_exported_rows(written_members.select("target_path").distinct(), root)
