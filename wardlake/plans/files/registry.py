"""Monthly registry exports: ZIP files with one CSV per table, whose columns change between months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, lit, to_json

from wardlake.clock import parse_partial_date
from wardlake.functions import paths
from wardlake.functions.dates import parse_month_from_stem
from wardlake.functions.names import (
    Names,
    make_names_unique,
    zip_to_map,
    apply_naming_rule,
    safe_names,
)
from wardlake.run import Run
from wardlake.session import run_concurrently
from wardlake.sinks.tables import (
    DAY,
    ROUTE,
    ROUTED_PARTITION_COLUMNS,
    WriteMode,
    with_route_partition,
)
from wardlake.sources.csv_exports import read_archive_chunks
from wardlake.sources.delimited import COMMA, read_csv_rows, unnamed_cells
from wardlake.sources.files import filter_files, landed_files

# A larger member is inflated to scratch space, where many tasks can find its records.
INLINE_BYTES = 16 * 2**20


def _clean_envelope_names(raw: list[str]) -> Names:
    return make_names_unique(safe_names(raw))


def parse_export_month(path: Column | str, default: date) -> Column:
    """The month that an archive's name ends in, or the default's month."""
    return coalesce(
        parse_month_from_stem(paths.stem(path)), lit(default.replace(day=1))
    )


def extract_csv_members(archives: DataFrame) -> DataFrame:
    """The archives' CSV members as pieces, and a row with an ``error`` for each archive that cannot be read."""
    return read_archive_chunks(archives, COMMA, INLINE_BYTES)


def build_member_envelopes(members: DataFrame, month: Column) -> DataFrame:
    """One JSON text per row of the archives' CSV members, with the table that it belongs to and its month."""
    table = apply_naming_rule(array(paths.stem("member_name")), safe_names)[0]
    tables = members.select(
        "file_path",
        "member_name",
        table.alias("table_name"),
        month.alias(DAY),
        "rows_before",
        "payload",
    )
    rows = read_csv_rows(
        with_route_partition(tables, "table_name"),
        COMMA,
        rename=lambda header: apply_naming_rule(header, _clean_envelope_names),
    )
    return rows.select(
        "file_path",
        "member_name",
        "row_no",
        "table_name",
        ROUTE,
        DAY,
        to_json(zip_to_map(col("header"), col("cells"))).alias("json"),
        unnamed_cells().alias("unnamed_cells"),
    )


def registry_export_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    archives: str = "*",
    since: str | date | None = None,
    reference_date: str | None = None,
) -> DataFrame:
    """Append every CSV row of the registry's archives as a JSON envelope to its table, by reference month.

    ``archives`` is a pattern for their paths, and ``since`` leaves out those modified earlier. ``reference_date``
    (``yyyy[-MM[-dd]]``) overrides the month in their names. Unreadable archives are logged, and so are cells that have
    no column name. Return the stored envelopes, parsed.
    """
    run = run or Run.trial(spark)
    landed = landed_files(spark, data_dir, "registry/", r"(?i).*\.zip")
    chosen = filter_files(landed, archives, since, run.today)
    members = extract_csv_members(chosen)
    unreadable = col("error").isNotNull()
    month = (
        lit(parse_partial_date(reference_date))
        if reference_date
        else parse_export_month("file_path", run.today)
    )
    envelopes = run.stamp(build_member_envelopes(members.where(~unreadable), month))
    table = run.table("registry", "envelopes", ROUTED_PARTITION_COLUMNS)
    run_concurrently(
        spark,
        lambda: table.stage(envelopes, col(DAY), WriteMode.APPEND),
        lambda: run.log(
            "registry_unreadable_archives",
            members.where(unreadable).select("file_path", "error"),
        ),
    )
    origin = ["file_path", "member_name", "row_no"]
    stored = run.landed(
        table, [*origin, "table_name", DAY, "json", "unnamed_cells"], by_load_day=False
    )
    run.log(
        "registry_unnamed_cells",
        stored.where(col("unnamed_cells") != "").select(*origin, "unnamed_cells"),
    )
    return stored.select(
        "file_path",
        "member_name",
        col("row_no").cast("long"),
        col("table_name").alias("target_table"),
        col(DAY).cast("date"),
        from_json("json", "map<string,string>").alias("fields"),
    )
