"""Load depot stock exports (positions, orders and receipts) from ``stock/DEPOT/PROFILE_DATE.csv``.

Each export is a full snapshot. A file is validated in full before any of it is loaded, and a depot whose latest file
is invalid keeps its last valid snapshot.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    lit,
    regexp_extract,
    replace,
    row_number,
    substring,
    transform,
    when,
)

from wardlake.functions.arrays import case_when, let
from wardlake.functions.dates import parse_day_first_date, parse_iso_date
from wardlake.functions.names import zip_to_map
from wardlake.functions.text import fill_null
from wardlake.operators.joins import checkpoint_with_size
from wardlake.operators.rows import union_all, with_columns_evaluated_once
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize
from wardlake.sinks.tables import (
    ROUTE,
    ROUTED_PARTITION_COLUMNS,
    WriteMode,
    Table,
    with_route_partition,
)
from wardlake.sources.delimited import Dialect, cell, read_csv_rows
from wardlake.sources.files import filter_by_paths, landed_files

DIALECT = Dialect(";", backslash_escapes=True)
FILE_NAME_PATTERN = r"([^/]+)/([^/]+)_(\d{4}-\d\d-\d\d)\.csv"
POSITION = "posicao"
MOVEMENTS = ("pedidos", "recebimento")

# Each profile's numeric columns, and the subset that may be empty.
MEASURES = {
    POSITION: ("volume", "peso_bruto", "qtd_dispo", "qtd_roma", "preco_unitario"),
    "pedidos": ("valor", "peso", "volume", "quantidade_peca", "valor_total"),
    "recebimento": ("qt", "qt_fis", "pr_unit", "vl_merc", "vl_total", "qt_rec"),
}
OPTIONAL_MEASURES = {
    POSITION: ("preco_unitario",),
    "pedidos": ("valor", "valor_total"),
    "recebimento": MEASURES["recebimento"],
}
DECIMAL_PATTERN = r"[+-]?(?:\d++(?:[.,]\d*+)?|[.,]\d++)"


def read_stock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed stock exports, with ``depot``, ``profile`` and ``snapshot_date`` parsed from each path."""
    depot, profile, day = (
        regexp_extract("file_path", rf"^stock/{FILE_NAME_PATTERN}\z", group)
        for group in (1, 2, 3)
    )
    files = landed_files(spark, data_dir, "stock/", FILE_NAME_PATTERN)
    return files.withColumns(
        {"depot": depot, "profile": profile, "snapshot_date": parse_iso_date(day)}
    )


def _is_data_row() -> Column:
    """Return a predicate that excludes position rows without a SKU, which are subtotals and padding."""
    return (col("profile") != POSITION) | (fill_null(cell("sku")) != "")


def _first_invalid_measure(profiles: Sequence[str]) -> Column:
    """Aggregate to the alphabetically first measure with an invalid number in any data row, or null if none."""

    def is_invalid(profile: str, name: str) -> Column:
        pattern = rf"^(?:{DECIMAL_PATTERN}){'?' if name in OPTIONAL_MEASURES[profile] else ''}\z"
        return (col("profile") == profile) & ~fill_null(cell(name)).rlike(pattern)

    # Take the min of integer indexes to get a hash aggregate; a min over strings would make Spark sort every row.
    measures = sorted(
        (name, profile) for profile in profiles for name in MEASURES[profile]
    )
    invalid_index = case_when(
        (is_invalid(profile, name), index)
        for index, (name, profile) in enumerate(measures)
    )
    return get(
        lit([name for name, _ in measures]), F.min(when(_is_data_row(), invalid_index))
    )


def summarize_files(files: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each file's row count, update date statistics, freshness ``verdict`` and any ``extra_aggs``."""
    rows = with_columns_evaluated_once(
        read_csv_rows(files, DIALECT, keep_empty_files=True),
        updated=parse_iso_date(substring(cell("data_atualizacao"), 1, 10)),
    )
    summaries = rows.groupBy("file_path", "depot", "profile", "snapshot_date").agg(
        count("row_no").alias("row_count"),
        F.max(when(col("row_no") == 1, col("updated"))).alias("first_date"),
        F.min("updated").alias("min_date"),
        F.max("updated").alias("max_date"),
        count_if(col("updated") == col("snapshot_date")).alias("current_rows"),
        *extra_aggs,
    )
    freshness = (
        when(col("row_count") == 0, "empty")
        .when(col("current_rows") == col("row_count"), "current")
        .when(col("first_date") == col("snapshot_date"), "mixed")
        .otherwise("stale")
    )
    return summaries.withColumn("verdict", freshness)


def validate_files(files: DataFrame, profiles: Sequence[str]) -> DataFrame:
    """Return each file of the given profiles with its ``rejection`` reason, which is null for valid files."""
    invalid_measure = _first_invalid_measure(profiles)
    summaries = summarize_files(
        files.where(col("profile").isin(*profiles)), invalid_measure.alias("invalid")
    )
    rejection_reason = (
        when(col("verdict") == "empty", "no rows")
        .when(col("verdict") == "stale", "not updated on the date in its name")
        .otherwise(concat(lit("invalid number in "), "invalid"))
    )
    return summaries.select(
        "file_path",
        "depot",
        "profile",
        "snapshot_date",
        rejection_reason.alias("rejection"),
    )


def _parse_amount(raw_value: Column) -> Column:
    return when(
        raw_value != "", replace(raw_value, lit(","), lit(".")).try_cast("double")
    )


def _conform_columns(profile: str) -> dict[str, Column]:
    columns = {name: col(name) for name in ("depot", "row_no", "snapshot_date")}
    columns |= {
        name: fill_null(cell(name)) for name in ("sku", "descricao", "data_atualizacao")
    }
    columns |= {name: _parse_amount(cell(name)) for name in MEASURES[profile]}
    if profile == POSITION:
        columns["validade"] = substring(fill_null(cell("validade")), 1, 10)
        columns["dt_situacao"] = parse_day_first_date(cell("dt_situacao"))
    extra_names = transform(
        "header",
        lambda name, index: when(
            ~name.isin(*columns) & (array_position("header", name) == index + 1), name
        ),
    )
    return columns | {
        "other_fields": let(extra_names, lambda names: zip_to_map(names, col("cells")))
    }


def conform_rows(files: DataFrame, profile: str) -> DataFrame:
    """Conform the data rows of a profile's accepted files to its schema. Extra columns are collected in a map."""
    rows = with_columns_evaluated_once(
        read_csv_rows(files.where(col("profile") == profile), DIALECT),
        kept=_is_data_row(),
    ).where("kept")
    return rows.select(
        *(value.alias(name) for name, value in _conform_columns(profile).items())
    )


def get_stock_table(run: Run, profile: str) -> Table:
    """Return a profile's snapshot table, partitioned by depot."""
    return run.table("stock", profile, ROUTED_PARTITION_COLUMNS, csv_separator=";")


def get_staged_columns(profile: str) -> list[str]:
    """Return the column names of a profile's staged files, in file order."""
    return [*_conform_columns(profile), "loaded_at", "load_id"]


def _overwrite_depot_partitions(
    run: Run, profile: str, depots: DataFrame, rows: DataFrame
) -> None:
    """Overwrite the staged partitions of ``depots`` with ``rows``, which may be empty. Other depots are unchanged."""
    table = get_stock_table(run, profile)
    draft = table.draft()
    draft.stage(
        with_route_partition(run.stamp(rows), "depot"),
        col("snapshot_date"),
        WriteMode.APPEND,
    )
    routes = with_route_partition(depots, "depot").select(ROUTE).toLocalIterator()
    table.publish(draft, (f"{ROUTE}={route}" for (route,) in routes))


def load_snapshots(
    run: Run, files: DataFrame, profiles: Sequence[str]
) -> list[DataFrame]:
    """Stage the latest valid export per depot and profile, log the rejected files, and return each profile's rows."""
    is_rejected = col("rejection").isNotNull()
    rank = row_number().over(
        Window.partitionBy("depot", "profile").orderBy(
            is_rejected, desc("snapshot_date")
        )
    )
    validated = checkpoint_with_size(
        validate_files(files, profiles).withColumn("newest", ~is_rejected & (rank == 1))
    )

    def load_profile(profile: str) -> DataFrame:
        latest_files = validated.where(col("newest") & (col("profile") == profile))
        rows = materialize(conform_rows(filter_by_paths(files, latest_files), profile))
        _overwrite_depot_partitions(run, profile, latest_files.rows, rows)
        return rows

    load_tasks = (functools.partial(load_profile, profile) for profile in profiles)
    rejected_files = validated.rows.where(is_rejected).drop("newest")
    *loaded, _ = run_concurrently(
        run.spark, *load_tasks, lambda: run.log("stock_rejected_files", rejected_files)
    )
    return loaded


def stock_position_load(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Overwrite each depot's staged stock position with its latest valid snapshot, and return the loaded rows.

    Values with decimal commas are parsed as numbers, and rows without a SKU are dropped. A file with no rows, a stale
    first row or an invalid number is rejected entirely, because a partial snapshot would look like depleted stock.
    """
    (rows,) = load_snapshots(
        run or Run.trial(spark), read_stock_files(spark, data_dir), [POSITION]
    )
    return rows.drop("data_atualizacao", "other_fields")


def stock_movements_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    profiles: Sequence[str] = MOVEMENTS,
) -> DataFrame:
    """Overwrite each depot's staged orders and receipts with its latest valid exports; return one row per measure.

    Files are validated as in ``stock_position_load``, but rows without a SKU are kept.
    """
    loaded = load_snapshots(
        run or Run.trial(spark), read_stock_files(spark, data_dir), profiles
    )
    return union_all(
        rows.unpivot(
            ["depot", "row_no", "snapshot_date", "sku"],
            MEASURES[profile],
            "measure",
            "amount",
        ).select(
            "depot",
            lit(profile).alias("profile"),
            "row_no",
            "measure",
            "snapshot_date",
            "sku",
            "amount",
        )
        for profile, rows in zip(profiles, loaded)
    )


def stock_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the freshness of every stock export as current, stale, empty or mixed.

    A depot's system may export yesterday's data under today's file name, so each row's update date is compared with
    the date in the file name.
    """
    summaries = summarize_files(read_stock_files(spark, data_dir))
    return summaries.select(
        "file_path", "row_count", "first_date", "min_date", "max_date", "verdict"
    )


def stock_file_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock exports that fail validation, with rejection reasons, so that their depots can be notified."""
    return validate_files(read_stock_files(spark, data_dir), list(MEASURES)).dropna(
        subset="rejection"
    )
