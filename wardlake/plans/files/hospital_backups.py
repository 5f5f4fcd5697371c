"""Load hospital backups: tar.gz archives of fixed-width tables (``openbase``) or of a single SQL dump (``sql``).

Schemas differ between hospitals, so rows are stored as JSON envelopes. Because gzip is not splittable, large members
are first extracted to shared scratch storage and then read by byte range across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wardlake.clock import reporting_month
from wardlake.functions import paths
from wardlake.functions.dates import parse_iso_timestamp_ntz
from wardlake.functions.text import extract
from wardlake.operators.joins import checkpoint_with_size
from wardlake.operators.rows import filter_by_values, with_columns_evaluated_once
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize, scratch_folder
from wardlake.sinks.tables import ROUTED_PARTITION_COLUMNS
from wardlake.sources.archives import make_spill_extractor, extract_tar_members, whole
from wardlake.sources.files import (
    CONTENT_COLUMNS,
    filter_files,
    filter_by_paths,
    landed_files,
    spill_to_storage,
    with_payload,
)
from wardlake.sources.fixed_width import (
    DATA_SUFFIX,
    LAYOUT_SUFFIX,
    decode_records,
    read_fixed_width,
    read_record_blocks,
)
from wardlake.sources.sql_dump import read_sql_dumps

RECORD_TABLES = ("triagem", "alta", "censo")
DUMP_TABLES = ("evolucao", "receita", "cirurgia")
DUMP_MEMBER = "hospital.sql"
# Hospitals populate each monthly folder during the first days of the month.
GRACE_DAYS = 6
# Members up to this size are stored inline in the row, which is cheaper than one file each on shared storage.
INLINE_BYTES = 2**17


def _unit(kind: str) -> Column:
    return extract(paths.file_name("file_path"), rf"-(\d++)-{kind}-")


def _filter_archives(files: DataFrame, kind: str) -> DataFrame:
    return files.where(col("file_path").endswith(".tar.gz") & _unit(kind).isNotNull())


def _append_envelopes(
    run: Run, rows: DataFrame, base_type: str, problems: DataFrame
) -> DataFrame:
    envelopes = rows.withColumns(
        {"base_type": lit(base_type), "data": to_json("fields")}
    ).drop("fields")
    stored, _ = run_concurrently(
        run.spark,
        lambda: run.append(
            run.table("hospitals", base_type, ROUTED_PARTITION_COLUMNS), envelopes
        ),
        lambda: run.log(f"{base_type}_backup_problems", problems),
    )
    return stored.withColumn("fields", from_json("data", "map<string,string>")).drop(
        "data"
    )


def pair_data_and_layout_files(members: DataFrame) -> DataFrame:
    """Return one row per archive and table, with its data file, its ``layout_file`` and any ``problem``."""
    is_layout = col("member_name").endswith(LAYOUT_SUFFIX)
    pairs = members.groupBy(
        "file_path", paths.strip_extension("member_name").alias("target_table")
    ).agg(
        F.max(when(~is_layout, struct(*CONTENT_COLUMNS))).alias("data"),
        F.max(when(is_layout, col("payload"))).alias("layout_file"),
        F.max("error").alias("error"),
    )
    problem = coalesce("error", when(col("layout_file").isNull(), "no layout"))
    return pairs.select(
        "file_path", "target_table", "data.*", "layout_file", problem.alias("problem")
    )


def load_record_backups(
    run: Run, files: DataFrame, tables: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """Append and return the rows of ``tables`` from fixed-width backups. Log unreadable archives and missing layouts."""
    with scratch_folder(run.spark, "unpacked") as scratch_dir:
        extractors_by_suffix = {
            DATA_SUFFIX: make_spill_extractor(scratch_dir, INLINE_BYTES),
            LAYOUT_SUFFIX: whole,
        }
        extractors = {
            table + suffix: extractor
            for table in tables
            for suffix, extractor in extractors_by_suffix.items()
        }
        pairs = materialize(
            pair_data_and_layout_files(
                extract_tar_members(_filter_archives(files, "openbase"), extractors)
            )
        )
        valid_pairs = (
            pairs.where(col("problem").isNull())
            .drop("problem")
            .withColumn("cnes", _unit("openbase"))
        )
        records = read_fixed_width(valid_pairs).select(
            "file_path", "target_table", "record_no", "cnes", "fields"
        )
        problems = pairs.select("file_path", "target_table", "problem").dropna(
            subset="problem"
        )
        return _append_envelopes(run, records, "openbase", problems)


def load_dump_backups(
    run: Run, files: DataFrame, tables: Sequence[str] = DUMP_TABLES
) -> DataFrame:
    """Append and return the rows of ``tables`` from SQL dump backups. Log unreadable archives and rejected statements."""
    with scratch_folder(run.spark, "unpacked") as scratch_dir:
        members = materialize(
            extract_tar_members(
                _filter_archives(files, "sql"),
                {DUMP_MEMBER: make_spill_extractor(scratch_dir, INLINE_BYTES)},
            )
        )
        dumps = members.where(col("error").isNull()).select(
            "file_path", *CONTENT_COLUMNS, _unit("sql").alias("cnes")
        )
        statements = materialize(read_sql_dumps(dumps, tables))
    problems = members.select("file_path", col("error").alias("problem")).unionByName(
        statements.select("file_path", "problem", "statement"), allowMissingColumns=True
    )
    rows = statements.where(col("problem").isNull()).select(
        "file_path", col("source_table").alias("target_table"), "cnes", "fields"
    )
    return _append_envelopes(run, rows, "postgres", problems.dropna(subset="problem"))


def legacy_records_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    archives: str = "*",
    since: str | date | None = None,
    tables: Sequence[str] = RECORD_TABLES,
) -> DataFrame:
    """Load the selected tables from fixed-width backups as JSON envelopes.

    ``archives`` is a path glob. Archives modified before ``since`` are skipped.
    """
    run = run or Run.trial(spark)
    files = filter_files(
        landed_files(spark, data_dir, "backups/"), archives, since, run.today
    )
    return load_record_backups(run, files, tables)


def legacy_dump_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    archives: str = "*",
    since: str | date | None = None,
    tables: Sequence[str] = DUMP_TABLES,
) -> DataFrame:
    """Load the selected tables from SQL dump backups as JSON envelopes.

    ``archives`` is a path glob. Archives modified before ``since`` are skipped.
    """
    run = run or Run.trial(spark)
    files = filter_files(
        landed_files(spark, data_dir, "backups/"), archives, since, run.today
    )
    return load_dump_backups(run, files, tables)


def get_latest_backups(listing: DataFrame) -> DataFrame:
    """Return the latest backup per ``folder``, ``cnes`` and ``kind`` by file name timestamp, then smallest path."""
    pattern = r"^backups/([^/]+)/hosp[^/]*?-(\d++)-(sql|openbase)-(\d\d)-(\d\d)-(\d{4})-(\d\d)h(\d\d)m[^/]*\z"
    folder, unit, kind = (
        regexp_extract("file_path", pattern, group) for group in (1, 2, 3)
    )
    backups = listing.select("file_path").where(col("file_path").rlike(pattern))
    timestamped = with_columns_evaluated_once(
        backups,
        taken=parse_iso_timestamp_ntz(
            regexp_replace("file_path", pattern, "$6-$5-$4 $7:$8")
        ),
    ).dropna()
    age = lit("9999-12-31").cast("timestamp_ntz") - col("taken")
    return timestamped.groupBy(
        folder.alias("folder"), unit.alias("cnes"), kind.alias("kind")
    ).agg(min_by("file_path", struct(age, "file_path")).alias("file_path"))


def latest_backups_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    folders: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Load each hospital's latest backup of each kind in the monthly ``folders`` (default: all) and return row counts.

    Backups are selected by name, so the others are never opened. ``skip`` lists backups to exclude, as ``UNIT-KIND``.
    """
    run = run or Run.trial(spark)
    files = landed_files(spark, data_dir, "backups/")
    is_skipped = concat_ws("-", "cnes", "kind").isin(list(skip))
    latest_backups = checkpoint_with_size(
        filter_by_values(get_latest_backups(files), "folder", folders).where(
            ~is_skipped
        )
    )

    def select_backups(kind: str) -> DataFrame:
        return filter_by_paths(files, latest_backups.where(col("kind") == kind))

    records, statements = run_concurrently(
        spark,
        lambda: load_record_backups(run, select_backups("openbase")),
        lambda: load_dump_backups(run, select_backups("sql")),
    )
    row_counts = (
        records.select("file_path")
        .union(statements.select("file_path"))
        .groupBy("file_path")
        .count()
    )
    pivot_values = {"path": col("file_path"), "rows": zeroifnull("count")}
    pivot_columns = (
        F.max(when(col("kind") == kind, value)).alias(f"{kind}_{name}")
        for name, value in pivot_values.items()
        for kind in ("openbase", "sql")
    )
    return (
        latest_backups.rows.join(row_counts, "file_path", "left")
        .groupBy("folder", "cnes")
        .agg(*pivot_columns)
    )


def monthly_backups_load(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    folders: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Run the scheduled ``latest_backups_load``, defaulting to this month's folder (last month's through day 6)."""
    run = run or Run.trial(spark)
    month = reporting_month(run.today, GRACE_DAYS)
    return latest_backups_load(
        spark, data_dir, run, folders=folders or [f"{month:%Y-%m}"], skip=skip
    )


def fixed_width_scan(
    spark: SparkSession, data_dir: str, *, folder: str = "unpacked/"
) -> DataFrame:
    """Read standalone fixed-width files using their layouts. Byte-range reads support files of any size.

    Each record becomes a map of field names to string values. Files without a layout produce no rows.
    """
    files = landed_files(spark, data_dir, folder, r"[^/]+/[^/]+\._Sd?")
    is_layout = col("file_path").endswith(LAYOUT_SUFFIX)
    layouts = with_payload(files.where(is_layout)).select(
        rtrim("file_path", lit("d")).alias("file_path"),
        col("payload").alias("layout_file"),
    )
    with scratch_folder(spark, "records") as scratch_dir:
        blocks = read_record_blocks(
            spill_to_storage(files.where(~is_layout), scratch_dir).join(
                layouts.dropna(), "file_path"
            )
        )
        # Spilled copies of inline files are deleted with the scratch folder, so materialize their blocks first.
        return decode_records(
            blocks if "location" in files.columns else materialize(blocks)
        )


def read_standalone_dumps(
    spark: SparkSession, data_dir: str, folder: str, tables: Sequence[str]
) -> DataFrame:
    """Return the accepted and rejected statements for ``tables`` from a folder's standalone SQL dumps."""
    dumps = landed_files(spark, data_dir, folder, rf"[^/]+/\Q{DUMP_MEMBER}\E")
    with scratch_folder(spark, "dumps") as scratch_dir:
        return materialize(read_sql_dumps(spill_to_storage(dumps, scratch_dir), tables))


def _filter_rejected(statements: DataFrame) -> DataFrame:
    return statements.dropna(subset="problem").drop("fields")


def sql_dump_scan(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    folder: str = "unpacked/",
    tables: Sequence[str] = DUMP_TABLES,
) -> DataFrame:
    """Read the selected tables from standalone SQL dumps by byte range, and log rejected statements.

    Each single-row ``INSERT`` becomes a map of column names to strings. No database is needed and no SQL is executed.
    """
    run = run or Run.trial(spark)
    statements = read_standalone_dumps(spark, data_dir, folder, tables)
    run.log("dump_rejected_statements", _filter_rejected(statements))
    return statements.where(col("problem").isNull()).select(
        "file_path", "source_table", "fields"
    )


def dump_rejected_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "unpacked/",
    tables: Sequence[str] = DUMP_TABLES,
) -> DataFrame:
    """List the statements for the selected tables that ``sql_dump_scan`` would reject, with the reason for each."""
    return _filter_rejected(read_standalone_dumps(spark, data_dir, folder, tables))
