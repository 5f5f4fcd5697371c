"""Convert plain (DBF) and compressed (DBC) dBASE files to UTF-8 CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, map_values, when

from wardlake.functions import paths
from wardlake.run import Run
from wardlake.session import run_concurrently, materialize, scratch_folder
from wardlake.sinks.files import write_lines
from wardlake.sources.dbase import read_dbase_records, with_dbase_header
from wardlake.sources.dbc import decompress_dbc
from wardlake.sources.delimited import COMMA
from wardlake.sources.files import landed_files


def assign_csv_paths(files: DataFrame) -> DataFrame:
    """Build each file's ``target_path`` from its folder and stem, keeping the source extension on a collision."""
    stems = files.select("file_path", paths.strip_extension("file_path").alias("stem"))
    first_path_per_stem = stems.groupBy("stem").agg(F.min("file_path").alias("owner"))
    base_path = when(col("file_path") == col("owner"), col("stem")).otherwise(
        col("file_path")
    )
    return stems.join(first_path_per_stem, "stem").select(
        "file_path", concat(base_path, lit(".csv")).alias("target_path")
    )


def convert_to_csv(run: Run, files: DataFrame) -> DataFrame:
    """Write one CSV per dBASE file under ``files/``, log truncated or unreadable files, and return the records."""
    files_with_headers = with_dbase_header(files)
    headers = files_with_headers.select(
        "file_path", col("layout.name").alias("names"), "problem"
    )
    records, headers = run_concurrently(
        run.spark,
        lambda: materialize(read_dbase_records(files_with_headers)),
        lambda: materialize(headers.join(assign_csv_paths(files), "file_path")),
    )
    lines = records.select(
        "file_path",
        col("record_no").alias("line_no"),
        COMMA.line(map_values("fields")).alias("line"),
    )
    lines = lines.join(headers.select("file_path", "target_path"), "file_path").select(
        "target_path", "line_no", "line"
    )
    lines = lines.union(
        headers.dropna(subset="names").select(
            "target_path", lit(0), COMMA.line(col("names"))
        )
    )
    run_concurrently(
        run.spark,
        lambda: write_lines(lines, run.path("files")),
        lambda: run.log(
            "dbase_problems", headers.select("file_path", "problem").dropna()
        ),
    )
    return records


def convert_packed_to_csv(run: Run, files: DataFrame) -> DataFrame:
    """Decompress DBC files and convert them to CSV. Files that fail to decompress are treated as unreadable."""
    with scratch_folder(run.spark, "unpacked") as scratch_dir:
        return convert_to_csv(run, materialize(decompress_dbc(files, scratch_dir)))


def dbf_to_csv(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, folder: str = "dbf/"
) -> DataFrame:
    """Convert a folder's dBASE files to CSV, preserving folder structure and file stems, and return their records.

    Output goes to ``files/`` in the lake. Deleted records are skipped, and truncated files yield their readable records.
    """
    return convert_to_csv(
        run or Run.trial(spark), landed_files(spark, data_dir, folder, r"(?i).*\.dbf")
    )


def dbc_to_csv(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, folder: str = ""
) -> DataFrame:
    """Convert a folder's DBC files to CSV, preserving folder structure and file stems, and return their records."""
    return convert_packed_to_csv(
        run or Run.trial(spark), landed_files(spark, data_dir, folder, r"(?i).*\.dbc")
    )
