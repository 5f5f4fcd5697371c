"""Parse comma- and pipe-delimited patient card extracts containing NUL bytes, leading spaces and ragged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from wardlake.operators.rows import union_all
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sources.delimited import Dialect, cell, read_csv_rows
from wardlake.sources.files import landed_files

SEPARATORS = {".csv": ",", ".psv": "|"}
COLUMNS = ("codigo", "nome", "nota")


def parse_rows_permissive(files: DataFrame) -> DataFrame:
    """Parse all data rows. A row with too many fields is malformed: it gets nulls, with raw values in ``bad_cells``."""
    rows = union_all(
        read_csv_rows(
            files.where(col("file_path").endswith(suffix)),
            Dialect(separator, skip_leading_spaces=True, drop_nul=True),
        )
        for suffix, separator in SEPARATORS.items()
    )
    is_malformed = size("cells") > size("header")
    return rows.select(
        "file_path",
        "row_no",
        *(when(~is_malformed, cell(name)).alias(name) for name in COLUMNS),
        is_malformed.alias("bad_line"),
        when(is_malformed, col("cells")).alias("bad_cells"),
    )


def lenient_csv_scan(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read the extracts, flagging and logging malformed rows without rejecting the file.

    A row with more fields than the header is malformed, since its values may have shifted. Short rows are null-padded.
    """
    run = run or Run.trial(spark)
    rows = materialize(
        parse_rows_permissive(landed_files(spark, data_dir, "extracts/"))
    )
    run.log(
        "extract_bad_lines",
        rows.where("bad_line").select("file_path", "row_no", "bad_cells"),
    )
    return rows.drop("bad_cells")
