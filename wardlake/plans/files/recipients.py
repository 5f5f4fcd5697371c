"""Resolve report recipients from each workbook's ``destinatarios`` sheet (``email``, ``tipo``, ``recebe_erro``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardlake.functions.text import trim
from wardlake.plans.files.sheets import read_sheet_files
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sources.delimited import COMMA, cell, read_csv_rows

SHEET = "destinatarios"
RECIPIENT_TYPES = ("to", "cc", "bcc")


def _parse_recipient(
    row_no: Column, email: Column, kind: Column, receives_errors: Column
) -> Column:
    """Build a recipient struct, or return null if the address has no ``@``."""
    recipient = struct(
        row_no.alias("row_no"),
        trim(email).alias("email"),
        kind.alias("kind"),
        receives_errors.alias("errors"),
    )
    return when(email.contains("@"), recipient)


def parse_recipients(files: DataFrame) -> DataFrame:
    """Collect the ``recipients`` of each ``book`` in sheet order. Each array is bounded by the size of its sheet."""
    kind = lower(trim(cell("tipo")))
    receives_errors = lower(trim(cell("recebe_erro"))) == "true"
    recipients = collect_list(
        _parse_recipient(col("row_no"), cell("email"), kind, receives_errors)
    )
    return (
        read_csv_rows(files, COMMA, keep_empty_files=True)
        .groupBy("book")
        .agg(sort_array(recipients).alias("recipients"))
    )


def build_address_lists(workbooks: DataFrame) -> DataFrame:
    """Build each workbook's to, cc and bcc lists, with one row for normal messages and one for error messages."""

    def select_addresses(kind: str) -> Column:
        recipients = F.filter(
            "recipients",
            lambda x: (x["kind"] == kind) & (x["errors"] | ~col("error_mode")),
        )
        return recipients["email"].alias(f"{kind}_addresses")

    address_lists = workbooks.withColumn(
        "error_mode", explode(lit([False, True]))
    ).select("book", "error_mode", *map(select_addresses, RECIPIENT_TYPES))
    return address_lists.withColumn(
        "usable", size(concat(*(f"{kind}_addresses" for kind in RECIPIENT_TYPES))) > 0
    )


def recipients_routing(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    override: Sequence[str] = (),
) -> DataFrame:
    """Build address lists from each report's recipient sheet, and log an error for every list with no recipients.

    Addresses in ``override`` replace those in the sheets and are all treated as ``to`` recipients.
    """
    run = run or Run.trial(spark)
    files = read_sheet_files(spark, data_dir).where(col("sheet") == SHEET)
    if override:
        override_recipients = transform(
            lit(list(override)),
            lambda email, index: _parse_recipient(index, email, lit("to"), lit(True)),
        )
        workbooks = files.select(
            "book", array_compact(override_recipients).alias("recipients")
        )
    else:
        workbooks = parse_recipients(files)
    address_lists = materialize(build_address_lists(workbooks))
    errors = address_lists.where(~col("usable")).select(
        "book", "error_mode", lit("no recipients").alias("error")
    )
    run.log("recipient_errors", errors)
    return address_lists
