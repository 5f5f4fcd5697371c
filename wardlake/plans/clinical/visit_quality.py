"""Clean and parse manually entered visit fields. Rows that share a ``row_id`` are duplicates and are counted once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from wardlake.clock import TRIAL_RUN_TIME
from wardlake.functions.dates import age_years, parse_multi_format_date
from wardlake.functions.text import blank_to_null, clean_text, has_text, strip_accents
from wardlake.operators.rows import with_columns_evaluated_once
from wardlake.sources.raw import read_raw


def text_cleanup(
    spark: SparkSession, data_dir: str, *, keep_punctuation: bool = False
) -> DataFrame:
    """Return the trimmed, cleaned and unaccented complaint text for each visit version.

    Cleaning removes invisible and control characters, which come from pasted text and break searching and matching.
    Typographic dashes and quotes are also removed unless ``keep_punctuation`` is set.
    """
    complaints = (
        read_raw(spark, data_dir, "visit_records").select("row_id", "queixa").distinct()
    )
    cleaned_df = with_columns_evaluated_once(
        complaints,
        trimmed=blank_to_null("queixa"),
        cleaned=clean_text(col("queixa"), keep_punctuation),
    )
    return cleaned_df.select(
        "row_id", "trimmed", "cleaned", strip_accents("cleaned").alias("unaccented")
    )


def birth_dates_parse(
    spark: SparkSession, data_dir: str, *, now: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the parsed birth date, parse status and patient's age at check-in for each visit version.

    Dates are entered manually in ISO or day-first format. Other formats are marked ``invalid`` rather than inferred.
    """
    birth_date = col("birth_date")
    check_in_date = coalesce(col("data_entrada").cast("date"), lit(now.date()))
    parse_status = (
        when(birth_date.isNotNull(), "ok")
        .when(has_text("data_nascimento"), "invalid")
        .otherwise("blank")
    )
    visits = with_columns_evaluated_once(
        read_raw(spark, data_dir, "visit_records"),
        birth_date=parse_multi_format_date("data_nascimento"),
    )
    return visits.select(
        "row_id",
        parse_status.alias("verdict"),
        birth_date,
        age_years(birth_date, check_in_date).alias("age"),
    ).distinct()
