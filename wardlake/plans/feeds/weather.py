"""Hourly temperature forecasts per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    least,
    lit,
    posexplode,
)

from wardlake.functions import json
from wardlake.functions.dates import parse_iso_timestamp_ntz
from wardlake.operators.rows import create_small_df, with_columns_evaluated_once
from wardlake.run import Run
from wardlake.sinks.files import write_lines
from wardlake.sources.delimited import COMMA
from wardlake.sources.responses import is_successful, read_feed, with_parsed_document


def explode_hourly_forecasts(responses: DataFrame, hours: int) -> DataFrame:
    """Zip each forecast's times and temperatures into at most ``hours`` rows, truncating to the shorter array."""
    forecasts = with_columns_evaluated_once(
        with_parsed_document(responses.where(is_successful())),
        times=json.elements("document", "$.hourly.time"),
        temperatures=json.elements("document", "$.hourly.temperature_2m"),
        unit=json.text("document", "$.hourly_units.temperature_2m"),
    )
    hour_count = least(array_size("times"), array_size("temperatures"), lit(hours))
    pairs = posexplode(F.slice(arrays_zip("times", "temperatures"), 1, hour_count))
    return forecasts.select("*", pairs.alias("position", "pair")).select(
        "response_id",
        "position",
        col("endpoint").alias("district"),
        parse_iso_timestamp_ntz(json.text("pair.times")).alias("hour_local"),
        json.text("pair.temperatures").try_cast("double").alias("temperature"),
        "unit",
    )


def weather_series_load(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, hours: int = 24
) -> DataFrame:
    """Return the first ``hours`` hourly rows of each forecast, and write the list of districts as CSV.

    Every fetch of a district is kept, so that forecasts for the same hour can be compared.
    """
    run = run or Run.trial(spark)
    responses = read_feed(spark, data_dir, "weather")
    districts = (
        responses.select("endpoint", COMMA.line(array("endpoint"))).dropna().distinct()
    )
    lines = create_small_df(
        spark, [(None, "district")], "line_no string, line string"
    ).union(districts)
    write_lines(
        lines.withColumn("target_path", lit("districts.csv")),
        run.path("weather", "districts"),
    )
    return explode_hourly_forecasts(responses, hours)
