"""Care episode feed: freshness checks per source system, and a JSON envelope that tolerates schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    json_object_keys,
    lit,
    when,
)

from wardlake.clock import TRIAL_RUN_TIME
from wardlake.functions.dates import seconds_between, timestamp_ntz_lit
from wardlake.functions.text import fill_null
from wardlake.operators.rows import pack_json_envelope, with_columns_evaluated_once
from wardlake.sinks.tables import cast_columns_to_string
from wardlake.sources.raw import read_raw

# Staleness thresholds for daily and weekly feeds, in whole days without new data.
DAILY_ALLOWANCE, WEEKLY_ALLOWANCE = 1, 8


def provider_freshness_report(
    spark: SparkSession,
    data_dir: str,
    *,
    weekly_providers: Sequence[str] = ("cedro",),
    now: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Report each provider's latest episode timestamp, its age in whole days, and whether the feed is stale.

    A stalled feed raises no error, so it has to be detected from the data's age. Weekly feeds get a higher threshold.
    """
    latest_df = (
        read_raw(spark, data_dir, "episodes")
        .groupBy(fill_null("prontuario.fornecedor", "?").alias("provider"))
        .agg(F.max("entrada_datahora").alias("last_episode"))
        .withColumn(
            "days_old",
            floor(
                seconds_between(col("last_episode"), timestamp_ntz_lit(now)) / 86_400
            ),
        )
    )
    max_age_days = when(
        col("provider").isin(list(weekly_providers)), WEEKLY_ALLOWANCE
    ).otherwise(DAILY_ALLOWANCE)
    return latest_df.withColumn(
        "stale", coalesce(col("days_old") > max_age_days, lit(True))
    )


def episodes_json_envelope(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Sequence[str] = ("episode_id", "data_particao"),
) -> DataFrame:
    """Serialize all episode columns except ``keep`` to a JSON string, and add the main fields parsed back from it.

    The envelope schema stays stable when the source adds or drops columns. Null fields are included in the JSON.
    """
    json_schema = (
        "paciente struct<cpf: string>, cid struct<id: string>, entrada_datahora string"
    )
    envelope_df = cast_columns_to_string(
        pack_json_envelope(read_raw(spark, data_dir, "episodes"), keep)
    )
    return with_columns_evaluated_once(
        envelope_df, parsed=from_json("json", json_schema)
    ).select(
        *envelope_df.columns,
        json_object_keys("json").alias("member_names"),
        "parsed.paciente.cpf",
        col("parsed.cid.id").alias("code"),
        col("parsed.entrada_datahora").cast("timestamp_ntz").alias("entrada_datahora"),
    )
