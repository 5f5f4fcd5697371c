"""Predict an entry's gazette folder from its text.

The model is multinomial naive Bayes with Jelinek-Mercer smoothing (Zhai and Lafferty, 2001): a folder's token
frequencies are interpolated with those of the corpus. With this smoothing a token adds to a folder's score only if it
occurs in that folder, so the model is a sparse table of ``token``, ``label`` and ``weight`` and scoring is one join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from wardlake.clock import resolve_date
from wardlake.functions.text import blank_to_null, has_text
from wardlake.operators.joins import join_lookup
from wardlake.operators.rows import spread, repartition_if_few_files
from wardlake.run import Run
from wardlake.session import materialize
from wardlake.sinks.tables import WriteMode
from wardlake.sources.raw import read_raw

# Interpolation weight of a folder's own token frequencies.
OWN_SHARE = 0.3
# Sentinel token added once to every training entry. Its weight is the folder's prior.
PRIOR_TOKEN = ""
# Weights are stored as scaled integers so that scores do not depend on summation order.
WEIGHT_SCALE = 10**6


def tokens(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0))


def train(entries: DataFrame, evidence_share: float = 0.0) -> DataFrame:
    """Fit weights on entries with ``content_email`` and ``label``. ``label_id`` is the label's minimum ``entry_id``."""
    token = explode(array_append(tokens("content_email"), PRIOR_TOKEN))
    counts = materialize(
        repartition_if_few_files(entries, "entry_id")
        .withColumn("token", token)
        .groupBy("label", "token")
        .agg(count("*").alias("uses"), F.min("entry_id").alias("entry_id"))
    )
    label_totals = counts.groupBy("label").agg(
        F.sum("uses").alias("in_label"), F.min("entry_id").alias("label_id")
    )
    token_totals = counts.groupBy("token").agg(F.sum("uses").alias("of_token"))

    is_prior = col("token") == PRIOR_TOKEN
    token_share = col("uses") / col("of_token")
    lift = token_share * counts.agg(F.sum("uses")).scalar() / col("in_label")
    weight = when(is_prior, log("uses")).otherwise(
        log1p(lift * OWN_SHARE / (1 - OWN_SHARE))
    )
    return (
        join_lookup(join_lookup(counts, label_totals, "label"), token_totals, "token")
        .where(is_prior | (token_share >= evidence_share))
        .select(
            "token",
            "label",
            "label_id",
            (weight * WEIGHT_SCALE).cast("long").alias("weight"),
        )
    )


def _get_priors(model: DataFrame) -> DataFrame:
    return model.where(col("token") == PRIOR_TOKEN)


def _get_majority_label(model: DataFrame) -> Column:
    return (
        _get_priors(model)
        .agg(min_by("label", struct(-col("weight"), "label")))
        .scalar()
    )


def predict_labels(entries: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``label`` and ``suggested``: the top-scoring label with a token match, else the majority label."""
    # As long as the model is small enough for Spark to broadcast, later steps reuse this partitioning without a shuffle.
    entries = spread(entries, "entry_id")
    top_labels = (
        entries.select("entry_id", explode(tokens("content_email")).alias("token"))
        .join(model, "token")
        .groupBy("entry_id", "label_id")
        .agg(F.sum("weight").alias("evidence"))
        .join(_get_priors(model), "label_id")
        .groupBy("entry_id")
        .agg(
            min_by("label", struct(-col("evidence") - col("weight"), "label")).alias(
                "likeliest"
            )
        )
    )
    predicted_label = coalesce("likeliest", _get_majority_label(model))
    return entries.join(top_labels, "entry_id", "left").select(
        "entry_id", "label", predicted_label.alias("suggested")
    )


def compute_accuracy(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled entries and the majority-class baseline."""
    labelled = predictions.dropna(subset="label").withColumn(
        "commonest", _get_majority_label(model)
    )
    return labelled.agg(
        count("*").alias("entries"),
        avg((col("label") == col("suggested")).cast("int")).alias("accuracy"),
        avg((col("label") == col("commonest")).cast("int")).alias("baseline"),
    )


def digest_folder_suggest(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    held_out_from: str | date = "M-0",
    evidence_share: float = 0.0,
) -> DataFrame:
    """Train on labelled entries published before ``held_out_from``, and predict a folder for all remaining entries.

    The model is saved as ``models/digest_folders``, and its holdout accuracy is delivered. All weights are kept unless
    ``evidence_share`` is set: a token's weight is then kept only for folders with at least that share of its
    occurrences. This pruning makes scoring cheaper when there are thousands of folders.
    """
    run = run or Run.trial(spark)
    entries = read_raw(spark, data_dir, "digest_entries").where(
        has_text("content_email")
    )
    entries = entries.withColumn("label", blank_to_null("pasta"))
    is_training_row = col("label").isNotNull() & (
        col("data_publicacao") < resolve_date(held_out_from, run.today)
    )

    weights = train(entries.where(is_training_row), evidence_share)
    model_table = run.table("models", "digest_folders", folders=())
    model_table.write(weights, WriteMode.REPLACE)
    model = model_table.read(weights.schema)
    predictions = materialize(predict_labels(entries.where(~is_training_row), model))
    run.deliver("digest_folder_accuracy", compute_accuracy(predictions, model))
    return predictions
