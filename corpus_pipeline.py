"""Convert raw documents to training tokens: filter, deduplicate, mask secrets, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. No stage truncates text, and each returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from wardlake.llm.batches import limit_arrow_batch_size
from wardlake.llm.bpe import Tokenizer, encode_texts
from wardlake.llm.jaccard import drop_near_duplicates
from wardlake.llm.jobs import QUALITY_THRESHOLD, read_training_labels
from wardlake.llm.mixing import plan_mix, replicate_rows
from wardlake.llm.quality import score_quality, train_quality_model
from wardlake.llm.secret_scan import mask_secrets
from wardlake.llm.tables import repartition_if_small, read_table
from wardlake.session import build_session, scratch_folder, scratch_path, scratch_scope


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs plus a ``row`` struct that protects the original columns from being overwritten."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(*input_cols, struct("*").alias("row"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels.

    Null text is scored as empty. Duplicate rows get the same score, so they are kept or dropped together.
    """
    corpus = repartition_if_small(read_table(spark, data_dir, "documents"))
    model = train_quality_model(corpus, read_training_labels(spark, data_dir))
    scored = score_quality(
        _select_inputs_with_row(repartition_if_small(docs), "text"), model
    )
    return scored.where(col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Unclustered rows, including those with no words or no id, are kept. Rows sharing an id and text are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in ``text`` and recompute ``n_chars`` if that column exists.

    All rows are kept, including duplicates. Rows with no secrets, including those with null text, are unchanged.
    """
    masked = mask_secrets(_select_inputs_with_row(docs, "text"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return masked.select(
        inline(array(when(size("secrets") > 0, updated_row).otherwise(col("row"))))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source, including null, has its target share of the word count.

    Duplicate rows are sampled individually. Null or blank texts get only the integer part of their source's rate.
    """
    return replicate_rows(
        plan_mix(_select_inputs_with_row(docs, "doc_id", "text", "source")).select(
            "row", "copies"
        )
    ).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a digest of the decoded text. Null text has none of these.

    All rows are kept, including duplicates. Existing ``token_ids``, ``n_tokens`` and ``decoded_sha256`` columns are
    overwritten.
    """
    limit_arrow_batch_size(spark)
    encoded = encode_texts(
        repartition_if_small(docs), Tokenizer.load(), with_digest=True
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_credentials),
    ("mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to a new directory (default: scratch space).

    Each stage's result is materialized as Parquet and read back. Its scratch data is released when the stage finishes,
    and its result is deleted when the next stage finishes, so only the final output remains.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = output_dir or scratch_path(spark, "tokens")
    with ExitStack() as pipeline_stack:
        previous_stack = ExitStack()
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            current_stack = pipeline_stack.enter_context(ExitStack())
            target_path = (
                output_dir
                if stage_number == len(STAGES)
                else f"{current_stack.enter_context(scratch_folder(spark, name))}/rows"
            )
            with scratch_scope(spark, name):
                result = stage(spark, docs, data_dir)
                result.write.parquet(target_path)
            previous_stack.close()
            docs, previous_stack = (
                spark.read.schema(result.schema).parquet(target_path),
                current_stack,
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into tokens for training."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
