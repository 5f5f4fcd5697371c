"""Jobs that apply each operator to a full corpus table, as functions of ``(spark, data_dir)``.

These jobs return compact, deterministic results, with digests in place of long outputs, so that two runs or two
versions of a corpus are cheap to compare. The operators themselves return the texts, spans and tokens.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
    when,
)

from wardlake.llm.alignment import TokenizerPair, align_tokens, count_links, score_links
from wardlake.llm.batches import (
    limit_arrow_batch_size,
    text_or_empty,
    with_computed_columns,
)
from wardlake.llm.bpe import ENCODE_BATCH_BYTES, Tokenizer, hash_decoded_texts
from wardlake.llm.extraction import (
    generate_synthetic_pages,
    extract_main_text,
    weakly_label_pages,
    train_extractor,
)
from wardlake.llm.jaccard import find_similar_groups
from wardlake.llm.learning import is_held_out
from wardlake.llm.minhash import find_minhash_groups
from wardlake.llm.mixing import plan_mix
from wardlake.llm.quality import score_quality, train_quality_model
from wardlake.llm.search import quantize, find_top_matches
from wardlake.llm.secret_scan import BASE_RULES, find_secrets
from wardlake.llm.substrings import remove_duplicate_spans
from wardlake.llm.tables import repartition_if_small, read_table
from wardlake.llm.toxicity import score_toxicity, train_toxicity_model
from wardlake.llm.trie import NODE_KEY, build_prefix_trie, with_ends_digest
from wardlake.session import materialize_parquet

# Dropping a good document costs more than keeping a borderline one, so the quality threshold is below 0.5.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUERY_SAMPLE_INTERVAL = 50


def _read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, table_name)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding held-out documents."""
    return _read_input(spark, data_dir, "labels").where(~is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, after integer quantization."""
    vectors = _read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return find_top_matches(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of the base-rule spans, and all matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        repartition_if_small(_read_input(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it was held out of training."""
    docs = repartition_if_small(_read_input(spark, data_dir, "documents"))
    model = train_quality_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic layouts and weakly labelled pages."""
    pages = repartition_if_small(_read_input(spark, data_dir, "pages"))
    model = train_extractor(
        generate_synthetic_pages(spark).unionByName(weakly_label_pages(pages))
    )
    n_chars = length("text").cast("bigint")
    return extract_main_text(pages, model).select(
        "page_id", "url", "text", n_chars.alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    mix_plan = plan_mix(_read_input(spark, data_dir, "documents"))
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text.

    Both steps run in the same task, so the tokens, which are larger than the text, are never sent back to the JVM.
    """
    tokenizer = Tokenizer.load(vocabulary)

    def compute_digests(texts: pa.Array) -> list:
        token_ids = tokenizer.encode(texts)
        flat_ids = token_ids.values.to_numpy().astype("<u4")
        return [
            token_ids.value_lengths().to_numpy(),
            [
                sha256(flat_ids[start:end]).hexdigest()
                for start, end in pairwise(token_ids.offsets.to_numpy())
            ],
            hash_decoded_texts(tokenizer, token_ids),
        ]

    docs = repartition_if_small(_read_input(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_computed_columns(
        docs, text_or_empty(), compute_digests, schema, ENCODE_BATCH_BYTES
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word spans duplicated from earlier documents, and hash the remaining text."""
    deduped = remove_duplicate_spans(_read_input(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similar_groups(
        _read_input(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether it was held out of training."""
    docs = repartition_if_small(_read_input(spark, data_dir, "documents"))
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash group and keep flag, using a similarity threshold of 0.8 on two-word shingles."""
    return find_minhash_groups(
        repartition_if_small(_read_input(spark, data_dir, "documents")),
        shingle_words=2,
        threshold=0.8,
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizers: TokenizerPair | None = None
) -> DataFrame:
    """Align each document's tokens between two tokenizers and score the alignment links by corpus frequency."""
    docs = repartition_if_small(_read_input(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    count_cols = ("n_a", "n_b", "n_groups")
    aligned = align_tokens(
        docs, tokenizers or TokenizerPair.load(), (*count_cols, "groups", "links")
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = materialize_parquet(
        aligned.select("doc_id", *count_cols, "links", digest.alias("groups_sha256"))
    )
    scored = score_links(aligned, count_links(aligned))
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with the savings from storing it only once."""
    return with_ends_digest(
        build_prefix_trie(_read_input(spark, data_dir, "conversations"))
    ).drop(*NODE_KEY)
