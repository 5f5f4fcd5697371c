"""Extract the main text of web pages using a conditional random field over their leaf blocks."""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from wardlake.llm.arrays import lengths_to_offsets
from wardlake.llm.batches import text_or_empty, to_utf8_bytes, with_computed_columns
from wardlake.llm.block_features import (
    NUM_EDGE_TYPES,
    FEATURE_BYTES,
    PageStructure,
    build_feature_matrix,
)
from wardlake.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from wardlake.llm.dom import Page
from wardlake.llm.layouts import composed_page
from wardlake.llm.marks import BOILERPLATE_MASK, FLAGS
from wardlake.operators.rows import create_small_df
from wardlake.session import materialize

BOILERPLATE, MAIN = 0, 1


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    return (Page(page.decode("utf-8-sig", "replace")) for page in to_utf8_bytes(html))


def _build_sequence_batch(
    features: Sequence[bytes], edges: Sequence[int]
) -> SequenceBatch:
    lengths = np.array([len(page) // FEATURE_BYTES for page in features], np.int64)
    return SequenceBatch(
        build_feature_matrix(b"".join(features)), np.array(edges, np.int64), lengths
    )


def label_blocks(blocks: Sequence[str], lines: Sequence[str]) -> list[int]:
    """Label blocks as main text by matching them to ``lines`` in order, skipping lines with no later exact match.

    Each line greedily matches the earliest available block. A match that does not directly follow the previous one is
    then moved to the last identical block before the next match.
    """
    positions_by_text, matched = defaultdict(list), []
    for position, text in enumerate(blocks):
        positions_by_text[text].append(position)
    for candidates in (positions_by_text[line] for line in lines):
        if (i := bisect(candidates, matched[-1] if matched else -1)) < len(candidates):
            matched.append(candidates[i])
    for i in reversed(range(len(matched) - 1)):
        if i == 0 or matched[i - 1] < matched[i] - 1:
            candidates = positions_by_text[blocks[matched[i]]]
            matched[i] = candidates[bisect(candidates, matched[i + 1] - 1) - 1]
    main_positions = set(matched)
    return [
        MAIN if position in main_positions else BOILERPLATE
        for position in range(len(blocks))
    ]


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 1000) -> DataFrame:
    """Generate ``html`` and ``main_text`` for synthetic pages in many common layouts (see ``layouts``)."""
    return create_small_df(
        spark, map(composed_page, range(num_pages)), "html string, main_text string"
    )


def weakly_label_pages(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages by hash and label those whose markup identifies the article.

    A page needs exactly one ``article`` element, whose content minus flagged boilerplate becomes ``main_text``. Pages
    with a potentially misleading article name or a comments heading are ambiguous and are dropped.
    """

    def extract_article_text(page: Page) -> str | None:
        if sum(element.tag == "article" for element in page.elements) != 1:
            return None
        structure = PageStructure(page)
        article_blocks = [
            block
            for block in page.blocks
            if structure.marks[block.element.number] & FLAGS["article"]
        ]
        content = [
            block
            for block in article_blocks
            if not structure.marks[block.element.number] & BOILERPLATE_MASK
        ]
        if structure.comments or any(
            structure.doubted[block.element.number] for block in content
        ):
            return None
        return "\n".join(block.text for block in content) or None

    hashed_pages = pages.select("html", xxhash64("html").alias("lot"))
    sample_hashes = materialize(
        hashed_pages.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    sample = (
        hashed_pages.join(broadcast(sample_hashes), "lot").select("html").distinct()
    )
    labelled = with_computed_columns(
        sample,
        text_or_empty("html"),
        lambda html: [map(extract_article_text, _parse_pages(html))],
        "main_text string",
    )
    return labelled.where(col("main_text").isNotNull())


def train_extractor(
    labelled: DataFrame, max_pages: int = 2000, max_blocks: int = 200
) -> LinearChainCRF:
    """Train a CRF on up to ``max_pages`` hash-sampled rows of ``html`` and ``main_text`` (one block per line).

    Executors compute each page's block features and labels, and the CRF is fitted on the driver. Long pages are
    truncated to ``max_blocks`` blocks taken from their start and end, so that they do not outweigh the others.
    """

    def truncate(values: Sequence, width: int = 1) -> Sequence:
        half = max_blocks // 2 * width
        return (
            values
            if len(values) <= max_blocks * width
            else values[:half] + values[len(values) - half :]
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for page, main_text in zip(
                _parse_pages(batch["html"]), batch["main_text"].to_pylist()
            ):
                labels = label_blocks(
                    [block.text for block in page.blocks], main_text.split("\n")
                )
                features, edges = PageStructure(page).describe()
                examples.append(
                    (
                        truncate(features, FEATURE_BYTES),
                        bytes(truncate(edges)),
                        bytes(truncate(labels)),
                    )
                )
            columns = dict(zip(("features", "edges", "labels"), zip(*examples)))
            yield pa.record_batch({"lot": batch["lot"]} | columns)

    texts = labelled.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    sample = (
        texts.withColumn("lot", xxhash64("html", "main_text"))
        .orderBy("lot")
        .limit(max_pages)
    )
    featurized = sample.mapInArrow(
        featurize, "lot bigint, features binary, edges binary, labels binary"
    )
    pages = featurized.toArrow().sort_by("lot").to_pydict()
    edges, labels = (
        np.frombuffer(b"".join(pages[name]), np.uint8) for name in ("edges", "labels")
    )
    return fit_crf(
        _build_sequence_batch(pages["features"], edges), labels, NUM_EDGE_TYPES
    )


def main_texts(html: pa.Array, model: LinearChainCRF) -> list[str]:
    """Return each page's main text, as labelled by Viterbi decoding, with one block per line."""
    texts, features, edges, lengths = [], [], [], []
    for page in _parse_pages(html):
        page_features, page_edges = PageStructure(page).describe()
        texts += [block.text for block in page.blocks]
        features.append(page_features)
        edges += page_edges
        lengths.append(len(page.blocks))
    is_main = (model.decode(_build_sequence_batch(features, edges)) == MAIN).tolist()
    return [
        "\n".join(compress(texts[start:end], is_main[start:end]))
        for start, end in pairwise(lengths_to_offsets(lengths))
    ]


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the article from the full ``html``, minus menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines. A null
    or empty page, or one without an article, yields an empty string. All rows, including duplicates, and other columns
    are preserved; an existing ``text`` column is replaced. Pages may be of any length, and empty input returns no rows.
    """
    return with_computed_columns(
        pages,
        text_or_empty("html"),
        lambda html: [main_texts(html, model)],
        "text string",
    )
