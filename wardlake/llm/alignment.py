"""Aligning the tokens of two tokenizers, as distilling a model into one with another vocabulary needs.

Tokenizer A is byte-level, and B is a SentencePiece model. Both encode a space and then the text. The offsets at which
both end a token cut the text into *groups*, and the two tokens that end a group are a *link*.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, try_validate_utf8

from wardlake import storage
from wardlake.llm import merge_path
from wardlake.llm.arrays import lengths_to_offsets, run_start_mask
from wardlake.llm.batches import to_list_array, with_computed_columns
from wardlake.llm.vocabularies import Vocabulary, WordCache

DEFAULT_VOCABULARY_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
ALIGN_BYTES = 2**21
# What follows an id in the written groups: within a side, after A's side, after a group, and after the last group.
SEPARATORS = (",", "|", ";", "")
# The columns that an alignment can give.
OUTPUT_TYPES = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int, n_bytes: int, group: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, times: int>>",
}


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of the two vocabulary files. They travel with the tasks, each of which opens them once."""

    a_definition: bytes
    b_model: bytes

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Read two files, by default the ``DEFAULT_FILES`` in the folder that ``TOKENIZER_DIR`` names."""

        def read(path: str | None, default: str) -> bytes:
            with storage.open_file(
                path or os.path.join(os.environ["TOKENIZER_DIR"], default)
            ) as source:
                return source.read()

        return cls(*map(read, (a_path, b_path), DEFAULT_VOCABULARY_FILES))

    @cached_property
    def cache(self) -> WordCache:
        return WordCache(
            [
                Vocabulary.byte_level(self.a_definition),
                Vocabulary.sentence_piece(self.b_model),
            ]
        )

    @cached_property
    def id_limit(self) -> int:
        return max(len(vocabulary.spellings) for vocabulary in self.cache.vocabularies)

    @cached_property
    def numerals(self) -> pa.Array:
        """Every id in decimal, once with each of the ``SEPARATORS``."""
        return pa.array(
            [
                f"{number}{separator}"
                for number in range(self.id_limit)
                for separator in SEPARATORS
            ]
        )


class Alignment:
    """The aligned tokens of some texts, all merged as one. Each of the ``OUTPUTS`` is a method."""

    def __init__(
        self,
        tokenizers: TokenizerPair,
        texts: pa.Array,
        piece_steps: int = merge_path.STEPS_PER_CHUNK,
    ):
        sides = list(zip(tokenizers.cache.vocabularies, tokenizers.cache.encode(texts)))
        spelt = [
            np.diff(lengths_to_offsets(vocabulary.lengths(ids.values))[ids.offsets])
            for vocabulary, ids in sides
        ]
        lengths = pc.binary_length(texts).to_numpy()
        whole = (lengths > 0) & np.all(spelt == lengths + 1, axis=0)
        kept = [ids.filter(whole).flatten() for _, ids in sides]
        ends = (
            np.cumsum(vocabulary.lengths(ids))
            for (vocabulary, _), ids in zip(sides, kept)
        )

        self.tokenizers = tokenizers
        self.merged = merge_path.overlaps(*ends, piece_steps)
        self.a, self.b = (ids.to_numpy() for ids in kept)
        self.a_bounds, self.b_bounds = (
            lengths_to_offsets(np.diff(ids.offsets) * whole) for _, ids in sides
        )
        closing = np.flatnonzero(np.diff(self.merged.group, append=np.int32(-1)))
        self.last_a, self.last_b = self.merged.a[closing], self.merged.b[closing]
        self.group_bounds = np.searchsorted(self.last_a, self.a_bounds)

    def n_a(self) -> np.ndarray:
        return np.diff(self.a_bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b_bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self.group_bounds)

    def a_ids(self) -> pa.Array:
        return to_list_array(self.a, self.a_bounds)

    def b_ids(self) -> pa.Array:
        return to_list_array(self.b, self.b_bounds)

    def overlaps(self) -> pa.Array:
        a, b, n_bytes, group = self.merged
        bounds = np.searchsorted(group, self.group_bounds)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        local = (
            a - self.a_bounds[text],
            b - self.b_bounds[text],
            n_bytes,
            group - self.group_bounds[text],
        )
        return _to_struct_lists(dict(zip(self.merged._fields, local)), bounds)

    def groups(self) -> pa.Array:
        counts = np.column_stack(
            [np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)]
        ).ravel()
        from_a = np.repeat(np.tile([True, False], len(self.last_a)), counts)
        lasts = np.cumsum(counts) - 1
        numerals = np.empty(len(from_a), np.int32)
        numerals[np.flatnonzero(from_a)], numerals[np.flatnonzero(~from_a)] = (
            self.a,
            self.b,
        )
        numerals *= len(SEPARATORS)
        bounds = self.a_bounds + self.b_bounds
        for ending in (lasts, lasts[1::2], bounds[1:][np.diff(bounds) > 0] - 1):
            numerals[ending] += 1
        return pc.binary_join(
            to_list_array(self.tokenizers.numerals.take(numerals), bounds), ""
        )

    def links(self) -> pa.Array:
        limit = self.tokenizers.id_limit
        texts = np.arange(len(self.group_bounds))
        owners = np.repeat(texts[:-1], self.n_groups())
        keys = np.sort(
            (owners * limit + self.a[self.last_a]) * limit + self.b[self.last_b]
        )
        firsts = np.flatnonzero(run_start_mask(keys))
        text, a_id, b_id = np.unravel_index(keys[firsts], (len(texts), limit, limit))
        times = np.diff(firsts, append=len(keys))
        return _to_struct_lists(
            {"a_id": a_id, "b_id": b_id, "times": times}, np.searchsorted(text, texts)
        )


def _to_struct_lists(fields: dict[str, np.ndarray], bounds: np.ndarray) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays(
            [one.astype(np.int32) for one in fields.values()], list(fields)
        ),
        bounds,
    )


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = ("a_ids", "b_ids", "overlaps", "links"),
    piece_steps: int = merge_path.STEPS_PER_CHUNK,
) -> DataFrame:
    """Encode each whole ``text``, however long, with both tokenizers, and add the chosen ``outputs``.

    - ``a_ids`` and ``b_ids``: the tokens. ``n_a``, ``n_b`` and ``n_groups`` count them and their groups.
    - ``overlaps``: each pair of tokens that share bytes, as their places, that number of bytes and their group's place.
    - ``groups``: the ids written group by group, as in ``a1,a2|b1;a3|b2,b3``.
    - ``links``: each linked pair of ids, in ascending order, with the ``times`` that the text has it.

    A text has no tokens if it is null or empty, or if the tokens of either side would not spell its bytes. Every row is
    kept, repeats too, with its other columns; one with the name of an output is replaced. An empty table gives no rows.
    """
    columns = ", ".join(f"`{name}` {OUTPUT_TYPES[name]}" for name in outputs)
    unopened = replace(tokenizers)

    def align(texts: pa.Array) -> list:
        alignment = Alignment(unopened, texts, piece_steps)
        return [getattr(alignment, name)() for name in outputs]

    return with_computed_columns(
        docs, coalesce(try_validate_utf8("text"), lit("")), align, columns, ALIGN_BYTES
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Over all rows' ``links``: each ``a_id`` and ``b_id``, its ``count``, and whether it ``is_best`` for that B id.

    Tied pairs are all best. Linked tokens end together, so one is a suffix of the other: whatever the corpus, there are
    at most about as many pairs as the two vocabularies have bytes.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("times").alias("count"))
    )
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add how typical each row's ``links`` are: ``n_links``, the ``n_best`` among them, and their ``count_sum``.

    ``counts`` comes from ``link_counts``, so the vocabularies bound its size, and it is sent to every task. A pair that
    it lacks counts 0, and null links are none. Rows and other columns are kept as by ``align_tokens``.
    """

    def keys_of(a_ids: pa.Array, b_ids: pa.Array) -> np.ndarray:
        return a_ids.to_numpy().astype(np.int64) << 32 | b_ids.to_numpy()

    table = counts.toArrow()
    known = pa.array(keys_of(table["a_id"], table["b_id"]))
    best, totals = (
        np.append(table[name].to_numpy(), 0) for name in ("is_best", "count")
    )

    def score(links: pa.ListArray) -> list:
        a_ids, b_ids, times = links.flatten().flatten()
        places = (
            pc.index_in(keys_of(a_ids, b_ids), known).fill_null(len(known)).to_numpy()
        )
        bounds = lengths_to_offsets(links.value_lengths().fill_null(0).to_numpy())
        return [
            np.diff(lengths_to_offsets(times.to_numpy() * worth)[bounds])
            for worth in (1, best[places], totals[places])
        ]

    return with_computed_columns(
        aligned, col("links"), score, "n_links bigint, n_best bigint, count_sum bigint"
    )
