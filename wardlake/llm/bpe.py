"""Byte-pair encoding (BPE) and decoding for vocabularies with an end-of-word suffix.

Text is split on special tokens, normalized, and pre-tokenized into words with the vocabulary's pattern. Each distinct
word in a batch is then encoded once, using a contiguous array that holds the merge rank of every adjacent token pair.
Each step scans for the lowest rank, merges that pair, and updates the ranks of the two neighboring pairs.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake import storage
from wardlake.llm.arrays import lengths_to_offsets
from wardlake.llm.batches import (
    to_list_array,
    join_with_offsets,
    text_or_empty,
    to_utf8_bytes,
    with_computed_columns,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Scanning for the minimum rank is quadratic in word length. Above this size, a heap produces the same merges faster.
SHORT_WORD_BYTES = 128
ENCODE_BATCH_BYTES = 2**20
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def build_byte_symbol_map() -> dict[int, int]:
    """Map space and non-printable bytes to code points from U+0100 up. Other bytes keep their Latin-1 character."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: 256 + i for i, byte in enumerate(unprintable)}


def _parse_word_pattern(config: dict) -> str:
    """Return the pre-tokenizer's word regex. Raise ``ValueError`` if the config requires unsupported steps."""
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and config["decoder"] is None
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
    match pre_tokenizers:
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if is_supported:
            return pattern
    raise ValueError(
        "Only lower-casing byte-level vocabularies with an end-of-word suffix are supported"
    )


def _concat_lists(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class MergeTable:
    """BPE merge rules in priority order. The sentinel rank ``never``, one past the last, marks an unmergeable pair."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.never = len(merges)
        self.results = np.array([result for _, _, result in merges], np.int32)
        self.rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs, self._ranks = np.array(
            [*sorted(self.rank_by_pair.items()), (2**63 - 1, self.never)]
        ).T.copy()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.never
        ).astype(np.int32)

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, pair_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the pair at ``pair_idx`` in each word, shift later tokens left, and update the neighboring ranks."""
        rows = np.arange(len(pair_idx))
        columns = np.arange(ranks.shape[1])
        tokens = np.where(columns < pair_idx[:, None], tokens[:, :-1], tokens[:, 1:])
        tokens[rows, pair_idx] = self.results[ranks[rows, pair_idx]]
        ranks = np.where(columns[:-1] < pair_idx[:, None], ranks[:, :-1], ranks[:, 1:])
        for neighbors in (pair_idx - 1, pair_idx):
            row = np.flatnonzero((neighbors >= 0) & (neighbors < ranks.shape[1]))
            boundary = neighbors[row]
            ranks[row, boundary] = self.ranks(
                tokens[row, boundary], tokens[row, boundary + 1]
            )
        return tokens, ranks

    def by_scan(
        self, symbols: np.ndarray, offsets: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Apply merges to the selected words of ``symbols``, yielding (word indices, tokens) grouped by token count.

        Words with the same token count form the rows of one matrix, where ``ranks[row, b]`` is the rank of the pair
        starting at ``tokens[row, b]``. Each step shortens every row by one token, then adds the words of that length.
        """
        lengths = np.diff(offsets)[words]
        max_len = lengths.max(initial=1)
        active = words[:0]
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for width in range(max_len, 0, -1):
            new_words = words[lengths == width]
            new_tokens = symbols[offsets[new_words, None] + np.arange(width)]
            active = np.concatenate([active, new_words])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = ranks.min(axis=1, initial=self.never) == self.never
            yield active[done], tokens[done]
            if width > 1:
                active, ranks = active[~done], ranks[~done]
                tokens, ranks = self._delete_boundaries(
                    tokens[~done], ranks, ranks.argmin(axis=1)
                )

    def by_heap(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the same merges as ``by_scan`` to one word of any length, using a heap. -1 marks a removed token."""
        tokens = array("i", [*symbols.tolist(), -1])
        size = len(symbols)
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 2))
        ranks = self.ranks(symbols[:-1], symbols[1:]).astype(np.int64)
        heap = np.sort((ranks << 32 | np.arange(size - 1))[ranks < self.never]).tolist()

        def get_pair_rank(pos: int) -> int | None:
            return (
                self.rank_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if pos >= 0
                else None
            )

        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = self.results[rank], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for neighbor in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(neighbor)) is not None:
                        heapq.heappush(heap, rank << 32 | neighbor)
        return np.array([token for token in tokens if token >= 0], np.int32)


class Tokenizer:
    """A BPE tokenizer that reads the ``tokenizers`` JSON format and reproduces that library's ids and decoded text.

    Character classes and normalization use Python's Unicode tables, which may be newer than the library's.
    """

    def __init__(self, config: dict):
        self.word_or_line_end = regex.compile(rf"\n|{_parse_word_pattern(config)}")
        model = config["model"]
        vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.symbols = build_byte_symbol_map()
        alphabet = bytes(range(256)).decode("latin-1").translate(self.symbols)
        self.byte_ids = np.array([vocab[symbol] for symbol in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocab[symbol + self.suffix] for symbol in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Read a vocabulary file, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        with storage.open_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ) as vocab_file:
            return cls(json.loads(vocab_file.read()))

    def _words(self, lines: str) -> Iterator[pa.Array]:
        """Yield normalized words and newlines. Special tokens are prefixed with a space, which no word contains."""
        for i, segment in enumerate(self.special.split(lines)):
            if i % 2:
                yield pa.array([f" {segment}"])
            else:
                # Match per-character lowercasing, where a capital sigma never takes its word-final form.
                normalized = (
                    unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
                )
                yield pa.array(self.word_or_line_end.findall(normalized), pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each entry in the deduplicated output of ``_words``."""
        content, offsets = join_with_offsets(words, b"")
        data = np.frombuffer(content, np.uint8)
        last_byte_idx = offsets[1:] - 1
        symbols = self.byte_ids[data]
        symbols[last_byte_idx] = self.last_byte_ids[data[last_byte_idx]]
        is_special, is_line_end = (
            data[offsets[:-1]] == ord(marker) for marker in " \n"
        )
        is_word = ~is_special & ~is_line_end
        is_short = np.diff(offsets) <= SHORT_WORD_BYTES

        merged = list(
            self.merges.by_scan(symbols, offsets, np.flatnonzero(is_word & is_short))
        )
        for word_idx in np.flatnonzero(is_word & ~is_short):
            merged.append(
                (
                    [word_idx],
                    self.merges.by_heap(
                        symbols[offsets[word_idx] : offsets[word_idx + 1]]
                    )[None],
                )
            )
        for word_idx in np.flatnonzero(is_special):
            merged.append(
                (
                    [word_idx],
                    np.array([[self.special_ids[words[word_idx].as_py()[1:]]]]),
                )
            )

        token_counts = np.zeros(len(words), np.int64)
        for word_indices, tokens in merged:
            token_counts[word_indices] = tokens.shape[1]
        token_offsets = lengths_to_offsets(token_counts)
        ids = np.empty(token_counts.sum(), np.int32)
        for word_indices, tokens in merged:
            ids[token_offsets[word_indices, None] + np.arange(tokens.shape[1])] = tokens
        return to_list_array(ids, token_offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. No special tokens are added, but any in the text map to their own ids.

        No tokenization step crosses ASCII whitespace, so only distinct whitespace-delimited chunks are processed.
        """
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        lines = join_with_offsets(chunks.dictionary, b"\n")[0].decode(errors="replace")
        pre_tokens = pa.concat_arrays(self._words(lines))
        words = pre_tokens.dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids_by_chunk = _concat_lists(
            ids_by_word, pc.indices_nonzero(pc.equal(pre_tokens, "\n"))
        )
        return _concat_lists(ids_by_chunk.take(chunks.indices), split.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated vocabulary tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(to_list_array(tokens, offsets), " ")

    def readable(self, decoded: str) -> str:
        """Convert the output of ``decode`` to space-separated normalized words."""
        suffixed = self.special.sub(rf"\1{self.suffix}", decoded)
        words = (word.replace(" ", "") for word in suffixed.split(self.suffix))
        latin1_text = " ".join(filter(None, words)).translate(
            {symbol: byte for byte, symbol in self.symbols.items()}
        )
        return latin1_text.encode("latin-1", "replace").decode(errors="replace")


def hash_decoded_texts(tokenizer: Tokenizer, ids: pa.ListArray) -> list[str]:
    """Return the SHA-256 hex digest of the decoded text for each list of ids."""
    return [
        sha256(decoded).hexdigest() for decoded in to_utf8_bytes(tokenizer.decode(ids))
    ]


def encode_texts(
    df: DataFrame, tokenizer: Tokenizer, with_digest: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text``. Null or blank text produces an empty array.

    ``with_digest`` also decodes the ids in the same task and adds ``decoded_sha256``, so consumers can verify their own
    vocabulary. All rows, including duplicates, and other columns are preserved; existing output columns are replaced.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [ids, hash_decoded_texts(tokenizer, ids)] if with_digest else [ids]

    output_schema = (
        "token_ids array<int>, decoded_sha256 string"
        if with_digest
        else "token_ids array<int>"
    )
    return with_computed_columns(
        df, text_or_empty(), encode_batch, output_schema, ENCODE_BATCH_BYTES
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of space-separated tokens, or words if ``readable`` is set.

    A null or empty array produces an empty string. All rows and other columns are preserved; an existing ``decoded``
    column is replaced.
    """

    def decode_batch(ids: pa.ListArray) -> list:
        decoded = tokenizer.decode(ids)
        return [
            (
                [tokenizer.readable(text) for text in decoded.to_pylist()]
                if readable
                else decoded
            )
        ]

    return with_computed_columns(df, col("token_ids"), decode_batch, "decoded string")
