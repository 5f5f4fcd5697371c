"""Encoding many texts with a published tokenizer, together with the bytes that each token stands for.

The libraries take about a second for a megabyte. No token reaches across the space that starts a word, so texts are cut
there, and a task asks the library only about the words that it has not met before.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardlake.llm.arrays import lengths_to_offsets
from wardlake.llm.batches import to_list_array, join_with_offsets
from wardlake.llm.bpe import build_byte_symbol_map

SPACE_MARKER = "\u2581"
# The first bytes, in UTF-8, of every kind of white space and of the space mark.
WHITESPACE_LEAD_BYTES = (*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3)
# A call to a library costs as much as a few words, so new words are handed over in lines.
WORDS_PER_LINE = 12
LINES_PER_CALL = 1024
REMEMBERED_BYTES = 2**23


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each id, and a function that gives the ids of lines that each start with a space."""

    spellings: pa.BinaryArray
    encode_lines: Callable[[list[str]], list[list[int]]]

    @classmethod
    def byte_level(cls, definition: bytes) -> Vocabulary:
        """A byte-level tokenizer of the ``tokenizers`` library. The strings of its special tokens are plain text."""
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        if (
            settings["normalizer"]
            or splitter.get("type") != "ByteLevel"
            or not splitter.get("use_regex", True)
        ):
            raise ValueError(
                "The tokenizer must split text by the byte-level pattern, and must not normalise it"
            )
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = Tokenizer.from_buffer(definition)
        library.encode_special_tokens = True
        library.no_truncation()
        library.no_padding()
        as_bytes = {symbol: byte for byte, symbol in build_byte_symbol_map().items()}
        entries = (
            library.id_to_token(number) or ""
            for number in range(library.get_vocab_size())
        )
        return cls(
            pa.array(
                [
                    entry.translate(as_bytes).encode("latin-1", "replace")
                    for entry in entries
                ]
            ),
            lambda lines: [
                found.ids
                for found in library.encode_batch_fast(lines, add_special_tokens=False)
            ],
        )

    @classmethod
    def sentence_piece(cls, model: bytes) -> Vocabulary:
        """A SentencePiece model, which puts a space before its input itself."""
        library = SentencePieceProcessor(model_proto=model)
        pieces = library.id_to_piece(list(range(len(library))))
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError("No piece may reach from one word into the next")
        spellings = [
            (
                bytes.fromhex(piece[3:5])
                if library.is_byte(number)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for number, piece in enumerate(pieces)
        ]
        return cls(
            pa.array(spellings),
            lambda lines: library.encode([line[1:] for line in lines], num_threads=1),
        )

    def lengths(self, ids: pa.Array) -> np.ndarray:
        return pc.binary_length(self.spellings).take(ids).to_numpy()

    def _encode_lines(
        self, words: pa.Array, opens_line: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of each line of words, and whether they spell it."""
        lines = pc.binary_join(
            to_list_array(words, np.append(np.flatnonzero(opens_line), len(words))), b""
        )
        calls = (
            lines[start : start + LINES_PER_CALL]
            for start in range(0, len(lines), LINES_PER_CALL)
        )
        encoded = (
            self.encode_lines(some.view(pa.string()).to_pylist()) for some in calls
        )
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        spelt = pc.binary_join(
            to_list_array(self.spellings.take(ids.values), ids.offsets), b""
        )
        return ids, pc.equal(spelt, lines).to_numpy(zero_copy_only=False)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of some results of ``split_words``; none for a word that its tokens would not spell."""
        content, bounds = join_with_offsets(words, b"")
        opens_line = ~_follows_word(np.frombuffer(content, np.uint8), bounds[:-1])
        opens_line[::WORDS_PER_LINE] = True
        ids, exact = self._encode_lines(words, opens_line)
        if not exact.all():
            opens_line |= ~exact[np.cumsum(opens_line) - 1]
            ids, exact = self._encode_lines(words, opens_line)
        tokens = ids.filter(exact).flatten()
        word_lengths = np.diff(bounds) * exact[np.cumsum(opens_line) - 1]
        return to_list_array(
            tokens,
            np.searchsorted(
                lengths_to_offsets(self.lengths(tokens)),
                lengths_to_offsets(word_lengths),
            ),
        )


def _follows_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the character before each offset is certain not to be white space."""
    leads = np.maximum(offsets - 1, 0)
    for _ in range(3):
        leads -= data[leads] & 0xC0 == 0x80
    return ~np.isin(data[leads], WHITESPACE_LEAD_BYTES, kind="table")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text with a space before it, as bytes, cut before the spaces that follow a word and do not end the text."""
    content, starts = join_with_offsets(texts, b" ")
    data = np.frombuffer(content, np.uint8)
    starts = starts - 1
    cuts = data == ord(" ")
    cuts[cuts] = _follows_word(data, np.flatnonzero(cuts))
    cuts[starts[1:] - 1] = False
    cuts[starts] = True
    offsets = np.flatnonzero(cuts).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return to_list_array(words, np.searchsorted(offsets, starts))


class WordCache:
    """Encodes texts with several vocabularies, remembering the first ``REMEMBERED_BYTES`` of different words."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self.vocabularies = vocabularies
        self.words = pa.array([], pa.binary())
        self.ids = [pa.array([], pa.list_(pa.int32())) for _ in vocabularies]

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """For each vocabulary, the ids of a space and each text, without the words that its tokens would not spell."""
        split = split_words(texts)
        numbered = pa.concat_arrays([self.words, split.values]).dictionary_encode()
        new = numbered.dictionary[len(self.words) :]
        numbers = numbered.indices[len(self.words) :]
        ids = [
            pa.concat_arrays([old, own.encode_words(new)])
            for old, own in zip(self.ids, self.vocabularies)
        ]
        if numbered.dictionary.nbytes <= REMEMBERED_BYTES:
            self.words, self.ids = numbered.dictionary, ids
        by_word = (known.take(numbers) for known in ids)
        return [
            to_list_array(tokens.values, tokens.offsets.take(split.offsets))
            for tokens in by_word
        ]
