from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.brute_force import VOCABULARY_PATH
from tests.llm.builders import (
    make_dataframe,
    make_documents,
    prose,
    with_conflicting_columns,
)
from wardlake.llm.bpe import Tokenizer, decode_tokens, encode_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(VOCABULARY_PATH)


def test_encode_and_decode_match_reference_library(tokenizer, library):
    rng = random.Random(3)
    fragments = [
        *" \t\n\x0b\x1c\x00\x85\xa0\u2003\u200b'sdT9!<|>İΣßǅﬁ½中😀",
        "e\u0301",
        "\u0338",
    ]
    fragments += ["'ll", "the", "aaa", "ΟΣ", "</w>"]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "\u1112\u1161\u11ab",
        "internationalization",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += [
        "a" * 30_001,
        "".join(rng.choices("etaoin", k=30_000)),
        "!" * 129,
        "中" * 43,
        "é" * 64,
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_scan_and_heap_produce_same_merges(tokenizer):
    symbols = tokenizer.byte_ids[
        np.random.default_rng(4).choice(list(b"aaeenst"), 5050)
    ]
    offsets = np.cumsum(np.arange(101))
    scan_results = tokenizer.merges.by_scan(symbols, offsets, np.arange(100))
    ids_by_word = {
        word: list(ids)
        for words, tokens in scan_results
        for word, ids in zip(words, tokens)
    }
    assert ids_by_word == {
        n: list(tokenizer.merges.by_heap(symbols[offsets[n] : offsets[n + 1]]))
        for n in range(100)
    }


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError):
        Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip_preserves_rows_and_columns(spark, tokenizer):
    long_text = prose(5, 3000).replace(".", "").replace(",", "")
    texts = [None, " ", "Olá, Zoë's<|endoftext|> 12", " ".join([long_text] * 300)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_documents(texts) * 2), "token_ids", "decoded"
    )
    decoded_df = decode_tokens(
        encode_texts(docs_df, tokenizer), tokenizer, readable=True
    )
    assert decoded_df.columns == docs_df.columns
    expected = ["", "", "olá , zoë 's <|endoftext|> 1 2", texts[3]]
    assert [
        row.decoded for row in decoded_df.select("decoded").collect()
    ] == expected * 2


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_tokens(df, tokenizer).collect()] == [
        "",
        "",
        '! "',
    ]
