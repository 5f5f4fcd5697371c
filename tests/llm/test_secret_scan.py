"""Tests for secret scanning and masking. All credentials are fake."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.builders import make_dataframe, make_documents, with_conflicting_columns
from tests.support import collect_rows
from wardlake.llm.automaton import START_STATE, compile_patterns
from wardlake.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    Scanner,
    find_secrets,
    mask_secrets,
)

PATTERNS = ["a(b|c)*a", "(ab?){2,3}", "(?i:A)c+|b{2,}", r"[^a]\w?c", "(a|)b."]


@pytest.mark.parametrize("backwards", [False, True])
def test_combined_automaton_matches_re_for_each_pattern(backwards):
    automaton = compile_patterns(PATTERNS, backwards=backwards)
    for text in (
        "".join(letters)
        for size in range(7)
        for letters in itertools.product("abcA", repeat=size)
    ):
        state = START_STATE
        for byte in text.encode()[:: -1 if backwards else 1]:
            state = automaton.transitions[state, byte]
        assert automaton.accepts[state] == sum(
            1 << i for i, pattern in enumerate(PATTERNS) if re.fullmatch(pattern, text)
        )


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = {
        len(compile_patterns([pattern]).accepts)
        for pattern in ("(a|b)*abb", "(a*b*)*ab{2}|abb")
    }
    assert state_counts == {5}


@pytest.mark.parametrize(
    "pattern", ["^a", "a*", r"(a)\1", "a+?", "(?=a)b", "é", "(?s:.)"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_vectorized_scan_matches_sequential_scan_when_lanes_never_converge():
    automaton = compile_patterns(["x(ab)+"], anywhere=True)
    text = b"zx" + b"ab" * 2000 + b"b" * 700 + b"xab"
    sequential_states = itertools.accumulate(
        text,
        lambda state, byte: automaton.transitions[state, byte],
        initial=START_STATE,
    )
    assert (
        automaton.states_after(np.frombuffer(text, np.uint8)).tolist()
        == list(sequential_states)[1:]
    )


def test_base_rules_match_backtracking_reference():
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "é😀",
    ]
    fragments += [
        "AKIA",
        "QWERTY12",
        "0123456789abcdef",
        "\n",
        "token=",
        "AKIA0123456789AB",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    assert Scanner(BASE_RULES).scan(pa.array(texts)) == list(
        map(brute_force.base_secrets, texts)
    )


def test_extended_rules_add_spans_and_preserve_base_matches():
    kinds_by_text = {
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----": [
            "private_key"
        ],
        "token: eyJtYWRl.eyJ1cA.c2ln": ["assign", "web_token"],
        "postgres://someone:invented@": ["url_login"],
        "Bearer " + "z" * 20: ["bearer"],
        "ghp_" + "Z" * 36: ["forge_token"],
        "xoxb-" + "made-up-" * 2: ["chat_token"],
    }
    for (text, kinds), spans in zip(
        kinds_by_text.items(),
        Scanner(DEFAULT_RULES).scan(pa.array(list(kinds_by_text))),
    ):
        assert [span.kind for span in spans] == kinds and spans[0][1:] == (0, len(text))


def test_scans_full_text_of_every_row_and_preserves_columns(spark):
    long_text = "é " * 2_000_000 + "password = 'made-up-value'"
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_documents([None, "", "token=", long_text]) * 2),
        "secrets",
    )
    findings_df = find_secrets(docs_df)
    assert findings_df.columns == docs_df.columns
    span = {"kind": "assign", "start": 4_000_000, "end": len(long_text) - 1}
    assert [row["secrets"] for row in collect_rows(findings_df.select("secrets"))] == [
        [],
        [],
        [],
        [span],
    ] * 2


def test_overlapping_matches_share_one_mask(spark):
    texts = [None, "plain", f"é secret: {'ab' * 20} and {'0' * 32}."]
    masked_df = mask_secrets(make_dataframe(spark, make_documents(texts)), mask="#")
    assert [row.text for row in masked_df.collect()] == [None, "plain", "é # and #."]


def test_masking_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_documents(["token=madeupvalue"])),
        "masked",
        "_masked",
    )
    (row,) = collect_rows(mask_secrets(docs_df, mask="#").drop("secrets"))
    assert row == collect_rows(docs_df)[0] | {"text": "#"}


def test_scanner_supports_100_rules():
    scanner = Scanner([Rule(f"kind{i}", f"k{i}_[a-z]+") for i in range(100)])
    (spans,) = scanner.scan(pa.array(["k0_a k64_bc k99_d k100_e"]))
    assert spans == [("kind0", 0, 4), ("kind64", 5, 11), ("kind99", 12, 17)]
