"""Detect and mask credentials by compiling all rules into a single deterministic finite automaton (DFA).

A reverse pass over the bytes marks every offset where a match of any rule starts. A second DFA, built from the same
rules, then scans forward from those offsets only to find where each match ends. The cost per byte is independent of
the number of rules, and there is no backtracking.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8

from wardlake.llm.automaton import BARRIER, START_STATE, compile_patterns
from wardlake.llm.batches import join_with_offsets, text_or_empty, with_computed_columns

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
SCAN_BATCH_BYTES = 2**20


class Rule(NamedTuple):
    """A detection rule. Its matches are leftmost-longest and non-overlapping, and must fully match ``confirm``."""

    kind: str
    pattern: str
    confirm: str | None = None

    @classmethod
    def after(cls, kind: str, prefix: str, char_class: str, min_length: int) -> Rule:
        """Build a rule that matches ``prefix`` followed by at least ``min_length`` characters from ``char_class``."""
        return cls(
            kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
        )


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule.after(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        8,
    ),
    Rule.after("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Credentials with a documented prefix or format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("url_login", r"[a-z]+://[\w.%-]+:[^\s/@]+@"),
    Rule.after("bearer", "Bearer ", "[A-Za-z0-9+/_.=~-]", 20),
    Rule.after("forge_token", "gh[opsur]_", "[A-Za-z0-9]", 30),
    Rule.after("chat_token", "xox[abprs]-", "[A-Za-z0-9-]", 10),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class Scanner:
    """A compiled rule set, built once on the driver and shipped to the tasks."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [rule.pattern for rule in rules]
        self.kinds = [rule.kind for rule in rules]
        self.starts = compile_patterns(patterns, anywhere=True, backwards=True)
        self.ends = compile_patterns(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )
        self._accepts, self._may_accept = (
            self.ends.accepts.tolist(),
            self.ends.reachable_accepts().tolist(),
        )
        self._opens = np.array(
            [self.starts.accepts >> rule_idx & 1 for rule_idx in range(len(rules))],
            bool,
        )

    def _longest(self, content: bytes, start: int, rule_idx: int) -> tuple[int, bool]:
        """Return the end offset of the rule's longest match at ``start``, and whether that match is confirmed."""
        transitions = memoryview(self.ends.transitions)
        state = START_STATE
        pos = start
        longest = (start, False)
        while self._may_accept[state] >> rule_idx & 1:
            if self._accepts[state] >> rule_idx & 1:
                longest = pos, bool(
                    self._accepts[state] >> (len(self.kinds) + rule_idx) & 1
                )
            state = transitions[state, content[pos]]
            pos += 1
        return longest

    def _byte_spans(self, content: bytes) -> list[tuple[int, int, int]]:
        """Return the confirmed matches as sorted ``(start, rule index, end)`` tuples, with offsets in bytes."""
        states = self.starts.states_after(np.frombuffer(content, np.uint8)[::-1])
        hits = np.flatnonzero(self._opens.any(axis=0).take(states))[::-1]
        hit_offsets = len(content) - 1 - hits
        hit_states = states[hits]
        matches = []
        for rule_idx in range(len(self.kinds)):
            starts = hit_offsets[self._opens[rule_idx].take(hit_states)]
            end = 0
            while (next_idx := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_idx])
                end, confirmed = self._longest(content, start, rule_idx)
                if confirmed:
                    matches.append((start, rule_idx, end))
        return sorted(matches)

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the matched spans of each text, with offsets in code points."""
        content, offsets = join_with_offsets(texts, BARRIER)
        starts, rule_ids, ends = (
            np.array(self._byte_spans(content), np.int64).reshape(-1, 3).T
        )
        rows = offsets.searchsorted(starts, "right") - 1
        continuations = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 == 0x80)
        bases, starts, ends = (
            pos - continuations.searchsorted(pos)
            for pos in (offsets[rows], starts, ends)
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, rule_idx, start, end in np.column_stack(
            [rows, rule_ids, starts - bases, ends - bases]
        ).tolist():
            spans[row].append(Span(self.kinds[rule_idx], start, end))
        return spans


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match in ``text``.

    Matches are sorted by start, then by rule. Offsets are zero-based code point positions, and ``end`` is exclusive.
    Texts are never truncated, and null or empty texts have no matches. All rows, including duplicates, and all other
    columns are preserved. An existing ``secrets`` column is overwritten.
    """
    scanner = Scanner(rules)
    return with_computed_columns(
        docs,
        _valid_text(),
        lambda texts: [scanner.scan(texts)],
        f"secrets {SPANS_SCHEMA}",
        SCAN_BATCH_BYTES,
    )


def _masked(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Add ``secrets`` as in ``find_secrets``, and replace each match in ``text`` with ``mask``.

    Overlapping matches share a single mask. Offsets in ``secrets`` refer to the original text. Null texts and texts
    without matches are unchanged.
    """
    scanner = Scanner(rules)

    def scan_and_mask(texts: pa.Array) -> list:
        matches = scanner.scan(texts)
        return [
            matches,
            [
                _masked(text.as_py(), spans, mask) if spans else None
                for text, spans in zip(texts, matches)
            ],
        ]

    # Make the temporary column name longer than any existing one to avoid a collision.
    masked_col = "_" * max(map(len, docs.columns)) + "masked"
    scanned_df = with_computed_columns(
        docs,
        _valid_text(),
        scan_and_mask,
        f"secrets {SPANS_SCHEMA}, {masked_col} string",
        SCAN_BATCH_BYTES,
    )
    return scanned_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)
