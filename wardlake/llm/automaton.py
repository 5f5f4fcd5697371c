"""Compile multiple regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals and character classes, alternation, groups, greedy quantifiers and the ``i`` flag.
Anchors, lookarounds and backreferences are unsupported and raise an error. A negated class matches multi-byte
characters one byte at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe separator between texts.
BARRIER = b"\xff"
ANY_BYTE = frozenset(range(BARRIER[0]))
START_STATE = 0
LANE_BYTES = 256
CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """``transitions[state, byte]`` is the next state. Bit ``i`` of ``accepts[state]`` means pattern ``i`` matched."""

    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. A mispredicted lane
        is rerun from its actual state until the two runs converge, which usually takes a byte or two.
        """
        padded = np.pad(data, (0, -len(data) % LANE_BYTES))
        columns = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        lane_states = np.empty(columns.shape, np.int32)
        flat_transitions = self.transitions.ravel()
        current_states = np.full(columns.shape[1], START_STATE, np.int32)
        for column, next_states in zip(columns, lane_states):
            current_states = flat_transitions.take(
                (current_states << 8) | column, out=next_states, mode="clip"
            )
        states = lane_states.T.ravel()
        state_view = memoryview(states)
        table_view = memoryview(self.transitions)
        data_view = memoryview(padded)
        for pos in range(LANE_BYTES, len(data), LANE_BYTES):
            while (
                pos < len(data)
                and (state := table_view[state_view[pos - 1], data_view[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return states[: len(data)]

    def reachable_accepts(self) -> np.ndarray:
        """Return, for each state, a bitmask of the patterns accepted there or in any state reachable from it."""
        reachable = self.accepts
        while True:
            expanded = reachable | np.bitwise_or.reduce(
                reachable[self.transitions], axis=1
            )
            if np.array_equal(expanded, reachable):
                return reachable
            reachable = expanded


class _Fragment(NamedTuple):
    """A subpattern's first and last positions, as bitsets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _byte_set(opcode: object, operand: object, ignore_case: bool) -> frozenset[int]:
    """Return the bytes matched by a literal or character class."""
    match opcode:
        case syntax.LITERAL:
            return _byte_set(syntax.RANGE, (operand, operand), ignore_case)
        case syntax.RANGE if operand[1] < 128:
            range_bytes = bytes(range(operand[0], operand[1] + 1))
            return frozenset(
                range_bytes + range_bytes.swapcase() if ignore_case else range_bytes
            )
        case syntax.NOT_LITERAL:
            return ANY_BYTE - _byte_set(syntax.LITERAL, operand, ignore_case)
        case syntax.ANY:
            return ANY_BYTE - {ord("\n")}
        case syntax.CATEGORY:
            return frozenset(
                byte
                for byte in ANY_BYTE
                if re.match(CATEGORIES[operand.name], bytes([byte]))
            )
        case syntax.IN if operand[0][0] is syntax.NEGATE:
            return ANY_BYTE - _byte_set(syntax.IN, operand[1:], ignore_case)
        case syntax.IN:
            return frozenset().union(
                *(_byte_set(*item, ignore_case) for item in operand)
            )
    raise ValueError(f"A byte automaton cannot express {opcode} {operand}")


class _GlushkovNFA:
    """A Glushkov NFA, with one state per literal or character class in the patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.bytes: list[frozenset[int]] = []
        self.followers: list[int] = []

    def add(self, pattern: str) -> _Fragment:
        parsed = syntax.parse(pattern, re.ASCII)
        fragment = self._sequence(parsed, parsed.state.flags)
        if fragment.optional:
            raise ValueError(f"{pattern!r} matches the empty text")
        return fragment

    def _sequence(self, items: Sequence, flags: int) -> _Fragment:
        if flags & re.DOTALL:
            raise ValueError("A byte automaton does not take the s flag")
        ordered = list(items)[::-1] if self.backwards else items
        return reduce(
            self._then, (self._item(*item, flags) for item in ordered), _Fragment()
        )

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.followers[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        return _Fragment(
            first,
            right.last | (left.last if right.optional else 0),
            left.optional and right.optional,
        )

    def _item(self, opcode: object, operand: object, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, added_flags, removed_flags, items = operand
            return self._sequence(items, (flags | added_flags) & ~removed_flags)
        if opcode is syntax.BRANCH:
            first, last, optional = zip(
                *(self._sequence(items, flags) for items in operand[1])
            )
            return _Fragment(sum(first), sum(last), any(optional))
        if opcode is syntax.MAX_REPEAT:
            low, high, items = operand
            copies = [
                self._sequence(items, flags)
                for _ in range(max(low, 1) if high is syntax.MAXREPEAT else high)
            ]
            if high is syntax.MAXREPEAT:
                self._then(copies[-1], copies[-1])
            copies[low:] = [copy._replace(optional=True) for copy in copies[low:]]
            return reduce(self._then, copies, _Fragment())
        position_bit = 1 << len(self.bytes)
        self.bytes.append(_byte_set(opcode, operand, bool(flags & re.IGNORECASE)))
        self.followers.append(0)
        return _Fragment(position_bit, position_bit, False)


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement (Moore's algorithm)."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    num_blocks = 0
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        blocks = np.array(
            [
                block_ids.setdefault(signature.tobytes(), len(block_ids))
                for signature in signatures
            ]
        )
        if len(block_ids) == num_blocks:
            representatives = np.unique(blocks, return_index=True)[1]
            return blocks[transitions[representatives]], accepts[representatives]
        num_blocks = len(block_ids)


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile patterns into one DFA by subset construction, then minimize it.

    With ``anywhere``, matching is unanchored and may start at any byte. With ``backwards``, the automaton reads
    reversed text, so it accepts at the start of a match.
    """
    nfa = _GlushkovNFA(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    start_positions = sum(frag.first for frag in fragments)
    byte_masks = [
        sum(1 << i for i, byte_set in enumerate(nfa.bytes) if byte in byte_set)
        for byte in range(256)
    ]
    byte_classes = list(dict.fromkeys(byte_masks))

    # Each DFA state is the set of NFA positions just matched. None is the start state, before any input.
    subsets: list[int | None] = [None]
    state_ids = {None: START_STATE}
    transition_rows = []
    for subset in subsets:
        next_positions = start_positions if anywhere or subset is None else 0
        for position in _iter_set_bits(subset or 0):
            next_positions |= nfa.followers[position]
        for target in (next_positions & mask for mask in byte_classes):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transition_rows.append(
            [state_ids[next_positions & mask] for mask in byte_classes]
        )
    accepts = [
        sum(1 << i for i, frag in enumerate(fragments) if frag.last & (subset or 0))
        for subset in subsets
    ]
    transitions, accepts = _minimize_dfa(
        np.array(transition_rows), np.array(accepts, object)
    )
    byte_transitions = transitions[:, [byte_classes.index(mask) for mask in byte_masks]]
    return Automaton(np.ascontiguousarray(byte_transitions, np.int32), accepts)
