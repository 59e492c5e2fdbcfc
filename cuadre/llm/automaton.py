"""Compile regular expressions into a single minimal, array-backed DFA over bytes.

Patterns are parsed with Python's regex parser. ASCII literals and classes, groups, alternation,
greedy quantifiers and ``(?i)`` are supported; anchors, lookarounds and backreferences are not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR_BYTE = b"\xff"

MAX_STATES = 20_000

_LANE_BYTES = 512
_NON_SEPARATOR_BYTES = bytes(range(SEPARATOR_BYTE[0]))
_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


class Automaton(NamedTuple):
    """A DFA with start state 0, where ``transitions[state, byte]`` is the next state.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the ``accepts`` bitmask after each input byte.

        The input is split into lanes that are scanned in lockstep, each speculatively from state 0.
        A lane whose actual start state differs is then rescanned until the two runs converge.
        """
        n_lanes = -(-len(data) // _LANE_BYTES)
        padded = np.concatenate(
            [data, np.full(n_lanes * _LANE_BYTES - len(data), 0, np.uint8)]
        )
        # Store states as row offsets so each transition takes one addition and one lookup.
        table = self.transitions.ravel() << 8
        by_step = np.empty((_LANE_BYTES, n_lanes), np.int32)
        offsets = np.zeros(n_lanes, np.int32)
        for step, column in enumerate(padded.reshape(n_lanes, _LANE_BYTES).T.copy()):
            offsets = by_step[step] = table[offsets + column]
        trace = by_step.T.ravel()

        table_view = memoryview(table)
        trace_view = memoryview(trace)
        data_view = memoryview(padded)
        for lane_start in range(_LANE_BYTES, len(padded), _LANE_BYTES):
            offset = trace_view[lane_start - 1]
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                offset = table_view[offset + data_view[pos]]
                if offset == trace_view[pos]:
                    break
                trace_view[pos] = offset
        return self.accepts[trace[: len(data)] >> 8]

    def longest_match(self, data: memoryview, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        dead_state = transitions[0, SEPARATOR_BYTE[0]]
        state = 0
        end = start
        for pos in range(start, len(data)):
            state = transitions[state, data[pos]]
            if state == dead_state:
                break
            if accepts[state]:
                end = pos + 1
        return end


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 64 patterns into a minimal DFA.

    With ``anywhere``, matches may start at any byte. With ``backwards``, they are read in reverse.
    """
    if len(patterns) > 64:
        raise ValueError("One automaton holds at most 64 patterns")
    nfa = _NFA(backwards)
    final_states = []
    for pattern in patterns:
        parsed = _parser.parse(pattern.encode("ascii"))
        final_states.append(nfa.add(parsed, nfa.new_state(after=0), parsed.state.flags))
    return _minimize_dfa(*nfa.subsets(final_states, anywhere))


class _NFA:
    """Thompson NFA with epsilon transitions (``free``) and byte-set transitions (``reading``)."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.free: list[list[int]] = [[]]
        self.reading: list[list[tuple[frozenset[int], int]]] = [[]]

    def new_state(self, after: int | None = None) -> int:
        self.free.append([])
        self.reading.append([])
        if after is not None:
            self.free[after].append(len(self.free) - 1)
        return len(self.free) - 1

    def add(self, parsed: _parser.SubPattern, state: int, flags: int) -> int:
        """Add a parsed pattern starting at ``state`` and return its end state."""
        for opcode, args in reversed(parsed.data) if self.backwards else parsed.data:
            end = self.new_state()
            if opcode in _SINGLE_BYTE_OPCODES:
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, args)]), flags
                )
                self.reading[state].append(
                    (frozenset(b"".join(byte_regex.findall(_NON_SEPARATOR_BYTES))), end)
                )
            elif opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, inner = args
                self.free[
                    self.add(inner, state, (flags | add_flags) & ~del_flags)
                ].append(end)
            elif opcode is _parser.BRANCH:
                for branch in args[1]:
                    self.free[self.add(branch, self.new_state(state), flags)].append(
                        end
                    )
            elif opcode is _parser.MAX_REPEAT:
                self._add_repeat(*args, state, end, flags)
            else:
                raise re.error(f"{opcode} has no finite automaton here")
            state = end
        return state

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        inner: _parser.SubPattern,
        state: int,
        end: int,
        flags: int,
    ) -> None:
        for _ in range(min_count):
            state = self.add(inner, state, flags)
        if max_count == _parser.MAXREPEAT:
            state = self.new_state(state)
            self.free[self.add(inner, state, flags)].append(state)
        else:
            for _ in range(max_count - min_count):
                self.free[state].append(end)
                state = self.add(inner, state, flags)
        self.free[state].append(end)

    def closure(self, states: list[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(states), list(states)
        while stack:
            unvisited = [
                state for state in self.free[stack.pop()] if state not in visited
            ]
            visited.update(unvisited)
            stack += unvisited
        return frozenset(visited)

    def subsets(
        self, final_states: list[int], anywhere: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert to a DFA by subset construction.

        Returns the transition table over byte equivalence classes, the ``accepts`` bitmasks, and
        the class of each byte.
        """
        byte_sets = list({byte_set for edges in self.reading for byte_set, _ in edges})
        membership = np.array(
            [[False, *(b in byte_set for byte_set in byte_sets)] for b in range(256)]
        )
        _, representatives, byte_classes = np.unique(membership, True, True, axis=0)

        dfa_states = [self.closure([0])]
        state_ids = {dfa_states[0]: 0}
        id_by_targets = {}
        table = []
        for subset in dfa_states:
            edges = [edge for state in sorted(subset) for edge in self.reading[state]]
            for byte in representatives.tolist():
                targets = tuple(
                    target for byte_set, target in edges if byte in byte_set
                )
                if targets not in id_by_targets:
                    next_subset = self.closure(
                        [*targets, 0] if anywhere else [*targets]
                    )
                    id_by_targets[targets] = state_ids.setdefault(
                        next_subset, len(dfa_states)
                    )
                    if len(state_ids) > len(dfa_states):
                        dfa_states.append(next_subset)
                table.append(id_by_targets[targets])
            if len(dfa_states) > MAX_STATES:
                raise ValueError(
                    "Too many states: use open-ended repeats and a least length"
                )
        accepts = [
            sum(1 << i for i, end in enumerate(final_states) if end in subset)
            for subset in dfa_states
        ]
        mask_dtype = np.min_scalar_type((1 << len(final_states)) - 1)
        return (
            np.reshape(table, (len(dfa_states), -1)),
            np.array(accepts, mask_dtype),
            byte_classes,
        )


def _minimize_dfa(
    table: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, splitting blocks until their transitions agree."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    while True:
        _, first_states, refined = np.unique(
            np.column_stack([blocks, blocks[table]]), True, True, axis=0
        )
        if refined.max() == blocks.max():
            break
        blocks = refined
    # Number the blocks by their first state so the start state remains 0.
    state_ids = np.argsort(np.argsort(first_states))[refined].astype(np.int32)
    first_states = np.sort(first_states)
    return Automaton(
        np.ascontiguousarray(state_ids[table[first_states]][:, byte_classes]),
        accepts[first_states],
    )
