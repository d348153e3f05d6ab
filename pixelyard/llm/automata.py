"""Compile multiple regular expressions into one minimal byte-level DFA, stored as a transition table."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _compiler as compiler
from re import _parser as parser
from typing import NamedTuple

import numpy as np

# Separator for texts that are scanned together. This byte never occurs in UTF-8, and no pattern matches it.
BARRIER = b"\xff"
LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit i of a state's ``accepts`` mask is set if a match of pattern i ends there."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anchored: bool = False, backwards: bool = False
    ) -> Automaton:
        """Build the automaton by subset construction, then minimise it.

        Unless ``anchored``, a match may begin at any byte. Set ``backwards`` to scan texts in reverse. Patterns are
        matched against UTF-8 bytes. Anchors, lookarounds, lazy quantifiers and backreferences raise a ``ValueError``.
        """
        nfa = _Positions(backwards)
        parse_trees = (parser.parse(pattern.encode()) for pattern in patterns)
        fragments = [nfa.sequence(tree, tree.state.flags) for tree in parse_trees]
        if not 0 < len(fragments) < 64 or any(
            fragment.nullable for fragment in fragments
        ):
            raise ValueError(
                "An automaton takes 1 to 63 patterns, none of which may match an empty text"
            )
        first = reduce(or_, (fragment.first for fragment in fragments))
        class_masks = list(dict.fromkeys(nfa.by_byte))

        # A DFA state is a pair of bitmasks: the NFA positions that may come next and the patterns that just matched.
        states = [(first, 0)]
        state_ids = {(first, 0): 0}
        next_state = {}
        table = []
        for candidates, _ in states:
            matches = [candidates & class_mask for class_mask in class_masks]
            for matched in {
                matched for matched in matches if matched not in next_state
            }:
                follow_mask = reduce(
                    or_,
                    (nfa.follow[index] for index in _bits(matched)),
                    0 if anchored else first,
                )
                accept_mask = sum(
                    1 << i
                    for i, fragment in enumerate(fragments)
                    if matched & fragment.last
                )
                next_state[matched] = state_ids.setdefault(
                    (follow_mask, accept_mask), len(state_ids)
                )
                if len(state_ids) > len(states):
                    states.append((follow_mask, accept_mask))
            table.append([next_state[matched] for matched in matches])
        byte_classes = bytes(map(class_masks.index, nfa.by_byte))
        return cls(
            byte_classes,
            *_minimise(
                np.array(table), np.array([accept_mask for _, accept_mask in states])
            ),
        )

    def match_ends(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted offsets of the bytes where a match ends, and the ``accepts`` mask at each.

        The data is split into lanes that are scanned in lockstep, each from the start state. If the previous lane
        ended in a different state, the lane is rescanned from that state until it converges with its earlier scan.
        """
        padded = (data + BARRIER * (-len(data) % LANE_BYTES)).translate(
            self.byte_classes
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states = np.zeros((LANE_BYTES + 1, lanes.shape[1]), np.int32)
        for step in range(LANE_BYTES):
            states[step + 1] = table.take(states[step] * n_classes + lanes[step])
        while len(stale_lanes := 1 + np.flatnonzero(states[-1, :-1] != states[0, 1:])):
            states[0, stale_lanes] = states[-1, stale_lanes - 1]
            for step in range(LANE_BYTES):
                new_states = table.take(
                    states[step, stale_lanes] * n_classes + lanes[step, stale_lanes]
                )
                changed = new_states != states[step + 1, stale_lanes]
                states[step + 1, stale_lanes] = new_states
                if not len(stale_lanes := stale_lanes[changed]):
                    break
        steps, lane_ids = np.divmod(
            np.flatnonzero((self.accepts > 0).take(states[1:])), lanes.shape[1]
        )
        offsets = np.sort(lane_ids * LANE_BYTES + steps)
        return (
            offsets,
            self.accepts[states[1 + offsets % LANE_BYTES, offsets // LANE_BYTES]],
        )

    def walk(self, data: bytes, offsets: Iterable[int]) -> Iterator[tuple[int, bool]]:
        """Scan the bytes at ``offsets``, yielding ``(offset, is_match_end)`` until no match is in progress."""
        state = 0
        idle_state = self.transitions.item(0, self.byte_classes[BARRIER[0]])
        for offset in offsets:
            state = self.transitions.item(state, self.byte_classes[data[offset]])
            if state == idle_state:
                return
            yield offset, self.accepts.item(state) > 0


class _Fragment(NamedTuple):
    """A subpattern: whether it matches the empty string, and the bitmasks of its first and last positions."""

    nullable: bool
    first: int
    last: int


class _Positions:
    """A Glushkov NFA. Each position matches one byte, and sets of positions are stored as integer bitmasks."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.follow = []
        self.by_byte = [0] * 256

    def sequence(self, nodes: Iterable[tuple], flags: int) -> _Fragment:
        fragments = [self._node(node, flags) for node in nodes]
        return reduce(
            self._then,
            reversed(fragments) if self.backwards else fragments,
            _Fragment(True, 0, 0),
        )

    def _node(self, node: tuple, flags: int) -> _Fragment:
        match node:
            case (parser.LITERAL | parser.NOT_LITERAL | parser.IN | parser.ANY, _):
                position_bit = 1 << len(self.follow)
                self.follow.append(0)
                regex = compiler.compile(
                    parser.SubPattern(parser.State(), [node]),
                    flags & (re.IGNORECASE | re.DOTALL),
                )
                for [byte] in regex.findall(bytes(range(BARRIER[0]))):
                    self.by_byte[byte] |= position_bit
                return _Fragment(False, position_bit, position_bit)
            case (parser.SUBPATTERN, (_, add_flags, del_flags, body)):
                return self.sequence(body, (flags | add_flags) & ~del_flags)
            case (parser.BRANCH, (_, branches)):
                return _Fragment(
                    *(
                        reduce(or_, field)
                        for field in zip(*(self.sequence(b, flags) for b in branches))
                    )
                )
            case (parser.MAX_REPEAT, (min_count, max_count, body)):
                is_unbounded = max_count == parser.MAXREPEAT
                copies = [
                    self.sequence(body, flags)
                    for _ in range(max(min_count, 1) if is_unbounded else max_count)
                ]
                if is_unbounded:
                    self._then(copies[-1], copies[-1])
                copies[min_count:] = [
                    copy._replace(nullable=True) for copy in copies[min_count:]
                ]
                return reduce(self._then, copies, _Fragment(True, 0, 0))
        raise ValueError(
            f"A pattern with {node[0]} cannot be compiled into an automaton"
        )

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for index in _bits(left.last):
            self.follow[index] |= right.first
        first = left.first | (right.first if left.nullable else 0)
        last = right.last | (left.last if right.nullable else 0)
        return _Fragment(left.nullable and right.nullable, first, last)


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield (index := mask.bit_length() - 1)
        mask ^= 1 << index


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm: split state groups until each contains only equivalent states."""
    groups, n_groups = accepts, 0
    while True:
        group_ids, signatures = {}, np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == n_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        n_groups = len(group_ids)
