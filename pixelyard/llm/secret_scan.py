"""Detect credentials in text using a single deterministic finite automaton (DFA) for all rules.

Each task finds match end offsets in one pass over its bytes, regardless of the number of rules. Two small DFAs per
rule then run only around those offsets to find each match's start and full extent. Matching requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixelyard.llm.automata import BARRIER, Automaton
from pixelyard.llm.batches import to_list_array, flat_bytes, text_blocks
from pixelyard.llm.columns import select_id_and_text
from pixelyard.operators.partitioning import spread

BLOCK_BYTES = 4 << 20


class Rule(NamedTuple):
    """Detection rule for one kind of secret.

    A match is reported if its ``secret`` group, or the whole match if there is no such group, is at least
    ``min_length`` bytes long.

    Prefer ``min_length`` to counted repetition: counters in different rules multiply the number of DFA states.
    """

    kind: str
    pattern: str
    min_length: int = 1


# Generic secret patterns: credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\r\n]+[A-Za-z0-9+/=]+)*"
    ),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("url_login", r"://[A-Za-z0-9._%-]+:(?P<secret>[^\s:/@]+)@", 4),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Scan each row for secrets and return its ``doc_id`` and ``spans``.

    Each span has a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive).

    Each rule finds its non-overlapping leftmost-longest matches, then drops those that are too short. Spans from
    different rules may overlap, and are ordered by start and then by rule. Null or empty text has no spans. Ids are
    passed through, so they may be null or duplicated.
    """
    scanner = _get_scanner(tuple(rules))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "spans": scanner.spans(block["text"])}
            )

    schema = "doc_id bigint, spans array<struct<kind string, start bigint, end bigint>>"
    return spread(select_id_and_text(docs)).mapInArrow(scan_partition, schema)


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


class Scanner:
    """Secret scanner that compiles a set of rules into DFAs."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.combined = Automaton.compile([rule.pattern for rule in rules])
        self._backward = [
            Automaton.compile([rule.pattern], backwards=True) for rule in rules
        ]
        self._forward = [
            Automaton.compile([rule.pattern], anchored=True) for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return the secret spans found in each text."""
        data, offsets = flat_bytes(texts, BARRIER)
        match_ends, rule_masks = self.combined.match_ends(data)
        matches = sorted(
            (start, rule_id, stop)
            for rule_id in range(len(self.rules))
            for start, stop in self._matches(
                rule_id, data, match_ends[rule_masks >> rule_id & 1 == 1].tolist()
            )
        )
        starts, rule_ids, stops = np.array(matches, np.int64).reshape(-1, 3).T
        rows = np.searchsorted(offsets, starts, side="right") - 1

        continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (offsets[rows], starts, stops)
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(pa.array(rule_ids))
        spans = pa.StructArray.from_arrays(
            [kinds, start - text_start, end - text_start], ["kind", "start", "end"]
        )
        return to_list_array(spans, np.bincount(rows, minlength=len(texts)))

    def _matches(
        self, rule_id: int, data: bytes, match_ends: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte ranges of one rule's valid matches, given the last-byte offset of every candidate match."""
        rule = self.rules[rule_id]
        backward = self._backward[rule_id]
        forward = self._forward[rule_id]
        starts, cursor = [], len(data)
        for end in reversed(match_ends):
            if end < cursor:
                for cursor, is_start in backward.walk(data, range(end, -1, -1)):
                    if is_start:
                        starts.append(cursor)

        stop = 0
        for start in reversed(starts):
            if start >= stop:
                stop = 1 + max(
                    pos
                    for pos, is_end in forward.walk(data, range(start, len(data)))
                    if is_end
                )
                match = re.fullmatch(rule.pattern.encode(), data[start:stop])
                if len(match.groupdict(b"").get("secret", match[0])) >= rule.min_length:
                    yield start, stop
