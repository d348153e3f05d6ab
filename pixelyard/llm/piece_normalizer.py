"""The unweighted first stage of the SentencePiece transducer: character normalization and space escaping."""

from __future__ import annotations

import re

import numpy as np

from pixelyard.llm.piece_model import SPACE_MARK, PieceModel

# Bit masks for a double-array trie unit: label, end-of-rule flag and leaf value.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_VALUE = 0x7FFFFFFF


class Normalizer:
    """Applies a model's character map, such as NFKC, followed by its whitespace rules."""

    def __init__(self, model: PieceModel):
        self._add_prefix = model.add_prefix
        self._collapse_spaces = model.collapse_spaces
        self._character_map = _CharacterMap(model) if model.character_map else None

    def apply(self, text: str) -> str:
        prefix = " " if text and self._add_prefix else ""
        if self._character_map:
            text = self._character_map.rewrite(text)
        if self._collapse_spaces:
            return (
                (prefix + re.sub(" +", " ", text).lstrip(" "))
                .replace(" ", SPACE_MARK)
                .rstrip(SPACE_MARK)
            )
        return (prefix + text).replace(" ", SPACE_MARK)


class _CharacterMap:
    """Normalization rules as stored in the model file: a trie over UTF-8 bytes whose leaves point to replacements."""

    def __init__(self, model: PieceModel):
        trie_bytes = int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(
            model.character_map, "<u4", trie_bytes // 4, offset=4
        )
        offsets = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._children = np.arange(len(offsets), dtype=np.uint32) ^ offsets
        self._replacements = model.character_map[4 + trie_bytes :]
        self._protected = (
            re.compile(f"(?=({model.user_pattern}))".encode())
            if model.user_pieces
            else None
        )

    def rewrite(self, text: str) -> str:
        """Apply the longest matching rule at each position, left to right, leaving user-defined pieces unchanged."""
        data = text.encode()
        rules = self._longest_rules(data)
        if self._protected:
            rules.update(
                (match.start(), (match.end(1), match[1]))
                for match in self._protected.finditer(data)
            )
        parts, cursor = [], 0
        for start, (stop, replacement) in sorted(rules.items()):
            if start >= cursor:
                parts += data[cursor:start], replacement
                cursor = stop
        return b"".join([*parts, data[cursor:]]).decode()

    def _longest_rules(self, data: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each start offset to its longest match's (stop, replacement). Trie traversal is vectorized by offset."""
        # No rule contains a NUL byte, so appending one as a sentinel terminates every traversal.
        symbols = np.frombuffer(data + b"\0", np.uint8)
        starts = np.arange(len(data))
        states = self._children[:1]
        rules = {}
        length = 0
        while len(starts):
            labels = symbols[starts + length]
            arcs = states ^ labels
            active = np.flatnonzero(
                (self._units[arcs] & _LABEL == labels) & (labels > 0)
            )
            starts = starts[active]
            arcs = arcs[active]
            length = length + 1
            states = self._children[arcs]
            matched = np.flatnonzero(self._units[arcs] & _ENDS_RULE)
            for start, offset in zip(
                starts[matched].tolist(),
                (self._units[states[matched]] & _VALUE).tolist(),
            ):
                rules[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rules
