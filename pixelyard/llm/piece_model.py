"""Parser for SentencePiece model files."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

SPACE_MARK = "\u2581"
UNKNOWN_SURFACE = " \u2047 "

# Field numbers and enum values of the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram vocabulary and its normalizer settings. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    add_prefix: bool = True
    collapse_spaces: bool = False
    byte_fallback: bool = True
    character_map: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. Raise ``ValueError`` on unsupported features rather than encode incorrectly."""
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_id, b"")))
            for field_id in (_TRAINER, _NORMALIZER)
        )
        entries = (
            dict(_fields(value)) for field_id, value in fields if field_id == _PIECES
        )
        pieces = tuple(
            Piece(
                entry[_PIECE_TEXT].decode(),
                entry.get(_PIECE_SCORE, 0.0),
                entry.get(_PIECE_KIND, NORMAL),
            )
            for entry in entries
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "a type other than BPE or unigram": model_type not in (_UNIGRAM, _BPE),
            "trailing or unmarked spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True),
            "runs of unmarked spaces in a piece": any(
                "  " in piece.text for piece in pieces
            ),
            "unused pieces": any(piece.kind == UNUSED for piece in pieces),
        }
        if errors := [
            feature for feature, is_present in unsupported.items() if is_present
        ]:
            raise ValueError(
                f"Cannot compile a SentencePiece model with {', '.join(errors)}"
            )
        flags = (
            bool(normalizer.get(field_id, True))
            for field_id in (_ADD_PREFIX, _COLLAPSE_SPACES)
        )
        byte_fallback = bool(trainer.get(_BYTE_FALLBACK))
        character_map = normalizer.get(_CHARACTER_MAP, b"")
        return cls(pieces, model_type == _BPE, *flags, byte_fallback, character_map)

    @property
    def user_pieces(self) -> dict[str, int]:
        """Mapping from text to id for user-defined pieces, such as chat turn markers."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == USER_DEFINED
        }

    @property
    def user_pattern(self) -> str:
        """Regex that matches the longest user-defined piece at a given position."""
        return "|".join(map(re.escape, sorted(self.user_pieces, key=len, reverse=True)))


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, decoding 32-bit fields as floats."""
    stream = BytesIO(message)

    def read_varint() -> int:
        [byte] = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_id, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_id, read_varint()
        elif wire_type == 2:
            yield field_id, stream.read(read_varint())
        elif wire_type == 5:
            yield field_id, struct.unpack("<f", stream.read(4))[0]
        else:
            raise ValueError("Not a SentencePiece model file")
