"""The pieces and settings in a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

# Whitespace marker used within pieces.
SPACE = "▁"

# Protobuf field numbers used here, from the public schema `sentencepiece_model.proto`.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    """Piece type, with the same enum values as the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each token id, plus the whitespace settings and the serialized model."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    unknown_surface: str
    maps_characters: bool
    adds_prefix: bool
    removes_extra_spaces: bool
    serialized: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized BPE model. Unigram, word and character models raise ``ValueError``."""
        model = _fields(serialized)
        trainer, normalizer, denormalizer = (
            _parse_settings(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
            raise ValueError("The SentencePiece model is not of the merge type")
        if (
            trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
            or denormalizer.get(_CHARACTER_MAP)
        ):
            raise ValueError(
                "The SentencePiece model must mark spaces before words, and have no denormalizer"
            )
        entries = [_parse_settings(entry) for entry in model[_PIECES]]
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, PieceType.NORMAL.value) for entry in entries],
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            removes_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, 1)),
            serialized=serialized,
        )

    def ids_of(self, *piece_types: PieceType) -> dict[str, int]:
        """Map each piece of the given types to its token id."""
        return {
            self.pieces[i]: i
            for i, piece_type in enumerate(self.kinds)
            if piece_type in piece_types
        }

    def without_normalizer(self) -> bytes:
        """Return the serialized model with normalization disabled. Appended protobuf values override earlier ones."""
        overrides = bytes(
            [
                _CHARACTER_MAP << 3 | 2,
                0,
                _DUMMY_PREFIX << 3,
                0,
                _REMOVE_EXTRA_SPACES << 3,
                0,
            ]
        )
        return (
            self.serialized + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides
        )

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the token id of its byte piece, such as ``<0x0A>``."""
        return {
            int(piece[1:-1], 16): token_id
            for piece, token_id in self.ids_of(PieceType.BYTE).items()
        }


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number. Varints become integers; the rest stay raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type in (1, 2, 5):
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        else:
            raise ValueError("The file is not a SentencePiece model")
        fields[field_number].append(value)
    return fields


def _read_varint(data: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(data)):
        value |= (data[pos] & 0x7F) << 7 * (pos - start)
        if data[pos] < 0x80:
            return value, pos + 1
    raise ValueError("The file is not a SentencePiece model")
