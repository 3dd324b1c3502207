"""Parse SentencePiece model files, which are serialized Protocol Buffers messages."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# The meta symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Field numbers from the published schema, for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec respectively.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with spaces unescaped in ``text``. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its tokenization settings."""

    pieces: list[Piece]
    is_bpe: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a BPE or unigram model, raising ValueError for features that would encode or decode incorrectly."""
        model_fields = defaultdict(list)
        for field_number, value in _iter_protobuf_fields(data):
            model_fields[field_number].append(value)
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(b"".join(model_fields[field_number])))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value)) for value in model_fields[_PIECES]
        ]
        pieces = list(map(_parse_piece, entries))
        unsupported = {
            "word or character segmentation": trainer.get(_ALGORITHM, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "a character map for decoding": denormalizer.get(_CHARACTER_MAP),
            "unmarked or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "unmarked spaces in pieces": any(b" " in entry[_TEXT] for entry in entries),
            "unused pieces": any(piece.kind is PieceType.UNUSED for piece in pieces),
        }
        if features := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"Models with {' or '.join(features)} aren't supported.")
        return cls(
            pieces,
            is_bpe=trainer.get(_ALGORITHM) == _BPE,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind is piece_type
        }


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs, where the value is an int for varints and raw bytes otherwise."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
