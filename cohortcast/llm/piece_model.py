"""Parser for SentencePiece model files, which contain a single protobuf message."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, matching the enum values in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE = 1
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
_BPE_MODEL_TYPE = 2

# Marker that represents a space within a piece.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model, raising ``ValueError`` if it uses features the encoder does not support."""
        fields = list(_fields(Path(path).read_bytes()))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        features = {
            "an algorithm other than BPE": trainer.get(_ALGORITHM) != _BPE_MODEL_TYPE,
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "a denormaliser": denormalizer.get(_CHARACTER_MAP),
        }
        if unsupported := [name for name, present in features.items() if present]:
            raise ValueError(
                f"{path} is not supported, as it has {' and '.join(unsupported)}"
            )
        return cls(
            pieces=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] > 127:
        end += 1
    return (
        sum((byte & 127) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
