"""Load the vocabulary and options from a SentencePiece `.model` file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from wattline.errors import InvalidInputError, MissingInputError

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_MARK = "\u2581"

# Field numbers and enum values from SentencePiece's ModelProto message.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as UTF-8, with whitespace markers replaced by spaces.

    `surfaces` and `scores` are indexed by token id. Without byte fallback, all `byte_ids` are the
    unknown id. If the model normalizes text, `normalizer` holds the full serialized model, which
    contains the normalization rules.
    """

    surfaces: list[bytes]
    scores: list[float]
    pieces: dict[bytes, int]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    adds_leading_space: bool
    normalizer: bytes | None


def load_model(path: str | None = None) -> PieceModel:
    """Load a model from `path`, defaulting to `$TOKENIZER_DIR/piece_bpe_32k.model`.

    Unigram and BPE models are supported, unless they have user-defined pieces or treat whitespace
    as a suffix.
    """
    model_path = (
        Path(path)
        if path
        else Path(os.environ.get("TOKENIZER_DIR", "")) / DEFAULT_MODEL
    )
    if not model_path.is_file():
        raise MissingInputError(f"{model_path} does not exist")
    return parse_model(model_path.read_bytes())


def parse_model(data: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model. See `load_model` for supported models."""
    messages = [
        (field_number, dict(_fields(payload)))
        for field_number, payload in _fields(data)
    ]
    entries = [message for field_number, message in messages if field_number == _PIECE]
    trainer_spec, normalizer_spec = (
        dict(messages).get(field_number, {}) for field_number in (_TRAINER, _NORMALIZER)
    )
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    surfaces = [
        _decode_surface(entry[_TEXT], kind)
        for entry, kind in zip(entries, kinds, strict=True)
    ]
    pieces = {surfaces[i]: i for i, kind in enumerate(kinds) if kind == _NORMAL}
    byte_ids = {surfaces[i][0]: i for i, kind in enumerate(kinds) if kind == _BYTE}
    characters = {character.encode() for character in set(b"".join(pieces).decode())}

    checks = {
        "is neither unigram nor BPE": trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "has user-defined or unused pieces": set(kinds)
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "has pieces with unknown characters": characters - pieces.keys(),
        "moves spaces": trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normalizer_spec.get(_MARKS_SPACES, 1),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise InvalidInputError(
            f"unsupported SentencePiece model: it {', '.join(errors)}"
        )
    unknown_id = kinds.index(_UNKNOWN)
    needs_normalizer = normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
        _SQUEEZES_SPACES, 1
    )
    return PieceModel(
        surfaces=surfaces,
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        pieces=pieces,
        byte_ids=[byte_ids.get(byte, unknown_id) for byte in range(256)],
        unknown_id=unknown_id,
        is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
        adds_leading_space=bool(normalizer_spec.get(_ADDS_SPACE, 1)),
        normalizer=data if needs_normalizer else None,
    )


def _decode_surface(text: bytes, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip(b"<>"), 16)])
    if kind == _UNKNOWN:
        return "\ufffd".encode()
    return b"" if kind == _CONTROL else text.replace(SPACE_MARK.encode(), b" ")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, position + i + 1
    raise InvalidInputError("not a SentencePiece model")
