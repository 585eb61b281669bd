"""Parse SentencePiece model files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_VARINT, _DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE model. `surfaces` holds the UTF-8 surface form of each token id."""

    definition: bytes
    is_bpe: bool
    adds_space: bool
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]


def load_piece_model(path: str) -> SentencePieceModel:
    """Load a model from a file on the driver. The model is shipped to tasks, so executors do not need the file.

    Raises ValueError if the model cannot be applied word by word: it has an unsupported type, user-defined or
    unused pieces, or pieces that cross word boundaries.
    """
    model_proto = Path(path).read_bytes()
    sections: dict[int, list[bytes]] = {_PIECES: [], _TRAINER: [], _NORMALIZER: []}
    for number, value in _fields(model_proto):
        sections.setdefault(number, []).append(value)
    trainer_spec, normalizer_spec = (
        dict(_fields(b"".join(sections[number]))) for number in (_TRAINER, _NORMALIZER)
    )
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")

    scores = {}
    ids = {}
    byte_ids = {}
    unknown_id = 0
    surfaces = []
    for number, entry in enumerate(dict(_fields(entry)) for entry in sections[_PIECES]):
        piece = entry[_PIECE_TEXT].decode()
        piece_type = entry.get(_PIECE_TYPE, _NORMAL)
        if piece_type == _NORMAL and SPACE_MARK not in piece.lstrip(SPACE_MARK):
            scores[piece], ids[piece] = (
                np.frombuffer(entry.get(_PIECE_SCORE, bytes(4)), "<f4").item(),
                number,
            )
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes([int(piece.strip("<>"), 16)]))
            byte_ids[surfaces[-1][0]] = number
        elif piece_type == _UNKNOWN:
            unknown_id = number
            surfaces.append(_UNKNOWN_SURFACE.encode())
        elif piece_type == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"{path} cannot be applied word by word, because of its piece {piece!r}"
            )
    add_dummy_prefix = bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True))
    return SentencePieceModel(
        model_proto,
        model_type == _BPE,
        add_dummy_prefix,
        scores,
        ids,
        byte_ids,
        unknown_id,
        surfaces,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == _DELIMITED
                else (_FIXED_WIDTHS[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
