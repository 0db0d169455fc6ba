"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import posixpath
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.files import Folder

SPACE_MARK = "▁"

# Field numbers and enum values of the model file's protobuf messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Pieces use plain spaces in place of ``SPACE_MARK``."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    end_id: int
    leading_space: bool


def read_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a ``.model`` file from any file system that Spark can access."""
    directory, filename = posixpath.split(path)
    return parse_piece_model(Folder(spark, directory or ".").read_bytes(filename))


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a serialized model, requiring BPE with byte fallback and no text normalization."""
    fields = list(_iter_proto_fields(content))
    trainer, normalizer = (
        dict(_iter_proto_fields(dict(fields)[field_number]))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    if trainer.get(_MODEL_TYPE) != _BPE or trainer.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            "only BPE models whose pieces start with their space are supported"
        )
    normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
        _SQUEEZE_SPACES, 1
    )
    if normalizes_text or not normalizer.get(_ESCAPE_SPACES, 1):
        raise ValueError(
            "only models that leave characters and spaces as they are are supported"
        )

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    pieces = (
        dict(_iter_proto_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    for piece_id, piece in enumerate(pieces):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text], (scores[text],) = piece_id, struct.unpack(
                "<f", piece.get(_SCORE, bytes(4))
            )
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif piece_type == _UNKNOWN:
            surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
        elif piece_type == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"user-defined and unused pieces such as {text!r} are not supported"
            )
    if len(byte_ids) != 256:
        raise ValueError("only models with byte fallback are supported")
    ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
    leading_space = bool(normalizer.get(_DUMMY_PREFIX, 1))
    return PieceModel(
        ids, scores, ordered_byte_ids, surfaces, trainer.get(_END_ID, 2), leading_space
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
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
                else (4 if wire_type == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] - 128) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
