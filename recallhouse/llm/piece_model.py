"""SentencePiece model loading, text normalization and id decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from recallhouse.llm.arrays import Ragged

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

_SPACE_MARK = "\u2581"
_UNKNOWN_TEXT = " \u2047 "
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {NORMAL: piece.replace(_SPACE_MARK, " "), UNKNOWN: _UNKNOWN_TEXT}
        .get(kind, "")
        .encode()
    )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with each piece's UTF-8 surface form, score and type, indexed by id."""

    surfaces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray
    algorithm: int
    leading_space: bool
    normalizing_file: (
        bytes | None
    )  # Serialized model, if normalization does more than add a space

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        model_proto = Path(path).read_bytes()
        fields = list(_fields(model_proto))
        pieces = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        kinds = np.array([piece.get(3, NORMAL) for piece in pieces], np.int8)
        algorithm = trainer_spec.get(3, UNIGRAM)
        space_is_suffix = trainer_spec.get(24)
        all_kinds_supported = np.isin(kinds, (NORMAL, UNKNOWN, CONTROL, BYTE)).all()
        if (
            algorithm not in (UNIGRAM, BPE)
            or space_is_suffix
            or not all_kinds_supported
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        character_map = normalizer_spec.get(2)
        remove_extra_whitespaces = normalizer_spec.get(4, True)
        return cls(
            surfaces=[
                _decode_piece(piece[1].decode(), piece.get(3, NORMAL))
                for piece in pieces
            ],
            scores=np.array(
                [struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces]
            ),
            kinds=kinds,
            algorithm=algorithm,
            leading_space=bool(normalizer_spec.get(3, True)),
            normalizing_file=(
                model_proto if character_map or remove_extra_whitespaces else None
            ),
        )

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.normalizing_file)

    @cached_property
    def _surface_table(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    def normalize(self, text: str) -> str:
        """Normalize text for encoding, using plain spaces in place of the model's space marker."""
        if self.normalizing_file:
            text = self._normalizer.normalize(text)
        elif text and self.leading_space:
            text = " " + text
        return text.replace(_SPACE_MARK, " ")

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text. Control ids are skipped, and each invalid byte becomes U+FFFD."""
        ids = ids[self.kinds[ids] != CONTROL]
        data = Ragged.of_bytes(self._surface_table.take(ids)).values.tobytes()
        if self.leading_space and len(ids) and self.kinds[ids[0]] == NORMAL:
            data = data.removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )
