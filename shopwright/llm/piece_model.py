"""Load and parse SentencePiece model files."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import SparkSession

from shopwright.errors import ShopwrightError
from shopwright.sources.files import StoragePath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Protobuf field numbers and model type enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with the same enum values as the model file."""

    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id, with "▁" replaced by a space.

    Attributes:
        scores: log-probabilities in a unigram model, or merge priorities in a BPE model.
        adds_space: whether to prepend a space so that the first word is tokenized like the others.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceModel:
        """Load a model, defaulting to `DEFAULT_MODEL_FILE` in the local directory `$TOKENIZER_DIR`."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ShopwrightError(
                f"Name a SentencePiece model file, or set {TOKENIZER_DIR_ENV_VAR}."
            )
        path = (
            path
            or f"file:{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{DEFAULT_MODEL_FILE}"
        )
        return cls.parse(StoragePath(spark, path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a lossless unigram or BPE model: one with byte fallback and no text normalization."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer = dict(_iter_protobuf_fields(dict(fields).get(_NORMALIZER, b"")))
        piece_types = tuple(
            piece.get(_KIND, PieceType.NORMAL.value) for piece in pieces
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        error_conditions = {
            "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
            "normalises characters": normalizer.get(_CHARACTER_MAP),
            "removes extra white space": normalizer.get(_SQUEEZES_SPACES, True),
            "puts spaces after words": trainer.get(_SPACE_IS_SUFFIX),
            "has no byte fallback": piece_types.count(PieceType.BYTE) != 256,
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
        }
        if errors := [
            reason for reason, applies in error_conditions.items() if applies
        ]:
            raise ShopwrightError(
                f"The model is not supported: it {', '.join(errors)}."
            )
        return cls(
            tuple(piece[_TEXT].decode().replace("▁", " ") for piece in pieces),
            tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            piece_types,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            text: id_
            for id_, text in enumerate(self.texts)
            if self.kinds[id_] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, has_more = 0, 0, True
        while has_more:
            has_more, value = (
                message[offset] > 0x7F,
                value | (message[offset] & 0x7F) << shift,
            )
            offset, shift = offset + 1, shift + 7
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
