"""SentencePiece encoding and decoding for DataFrames. See `segmenter` for subword segmentation."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from shopwright.llm.piece_model import PieceType, PieceModel
from shopwright.llm.segmenter import Segmenter
from shopwright.llm.support.arrays import RaggedArray, factorize, ragged_ranges
from shopwright.llm.support.tasks import Columns, with_computed_columns


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize each row's full `text` without control tokens, adding `token_ids` and `n_tokens`.

    A null text gives null ids and an empty text gives an empty array; both have 0 tokens.
    Out-of-vocabulary characters fall back to UTF-8 bytes. So does "▁", which SentencePiece would
    turn into a space; otherwise the ids match SentencePiece's. With `verify`, the ids are decoded
    in the same pass, and `round_trip` indicates whether the result equals the original text.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(model))

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer.value.encode(texts)
        columns = {
            "token_ids": ids.to_lists(nulls=texts.is_null()),
            "n_tokens": ids.lengths,
        }
        if verify:
            decoded = tokenizer.value.decode(ids)
            original = RaggedArray.of_bytes(texts)
            columns["round_trip"] = pc.equal(decoded.to_binary(), original.to_binary())
        return columns

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, "text", encode, schema)


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column; a null array gives a null text.

    Control tokens are skipped. Unknown or null ids and invalid UTF-8 bytes become U+FFFD.
    """
    tokenizer = df.sparkSession.sparkContext.broadcast(Tokenizer(model))

    def decode(token_ids: pa.Array) -> Columns:
        texts = tokenizer.value.decode(RaggedArray.of_lists(token_ids)).to_binary()
        return {"text": pc.if_else(token_ids.is_valid(), texts, None)}

    decoded = with_computed_columns(df, "token_ids", decode, "text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


class Tokenizer:
    """Encodes and decodes batches within a task. Lookup tables are built lazily."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text.

        Texts are split between any two bytes that are never adjacent in a piece, and each distinct
        chunk is segmented only once.
        """
        text_bytes = RaggedArray.of_bytes(texts)
        if self.model.adds_space:
            nonempty_starts = text_bytes.offsets[:-1][text_bytes.lengths > 0]
            prefixed_bytes = np.insert(text_bytes.values, nonempty_starts, ord(" "))
            text_bytes = RaggedArray(
                prefixed_bytes,
                text_bytes.offsets + nonempty_starts.searchsorted(text_bytes.offsets),
            )
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._separable[
            text_bytes.values[:-1] * np.uint16(256) + text_bytes.values[1:]
        ]
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_indices, unique_chunks = factorize(
            RaggedArray(text_bytes.values, boundaries).to_binary()
        )
        encoded = self._segmenter.segment(RaggedArray.of_bytes(unique_chunks))
        token_indices = ragged_ranges(
            encoded.offsets[chunk_indices], encoded.lengths[chunk_indices]
        )
        offsets = token_indices.offsets[boundaries.searchsorted(text_bytes.offsets)]
        return RaggedArray(encoded.values[token_indices.values], offsets)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self.model.texts))
        piece_indices = np.where(
            in_vocabulary, ids.values, len(self.model.texts)
        ).astype(np.int32)
        piece_bytes = RaggedArray.of_bytes(self._spellings.take(piece_indices))
        texts = RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        if not self.model.adds_space:
            return texts
        nonempty_starts = texts.offsets[:-1][texts.lengths > 0]
        leading_spaces = nonempty_starts[texts.values[nonempty_starts] == ord(" ")]
        offsets = texts.offsets - leading_spaces.searchsorted(texts.offsets)
        return RaggedArray(np.delete(texts.values, leading_spaces), offsets)

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self.model)

    @cached_property
    def _separable(self) -> np.ndarray:
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for text in self.model.ids_of(PieceType.NORMAL):
            for pair in pairwise(text.encode()):
                separable[pair] = False
        return separable.ravel()

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from piece id to bytes, with a final entry for out-of-vocabulary ids."""
        replacement = "\N{REPLACEMENT CHARACTER}".encode()

        def decode_piece(text: str, piece_type: int) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return {PieceType.CONTROL: b"", PieceType.UNKNOWN: replacement}.get(
                piece_type, text.encode()
            )

        piece_bytes = map(decode_piece, self.model.texts, self.model.kinds)
        return pa.array([*piece_bytes, replacement], pa.large_binary())
