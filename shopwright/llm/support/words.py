"""Vectorized whitespace tokenization for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopwright.llm.support.arrays import RaggedArray, factorize, lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte offsets into the batch."""

    texts: RaggedArray
    in_word: np.ndarray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        text_bytes = RaggedArray.of_bytes(texts)
        in_word = (text_bytes.values != 0x20) & (
            text_bytes.values - np.uint8(0x09) > 0x0D - 0x09
        )
        # Entry i is true if bytes i - 1 and i belong to the same word.
        same_word = np.zeros(len(in_word) + 1, bool)
        same_word[1:-1] = in_word[1:] & in_word[:-1]
        same_word[text_bytes.offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
        return cls(
            text_bytes,
            in_word,
            RaggedArray(starts, starts.searchsorted(text_bytes.offsets)),
            ends,
        )

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Return each text's word ids and the vocabulary that they index."""
        word_bytes = RaggedArray(
            self.texts.values[self.in_word],
            lengths_to_offsets(self.ends - self.starts.values),
        )
        ids, vocabulary = factorize(word_bytes.to_binary())
        return RaggedArray(ids, self.starts.offsets), vocabulary
