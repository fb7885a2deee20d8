"""Subword segmentation using the Viterbi algorithm over an Aho-Corasick automaton.

The automaton scans a text once. At each position its output links list the pieces that end there,
and each of them may improve the best score for that prefix.

In a unigram model a piece's score is its log-probability. A BPE model only has merge priorities,
but its encoding is the unique sequence of pieces in which every adjacent pair is *stable*: running
BPE on the pair's characters alone yields exactly those two pieces. A piece therefore scores 0 if it
forms a stable pair with the previous piece, and is disallowed otherwise.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np

from shopwright.llm.automaton import NO_PATTERN, ROOT, AhoCorasickAutomaton
from shopwright.llm.piece_model import PieceType, PieceModel
from shopwright.llm.support.arrays import GOLDEN_GAMMA, RaggedArray

# A byte-fallback piece scores this much less than the lowest-scoring normal piece.
_BYTE_PENALTY = 10.0

# Texts longer than this are too rare to benefit from the vectorized forward pass.
_MAX_LOCKSTEP_LENGTH = 64

_PAIR_SLOT_BITS = 21
_PAIR_CACHE_SIZE = 1 << 17


class Segmenter:
    """Viterbi segmenter for a unigram or BPE model."""

    def __init__(self, model: PieceModel):
        self._model = model
        pieces = model.ids_of(PieceType.NORMAL)
        byte_pieces = model.ids_of(PieceType.BYTE)
        self._automaton = AhoCorasickAutomaton(
            {text.encode(): piece for text, piece in pieces.items()}
        )
        self._byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)]
        )
        self._lengths = np.array([len(text.encode()) for text in model.texts])
        self._lengths[self._byte_ids] = 1
        self._gains = np.array(model.scores) * (not model.is_bpe)
        self._byte_gain = (
            float(self._gains[list(pieces.values())].min()) - _BYTE_PENALTY
        )

        self._priorities = {text: model.scores[piece] for text, piece in pieces.items()}
        self._is_stable = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)
        self._known_pairs = np.full(1 << _PAIR_SLOT_BITS, -1)

    def segment(self, texts: RaggedArray) -> RaggedArray:
        """Return the piece ids of each text's best segmentation. Texts must be non-empty."""
        last_pieces = self._byte_ids[texts.values]
        is_long = texts.lengths > _MAX_LOCKSTEP_LENGTH
        self._forward_together(texts, np.flatnonzero(~is_long), last_pieces)
        for start, end in zip(texts.offsets[:-1][is_long], texts.offsets[1:][is_long]):
            last_pieces[start:end] = self._forward_alone(
                texts.values[start:end].tobytes()
            )

        # Backtrack from the end of each text using pointer doubling.
        backpointers = np.arange(len(last_pieces)) - self._lengths[last_pieces]
        backpointers = np.append(
            np.where(backpointers < texts.offsets[texts.owners], -1, backpointers), -1
        )
        ends = texts.offsets[1:] - 1
        while (prev_ends := backpointers[ends]).max(initial=-1) >= 0:
            ends = np.append(ends, prev_ends[prev_ends >= 0])
            backpointers = backpointers[backpointers]
        ends.sort()
        return RaggedArray(
            last_pieces[ends].astype(np.int32), ends.searchsorted(texts.offsets)
        )

    def _forward_together(
        self, texts: RaggedArray, rows: np.ndarray, last_pieces: np.ndarray
    ) -> None:
        """Run the vectorized forward pass over the texts selected by `rows`.

        Updates `last_pieces` in place with the last piece of the best path ending at each byte.
        """
        automaton = self._automaton
        scores = np.zeros(len(last_pieces))
        rows = rows[np.argsort(texts.lengths[rows].astype(np.uint8), kind="stable")]
        lengths = texts.lengths[rows]
        starts = texts.offsets[rows]
        states = np.full(len(rows), ROOT)
        for step in range(lengths.max(initial=0)):
            positions = starts[lengths.searchsorted(step, "right") :] + step
            states = automaton.moves[states[-len(positions) :], texts.values[positions]]
            scores[positions] = (scores[positions - 1] if step else 0) + self._byte_gain
            pieces = automaton.longest[states]
            while len(active := np.flatnonzero(pieces != NO_PATTERN)):
                positions = positions[active]
                pieces = pieces[active]
                prev_ends = positions - self._lengths[pieces]
                has_prev = self._lengths[pieces] <= step
                new_scores = scores[prev_ends] * has_prev + self._gains[pieces]
                better = np.flatnonzero(new_scores > scores[positions])
                if self._model.is_bpe:
                    left_ids = np.where(
                        has_prev[better],
                        last_pieces[prev_ends[better]],
                        self._byte_ids[0],
                    )
                    better = better[self._are_stable(left_ids, pieces[better])]
                scores[positions[better]], last_pieces[positions[better]] = (
                    new_scores[better],
                    pieces[better],
                )
                pieces = automaton.output[pieces]

    def _forward_alone(self, text: bytes) -> list[int]:
        """Run the scalar version of `_forward_together` on one text and return its last pieces."""
        automaton = self._automaton
        is_bpe = self._model.is_bpe
        state = ROOT
        scores = [0.0]
        last_pieces = [self._byte_ids.item(0)]
        for byte in text:
            state = automaton.moves.item(state, byte)
            best_score = scores[-1] + self._byte_gain
            best_piece = self._byte_ids.item(byte)
            piece = automaton.longest.item(state)
            while piece != NO_PATTERN:
                prev_end = -self._lengths.item(piece)
                new_score = scores[prev_end] + self._gains.item(piece)
                if new_score > best_score and (
                    not is_bpe or self._is_stable(last_pieces[prev_end], piece)
                ):
                    best_score, best_piece = new_score, piece
                piece = automaton.output.item(piece)
            scores.append(best_score)
            last_pieces.append(best_piece)
        return last_pieces[1:]

    def _are_stable(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the stable piece pairs, using a direct-mapped cache of results."""
        pairs = left_ids * len(self._lengths) + right_ids
        slots = (
            pairs.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _PAIR_SLOT_BITS)
        ).view(np.int64)
        entries = self._known_pairs[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            results = list(
                map(
                    self._is_stable,
                    left_ids[misses].tolist(),
                    right_ids[misses].tolist(),
                )
            )
            self._known_pairs[slots[misses]] = entries[misses] = (
                pairs[misses] << 1 | results
            )
        return entries & 1 == 1

    def _survives_merging(self, *pair: int) -> bool:
        """Return whether BPE merging (by priority, leftmost first) reproduces these pieces.

        A byte-fallback piece, which also serves as the start-of-text sentinel, never merges.
        """
        model = self._model
        pieces = [
            model.texts[piece] for piece in pair if model.kinds[piece] != PieceType.BYTE
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces
