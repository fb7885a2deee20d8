"""Spherical-cap filters whose directions form a random product code.

A filter matches the unit vectors whose inner product with its direction meets a threshold, so
similar vectors tend to share a filter. The coordinates are split into blocks, each with a small
random codebook, and a direction concatenates one codeword per block. The few filters that match a
vector can then be enumerated without scanning the billions that do not (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np

from shopwright.llm.support.arrays import RaggedArray, lengths_to_offsets, ragged_ranges

MIN_WIDTH = 64

_MAX_CODEWORDS = 1024
_ROTATIONS = 3
_TRIAL_PAIRS = 1000
_LIST_GROWTH = 1.4
# With a single global threshold, filter lists vary 1000x in length and the long ones dominate cost.
_THRESHOLD_QUANTILE = 0.8
_ROUNDING = 1e-6


def padded_width(dimensions: int) -> int:
    """Return the power of two that vectors are padded to before they are rotated."""
    return max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())


@dataclass(frozen=True)
class ProductCode:
    """Locality-sensitive filters for vectors of a given padded width.

    Attributes:
        signs: the random signs of a rotation that spreads any vector evenly over the blocks.
        blocks: one codebook per block, with a codeword per column. Full directions have unit norm.
        threshold: the minimum inner product for a vector to match a filter.
        least_filters: the minimum filters per vector. Vectors with fewer get a lower threshold.
    """

    signs: np.ndarray
    blocks: list[np.ndarray]
    threshold: float = 1.0
    least_filters: int = 8

    @classmethod
    def design(
        cls, width: int, num_filters: float, cosine: float, recall: float
    ) -> ProductCode:
        """Generate a deterministic pseudorandom code with at least `num_filters` directions.

        The threshold is lowered until a fraction `recall` of simulated pairs with exactly this
        cosine similarity share a filter. More similar pairs have higher recall.
        """
        rng = np.random.default_rng(width)
        num_blocks = max(2, ceil(log(num_filters, _MAX_CODEWORDS)))
        codewords = rng.standard_normal(
            (width, ceil(num_filters ** (1 / num_blocks))), np.float32
        )
        blocks = [
            _l2_normalize(part.T).T / num_blocks**0.5
            for part in np.array_split(codewords, num_blocks)
        ]
        code = cls(rng.choice(np.float32([-1, 1]), (_ROTATIONS, width)), blocks)

        left, noise = _l2_normalize(
            rng.standard_normal((2, _TRIAL_PAIRS, width), np.float32)
        )
        noise = _l2_normalize(
            noise - left * np.sum(left * noise, axis=1, keepdims=True)
        )
        right = cosine * left + (1 - cosine**2) ** 0.5 * noise
        scores = code.block_scores(left)
        while True:
            list_size = ceil(code.least_filters * _LIST_GROWTH)
            threshold = float(
                np.quantile(_nth_best_score(scores, list_size), _THRESHOLD_QUANTILE)
            )
            code = replace(code, threshold=threshold, least_filters=list_size)
            if code._share_meeting(left, right) >= recall:
                return code

    def block_scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the inner products of the rotated unit vectors with each block's codewords."""
        rotated = np.zeros((len(vectors), self.signs.shape[1]), np.float32)
        rotated[:, : vectors.shape[1]] = vectors
        for signs in self.signs:
            rotated = _hadamard_transform(rotated * signs)
        subvectors = np.array_split(rotated, len(self.blocks), axis=1)
        return [
            subvector @ codebook for subvector, codebook in zip(subvectors, self.blocks)
        ]

    def filters_of(self, vectors: np.ndarray) -> RaggedArray:
        """Return the sorted IDs of all filters that each unit vector matches.

        Candidates are extended block by block and pruned once even the best codewords of the
        remaining blocks cannot bring their score up to the threshold.
        """
        scores = self.block_scores(vectors)
        max_scores = [block.max(axis=1) for block in scores]
        vector_ids = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        thresholds = np.minimum(
            self.threshold, _nth_best_score(scores, self.least_filters)
        )
        slack = max_slack = sum(max_scores) - thresholds + _ROUNDING
        for block, block_max in zip(scores, max_scores):
            losses = block_max[:, None] - block
            rows, codewords = np.nonzero(losses <= max_slack[:, None])
            counts = np.bincount(rows, minlength=len(vectors))
            candidates = ragged_ranges(
                lengths_to_offsets(counts)[vector_ids], counts[vector_ids]
            )
            remaining = (
                slack[candidates.owners] - losses[rows, codewords][candidates.values]
            )
            parents = candidates.owners[remaining >= 0]
            selected = codewords[candidates.values[remaining >= 0]]
            vector_ids = vector_ids[parents]
            slack = remaining[remaining >= 0]
            filter_ids = filter_ids[parents] * block.shape[1] + selected
        return RaggedArray(
            filter_ids,
            lengths_to_offsets(np.bincount(vector_ids, minlength=len(vectors))),
        )

    def _share_meeting(
        self, left_vectors: np.ndarray, right_vectors: np.ndarray
    ) -> float:
        pairs = zip(self.filters_of(left_vectors), self.filters_of(right_vectors))
        return np.mean(
            [not set(left.tolist()).isdisjoint(right.tolist()) for left, right in pairs]
        )


def _nth_best_score(scores: list[np.ndarray], rank: int) -> np.ndarray:
    """Return each vector's `rank`-th largest inner product over all directions."""
    top_scores = np.zeros((len(scores[0]), 1), np.float32)
    for block in scores:
        block = -np.sort(-block, axis=1)[:, :rank]
        # The sum of the i-th and j-th best scores has a rank of at least i * j.
        min_ranks = np.outer(
            np.arange(top_scores.shape[1]) + 1, np.arange(block.shape[1]) + 1
        )
        prefixes, codewords = np.nonzero(min_ranks <= rank)
        top_scores = -np.sort(-top_scores[:, prefixes] - block[:, codewords], axis=1)[
            :, :rank
        ]
    return top_scores[:, -1]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row."""
    width = vectors.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.concatenate([even + odd, even - odd], axis=1)
    return vectors / np.float32(width**0.5)
