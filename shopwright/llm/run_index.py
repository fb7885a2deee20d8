"""A run-length compressed Burrows-Wheeler transform (BWT) index over one block of text.

The BWT of a repetitive text has few runs of equal symbols. Sampling the suffix array only at the
ends of these runs is enough to compute matching statistics for every position in the text
(Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space", 2020; Bannai, Gagie and I, "Refining the r-index", 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shopwright.llm.support.arrays import (
    mark_run_starts,
    sliding_uint64_view,
    lengths_to_offsets,
)

# The text is split into lanes of this length, and each step is vectorized across all lanes.
_LANE = 128
_FIRST_BYTES = 4


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of the bytes by prefix doubling, including the empty suffix."""
    size = len(text) + 1
    suffixes = np.arange(size)
    rows = np.arange(size)
    ranks = np.zeros(size, np.int64)
    # A suffix shorter than the initial prefix sorts before those that continue with zero bytes.
    prefixes = np.append(
        sliding_uint64_view(text, ">") >> np.uint64(64 - 8 * _FIRST_BYTES), np.uint64(0)
    )
    keys = prefixes.astype(np.int64) << 3 | np.minimum(
        len(text) - suffixes, _FIRST_BYTES
    )
    tied, prefix_length = suffixes, _FIRST_BYTES
    while len(rows):
        keys, tied = _sort_by_key(keys, tied, size)
        suffixes[rows] = tied
        is_group_start = mark_run_starts(keys)
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        group_ids = np.cumsum(is_group_start[is_tied])
        rows, tied = rows[is_tied], tied[is_tied]
        keys = group_ids * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes


@dataclass(frozen=True)
class RunLengthIndex:
    """The run-length encoded BWT of a text, with one row per suffix in sorted order.

    Attributes:
        run_starts: the first row of each run.
        start_bits, starts_before: a bitvector of run starts, and its rank before each 64-bit word.
        destinations: the LF mapping of each run's first row (row of the suffix one byte earlier).
        earlier_ends: for each run, the suffix array sample at the end of the previous run of the
            same symbol, or of the last run of the next smaller symbol.
        lane_rows, lane_pointers: each lane's starting row, and the suffix in the preceding row.
    """

    text: np.ndarray
    run_starts: np.ndarray
    start_bits: np.ndarray
    starts_before: np.ndarray
    destinations: np.ndarray
    earlier_ends: np.ndarray
    lane_rows: np.ndarray
    lane_pointers: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> RunLengthIndex:
        suffixes = build_suffix_array(text)
        size = len(suffixes)
        bwt = np.append(np.int16(-1), text)[suffixes]
        is_start = np.append(mark_run_starts(bwt), np.zeros(-size % 64, bool))
        starts = np.flatnonzero(is_start)
        bits = np.packbits(is_start, bitorder="little").view("<u8")
        runs = starts, bits, lengths_to_offsets(np.bitwise_count(bits))
        lengths = np.diff(starts, append=size)
        symbol_order = np.argsort(bwt[starts], kind="stable")
        lf_mapping = np.empty_like(starts)
        prev_run_samples = np.empty_like(starts)
        lf_mapping[symbol_order] = lengths_to_offsets(lengths[symbol_order])[:-1]
        prev_run_samples[symbol_order] = suffixes[starts + lengths - 1][
            np.roll(symbol_order, 1)
        ]

        ranks = np.empty_like(suffixes)
        ranks[suffixes] = np.arange(size)
        lane_rows = ranks[np.arange(_LANE, size + _LANE, _LANE) % size]
        return cls(
            text,
            *runs,
            lf_mapping,
            prev_run_samples,
            lane_rows,
            suffixes[lane_rows - 1],
        )

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match for each suffix among all lexicographically smaller suffixes.

        Returns each match's start position and its length, capped at `max_length`. All occurrences
        of a string are therefore linked by matches at least as long as that string.
        """
        pointers = self._stream_pointers()
        # A match is one byte longer than the next, unless the pointer jumps or the match is empty.
        needs_comparison = np.append(pointers[1:] != pointers[:-1] + 1, True)
        needs_comparison |= np.append(self.text, np.int16(-1))[pointers] != self.text
        positions = np.flatnonzero(needs_comparison)
        ends = positions + self._common_lengths(
            positions, pointers[positions], max_length
        )
        lengths = np.repeat(ends, np.diff(positions, prepend=-1)) - np.arange(
            len(pointers)
        )
        return pointers, np.minimum(lengths, max_length)

    def _stream_pointers(self) -> np.ndarray:
        """Compute match pointers backwards, extending within runs and using samples at run starts."""
        rows = self.lane_rows
        pointers = self.lane_pointers
        pointers_by_step = np.empty((_LANE, len(rows)), np.int64)
        for step in reversed(range(_LANE)):
            prefix_bits = self.start_bits[rows >> 6] << (~rows & 63).view(np.uint64)
            runs = self.starts_before[rows >> 6] + np.bitwise_count(prefix_bits) - 1
            run_offsets = rows - self.run_starts[runs]
            pointers_by_step[step] = pointers = (
                np.where(run_offsets, pointers, self.earlier_ends[runs]) - 1
            )
            rows = self.destinations[runs] + run_offsets
        return pointers_by_step.T.ravel()[: len(self.text)] % (len(self.text) + 1)

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        words64 = sliding_uint64_view(self.text)
        limits = np.minimum(len(self.text) - np.maximum(left, right), max_length)
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, max_length, 8):
            active = active[limits[active] > offset]
            diff_bits = words64[left[active] + offset] ^ words64[right[active] + offset]
            lengths[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[diff_bits == 0]
        return np.minimum(lengths, limits)


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort values (all below `upper_bound`) by key. Packing pairs into one integer is 2x faster."""
    value_bits = upper_bound.bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
