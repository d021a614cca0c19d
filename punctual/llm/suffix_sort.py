"""Kernels for finding duplicate windows: minimizer bucketing and depth-limited suffix sorting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from punctual.llm.arrays import GOLDEN_RATIO_64, uint64_windows, concat_ranges

_BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Periodic text has the same anchor throughout and is split into runs of this many windows. The value has many
# small divisors, so those runs tend to be identical and are sorted only once.
_MAX_RUN_LENGTH = 840


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor (minimizer), whose hash is the ``bucket``.

    ``start`` and ``end`` are byte offsets into the text at index ``text``. Two windows in the same run can be
    equal only if the anchor occurs more than once in that run, as flagged by ``recurs``.
    """

    text: np.ndarray
    bucket: np.ndarray
    start: np.ndarray
    end: np.ndarray
    recurs: np.ndarray


class MinimizerScheme:
    """Buckets each window by its anchor (minimizer), the ``anchor_length``-byte substring with the smallest hash.

    The anchor depends only on the window's content, so equal windows always share a bucket. Adjacent
    windows usually do too, and can be shuffled as a single run.
    """

    def __init__(self, width: int, anchor_length: int) -> None:
        self._width, self._anchor = width, anchor_length
        size = _BLOCK_WINDOWS + width
        self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
        self._inverse_powers = (
            np.cumprod(np.full(size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64))
            * GOLDEN_RATIO_64
        )

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> MinimizerRuns:
        """Split the texts into runs that cover every window exactly once."""
        blocks = [
            self._block_runs(data, offsets, pos)
            for pos in range(0, len(data) - self._width + 1, _BLOCK_WINDOWS)
        ]
        empty = np.zeros(0, np.int64)
        text_idx, bucket, first, n_windows, recurs = map(
            np.concatenate, zip((empty, empty, empty, empty, empty > 0), *blocks)
        )
        n_chunks = -(-n_windows // _MAX_RUN_LENGTH)
        run_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_offsets = (
            concat_ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_RUN_LENGTH
        )
        start = first[run_idx] - offsets[text_idx[run_idx]] + chunk_offsets
        end = (
            start
            + np.minimum(n_windows[run_idx] - chunk_offsets, _MAX_RUN_LENGTH)
            + self._width
            - 1
        )
        return MinimizerRuns(
            text_idx[run_idx], bucket[run_idx], start, end, recurs[run_idx]
        )

    def _rolling_hashes(self, block: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=sums[1:])
        return (sums[self._anchor :] - sums[: -self._anchor]) * self._inverse_powers[
            : len(sums) - self._anchor
        ]

    def _block_runs(
        self, data: np.ndarray, offsets: np.ndarray, block_start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, bucket, first window, window count and recurrence flag of each run in a block."""
        hashes = self._rolling_hashes(
            data[block_start : block_start + _BLOCK_WINDOWS + self._width - 1]
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed_keys, self._width - self._anchor + 1)

        text_bounds = np.concatenate([offsets, offsets - self._width + 1]) - block_start
        is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
        is_boundary[
            text_bounds[(text_bounds >= 0) & (text_bounds < len(minimizers))]
        ] = True
        splits = np.flatnonzero(is_boundary)
        anchor_pos = (minimizers[splits] & _POSITION_MASK).view(np.int64)
        bucket = hashes[anchor_pos].view(np.int64)
        text_idx = np.searchsorted(offsets, block_start + splits, "right") - 1
        text_idx[block_start + splits + self._width > offsets[text_idx + 1]] = -1

        first = np.flatnonzero(
            np.append(
                True, (text_idx[1:] != text_idx[:-1]) | (bucket[1:] != bucket[:-1])
            )
        )
        last = np.append(first[1:], len(splits)) - 1
        n_windows = np.diff(splits[first], append=len(minimizers))
        columns = (
            text_idx[first],
            bucket[first],
            block_start + splits[first],
            n_windows,
            anchor_pos[first] != anchor_pos[last],
        )
        return tuple(column[text_idx[first] >= 0] for column in columns)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return the offsets in ``data`` of suffixes that share their first ``depth`` bytes with another in their group.

    ``is_group_start`` marks the first suffix of each group. This is a most-significant-digit radix sort with
    8-byte digits. Each pass sorts and splits only the groups whose next digits differ, then drops singleton
    groups. The last digit may overlap the previous one.
    """
    words = uint64_windows(data).byteswap()
    suffixes = suffixes.copy()
    is_group_start = is_group_start.copy()
    if depth < 8:
        words >>= 64 - 8 * depth
    for offset in range(0, depth, 8):
        digits = words[max(0, min(offset, depth - 8)) :][suffixes]
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) > is_group_start[1:])
        if len(mismatches):
            bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
            groups = np.searchsorted(bounds, mismatches, "right") - 1
            groups = groups[np.append(True, groups[1:] != groups[:-1])]
            sizes = bounds[groups + 1] - bounds[groups]
            members = concat_ranges(bounds[groups], sizes)
            order = members[_argsort_within_groups(digits[members], sizes)]
            suffixes[members], sorted_digits = suffixes[order], digits[order]
            is_group_start[members[1:]] |= sorted_digits[1:] != sorted_digits[:-1]
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return suffixes


def _argsort_within_groups(digits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices that sort each consecutive group. Two single-key sorts are faster than one two-key sort."""
    digit_order = np.argsort(digits)
    group_ids = np.repeat(np.arange(len(sizes)), sizes)[digit_order]
    return digit_order[np.sort(group_ids << 32 | np.arange(len(digits))) & 0xFFFFFFFF]
