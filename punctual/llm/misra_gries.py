"""A mergeable heavy-hitters summary of a stream (Misra and Gries 1982; Agarwal et al. 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class Summary(NamedTuple):
    """Approximate key counts. A key's true count exceeds the sum of its counters by at most ``error``."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def possibly_frequent(self, threshold: int) -> np.ndarray:
        """Return the keys whose count may reach ``threshold``, with no false negatives if ``error < threshold``."""
        return self.keys[self.counts + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return the number of counters needed to keep the error below ``threshold`` for ``total_count`` items."""
    return total_count // threshold + 1


def merge(summaries: Sequence[Summary], capacity: int) -> Summary:
    """Sum the counters by key, then decrement them all until at most ``capacity`` remain.

    Each unit decrement reduces their sum by more than ``capacity``, so for any merge tree the error stays
    below the total count divided by the capacity.
    """
    keys = np.concatenate([summary.keys for summary in summaries])
    order = keys.argsort()
    keys, is_group_start = keys[order], np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    counts = np.concatenate([summary.counts for summary in summaries], dtype=np.int64)[
        order
    ]
    keys = keys[is_group_start]
    counts = np.add.reduceat(counts, np.flatnonzero(is_group_start))
    decrement = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    keep_mask = counts > decrement
    return Summary(
        keys[keep_mask],
        counts[keep_mask] - decrement,
        decrement + sum(summary.error for summary in summaries),
    )


def merge_stream(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge one or more summaries, buffering only about ``3 * capacity`` counters at a time."""
    buffer, num_counters = [], 0
    for summary in summaries:
        buffer.append(summary)
        if (num_counters := num_counters + len(summary.keys)) > 3 * capacity:
            buffer = [merge(buffer, capacity)]
            num_counters = len(buffer[0].keys)
    return merge(buffer, capacity)
