"""Top-k inner product search within score windows, using the threshold algorithm (Fagin, Lotem and Naor 2003).

A block of rows is sorted along every dimension. Each query scans a list in descending order where its own
component is positive, and in ascending order where it is negative. Every row seen is scored in full. No unseen
row can exceed the *threshold*, the score of the values at the current scan positions. A query therefore stops
once the threshold is strictly below the k-th score in each of its windows, which guarantees no ties are missed.

Queries advance together, doubling the scan depth each round, and share the rows seen by any of them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_TILE_SCORES = 1 << 18

# float64 represents integers exactly up to this limit and is much faster to multiply than int64.
_FLOAT64_EXACT_LIMIT = 2.0**53


class Hits(NamedTuple):
    """Search hits, sorted by window, descending score and row. Windows are numbered in query-major order."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class _TopKHits:
    """Tracks the running top ``k`` hits per window and the minimum scores (``floors``) needed to qualify."""

    def __init__(self, lows: np.ndarray, k: int) -> None:
        self.floors = lows.copy()
        self.hits = Hits(*np.empty((3, 0), np.int64))
        self._k = k

    def add(self, new_hits: Hits) -> None:
        windows, rows, scores = map(np.concatenate, zip(self.hits, new_hits))
        order = np.lexsort((rows, -scores, windows))
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.hits = Hits(windows[top_k], rows[top_k], scores[top_k])
        self.floors.ravel()[windows[kth]] = scores[kth]


class SortedLists:
    """Index of integer vectors, sorted along every dimension. Inner products must fit in 64 bits."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._order = vectors.argsort(axis=0)
        self._reach = np.abs(vectors).max(axis=0).astype(float)

    def search(
        self,
        queries: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Hits:
        """Return the top ``k`` rows for each query and score window, from ``lows`` to ``highs`` inclusive.

        ``pair_filter`` takes a column vector of query indices and a 1-D array of row indices, and returns a mask
        of the allowed pairs. Ties are broken by the lowest row index.
        """
        weights = queries.astype(float)
        n_rows = len(self._vectors)
        score_bounds = np.abs(weights) @ self._reach
        is_exact = score_bounds < _FLOAT64_EXACT_LIMIT
        dtype = float if (score_bounds < _FLOAT64_EXACT_LIMIT).all() else np.int64
        tolerance = np.where(
            is_exact, 0, score_bounds * (queries.shape[1] + 2) / _FLOAT64_EXACT_LIMIT
        )

        top_k = _TopKHits(lows, k)
        seen = np.zeros(n_rows, bool)
        depth = 0
        active = np.flatnonzero((lows <= highs).any(axis=1))
        while len(active) and not seen.all():
            start, depth = depth, min(2 * depth + 1, n_rows)
            from_top = self._order[::-1][start:depth]
            from_bottom = self._order[start:depth]
            descending = weights[active] >= 0
            scanned = np.zeros(n_rows, bool)
            scanned[from_top[:, descending.any(axis=0)]] = scanned[
                from_bottom[:, ~descending.all(axis=0)]
            ] = True
            new_rows = np.flatnonzero(scanned > seen)
            seen = seen | scanned

            for rows in np.array_split(
                new_rows, len(new_rows) * len(active) // _TILE_SCORES + 1
            ):
                scores = (
                    queries[active].astype(dtype) @ self._vectors[rows].astype(dtype).T
                ).astype(np.int64)
                lower, upper = top_k.floors[active], highs[active]
                in_range = (scores >= lower.min(axis=1)[:, None]) & (
                    scores <= upper.max(axis=1)[:, None]
                )
                query, row = np.divmod(
                    np.flatnonzero(in_range & pair_filter(active[:, None], rows)),
                    max(len(rows), 1),
                )
                pair_scores = scores[query, row]
                hit, window = np.nonzero(
                    (pair_scores[:, None] >= lower[query])
                    & (pair_scores[:, None] <= upper[query])
                )
                top_k.add(
                    Hits(
                        active[query[hit]] * lows.shape[1] + window,
                        rows[row[hit]],
                        pair_scores[hit],
                    )
                )

            top, bottom = np.take_along_axis(
                self._vectors, np.stack([from_top[-1], from_bottom[-1]]), axis=0
            )
            thresholds = (weights[active] * np.where(descending, top, bottom)).sum(
                axis=1
            ) + tolerance[active]
            active = active[(thresholds[:, None] >= top_k.floors[active]).any(axis=1)]
        return top_k.hits
