"""Candidate splits for decision trees, and binning of feature values into compact integer codes."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.learning.quantiles import column_quantiles

MAX_BINS = 32
MAX_INDICATORS = 4096

_QUANTILES_PER_BIN = 32


class Split(NamedTuple):
    """A tree split that sends a row left if its feature is below ``threshold`` or differs from ``category``."""

    feature: str
    threshold: float | None
    null_left: bool
    category: str | None = None


def compute_threshold_splits(
    df: DataFrame,
    means: Mapping[str, float],
    max_bins: int = MAX_BINS,
    row_count: int | None = None,
) -> list[Split]:
    """Compute quantile splits for each feature in ``means``, in one pass over all ``row_count`` rows.

    By default, nulls go to the same side as the mean. A feature with nulls also gets each split with the
    opposite null direction, plus one that separates nulls from non-null values. These extra splits are
    listed later, so they are chosen only when strictly better.
    """
    feature_stats = column_quantiles(
        df,
        list(means),
        max_bins * _QUANTILES_PER_BIN,
        df.count() if row_count is None else row_count,
    )

    splits = []
    for (name, mean), (quantiles, has_nulls) in zip(means.items(), feature_stats):
        default_splits = [
            Split(name, threshold, mean < threshold)
            for threshold in _compute_thresholds(quantiles, max_bins)
        ]
        splits += default_splits
        if has_nulls and quantiles:
            splits += [
                split._replace(null_left=not split.null_left)
                for split in default_splits
            ]
            splits.append(Split(name, sys.float_info.max, null_left=False))
    return splits


def _compute_thresholds(quantiles: Sequence[float], max_bins: int) -> list[float]:
    """Return the lower bound of every bin except the first.

    A frequent value occupies only one bin. This leaves more bins for the remaining values, and those bins
    can shrink to a third of the usual size.
    """
    values, counts = np.unique(quantiles, return_counts=True)
    capped_counts = np.minimum(counts, _QUANTILES_PER_BIN)
    bin_size = max((capped_counts.sum() - 1) / max_bins, _QUANTILES_PER_BIN / 3)
    bin_indices = np.minimum(
        (capped_counts.cumsum() - capped_counts) // bin_size, max_bins - 1
    )
    return values[np.unique(bin_indices, return_index=True)[1]][1:].tolist()


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value of each column in one pass.

    Each output row holds one column's value, with the other columns null and the count in ``_rows``.
    """
    return df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("_rows")
    )


def compute_indicator_splits(
    counts_df: DataFrame, column: str, baseline: str | None, limit: int = MAX_INDICATORS
) -> list[Split]:
    """Return a split for each of a column's ``limit`` most frequent non-baseline values from ``count_categories``."""
    value = F.col(column).cast("string")
    non_baseline_df = counts_df.filter(value != baseline).select(
        value.alias("value"), "_rows"
    )
    top_values_df = non_baseline_df.orderBy(F.desc("_rows"), "value").limit(limit)
    return [Split(column, None, True, row.value) for row in top_values_df.collect()]


def cast_split_inputs(
    features: Sequence[str], categories: Sequence[str] = ()
) -> list[Column]:
    """Cast the columns to the types that ``Bins.encode`` expects."""
    return [
        F.col(name).cast("string" if name in categories else "double")
        for name in (*features, *categories)
    ]


def pack_bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into a bitset of 64-bit words."""
    bitsets = np.zeros((len(flags), flags.shape[1] // 64 + 1), np.uint64)
    packed = np.packbits(flags, axis=1)
    bitsets.view(np.uint8)[:, : packed.shape[1]] = packed
    return bitsets


class FeatureBundles:
    """Groups of features whose bin codes combine into one mixed-radix index, with at most ``limit`` cells per group.

    Each row updates one cell per group instead of one per feature. Per-feature sums are recovered at the end
    by marginalizing, at a cost that grows with the limit but not with the row count.
    """

    def __init__(self, widths: Sequence[int], limit: int) -> None:
        self._widths = widths
        self._groups = [[]]
        sizes = [1]
        for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
            candidate_groups = (
                i
                for i, size in enumerate(sizes)
                if size == 1 or size * widths[feature] <= limit
            )
            if (group := next(candidate_groups, len(sizes))) == len(sizes):
                self._groups.append([])
                sizes.append(1)
            self._groups[group].insert(0, feature)
            sizes[group] *= widths[feature]
        self._cell_type = np.min_scalar_type(max(sizes))
        self._starts = np.cumsum([0, *sizes])
        self.size = sum(sizes)

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return the cell index of every row in a block, for each group."""
        cells = np.zeros((len(self._groups), codes.shape[1]), self._cell_type)
        for group_cells, group in zip(cells, self._groups):
            for feature in group:
                group_cells *= self._widths[feature]
                group_cells += codes[feature]
        return cells

    def tally(
        self, sums: np.ndarray, nodes: np.ndarray, cells: np.ndarray, values: np.ndarray
    ) -> None:
        """Add each row's value to its cells in ``sums[node]``. ``nodes`` holds one node per row or one for all rows."""
        node_offsets = nodes * self.size
        for start, group_cells in zip(self._starts, cells):
            np.add.at(sums.ravel()[start:], node_offsets + group_cells, values)

    def histograms(self, sums: np.ndarray) -> np.ndarray:
        """Build a histogram for each row of ``sums``. No split needs the sum for code 0, so those entries stay zero."""
        offsets = np.cumsum([1, *self._widths])
        histograms = np.zeros((len(sums), offsets[-1]), sums.dtype)
        for group, group_sums in zip(
            self._groups, np.split(sums, self._starts[1:-1], axis=1)
        ):
            for feature in group:
                sums_by_code = group_sums.reshape(len(sums), self._widths[feature], -1)
                histograms[:, offsets[feature] + 1 : offsets[feature + 1]] = np.einsum(
                    "ndr->nd", sums_by_code[:, 1:]
                )
                group_sums = np.einsum("ndr->nr", sums_by_code)
        histograms[:, :1] = group_sums
        return histograms


class Bins:
    """Maps feature values to bin codes.

    The intervals between a feature's thresholds are numbered from 0, with one extra code for null.
    Categories are numbered from 1, with 0 for all other values. In both cases, the rows that a split sends
    right form a contiguous range of codes that excludes 0. A *histogram* holds a node's total, followed by
    its sum for every code of every feature.
    """

    def __init__(self, splits: Sequence[Split]) -> None:
        self.splits = list(splits)
        split_values = [
            split.threshold if split.category is None else split.category
            for split in splits
        ]
        values_by_feature = defaultdict(set)
        for split, value in zip(splits, split_values):
            values_by_feature[split.feature].add(value)
        self._marks = {
            name: sorted(values) for name, values in values_by_feature.items()
        }
        codes = {
            name: {value: code for code, value in enumerate(values, 1)}
            for name, values in self._marks.items()
        }
        feature_indices = {name: index for index, name in enumerate(values_by_feature)}
        self.widths = widths = [
            len(values) + 2 for values in values_by_feature.values()
        ]

        self._code_type = np.min_scalar_type(max(widths, default=0))
        self._column = np.array(
            [feature_indices[split.feature] for split in splits], np.intp
        )
        self._low = np.array(
            [codes[split.feature][value] for split, value in zip(splits, split_values)],
            self._code_type,
        )
        max_codes = [
            len(values_by_feature[split.feature]) + (not split.null_left)
            for split in splits
        ]
        self._high = np.where(
            [split.category is None for split in splits], max_codes, self._low
        ).astype(self._code_type)
        self._starts = np.cumsum([1, *widths])
        self.histogram_size = int(self._starts[-1])

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch as bin codes of shape (features, rows). NaN is treated as null."""
        codes = np.empty((len(self._marks), batch.num_rows), self._code_type)
        for feature_codes, (name, split_values) in zip(codes, self._marks.items()):
            if isinstance(split_values[0], str):
                feature_codes[:] = (
                    pc.index_in(batch[name], pa.array(split_values, batch[name].type))
                    .fill_null(-1)
                    .to_numpy()
                    + 1
                )
            else:
                values = batch[name].to_numpy(zero_copy_only=False)
                # With few thresholds, a linear scan is faster than binary search because it avoids branch mispredictions.
                feature_codes[:] = np.isnan(values) * feature_codes.dtype.type(
                    len(split_values) + 1
                )
                for threshold in split_values:
                    feature_codes += (values >= threshold).view(np.uint8)
        return codes

    def right_rows(self, codes: np.ndarray, split_indices: np.ndarray) -> np.ndarray:
        """Return a bitset of the rows sent right by each split in ``split_indices``."""
        values = codes.take(self._column[split_indices], axis=0)
        # Codes are unsigned, so those below the range wrap around to above it.
        values -= self._low[split_indices, None]
        return pack_bitsets(values <= (self._high - self._low)[split_indices, None])

    def right_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Return the right child's sum for each histogram and split."""
        prefix_sums = histograms.cumsum(axis=1)
        starts = self._starts[self._column]
        return prefix_sums.take(starts + self._high, axis=1) - prefix_sums.take(
            starts + self._low - 1, axis=1
        )
