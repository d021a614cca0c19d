"""Skew-tolerant window aggregates over ordered groups of any size.

A window function processes each group in a single task. That works for a run of thirty stops, but not for
a label class, a whole schedule or a billion-row run from a faulty logger. Such groups are split into
*chunks* of consecutive rows. Each chunk is reduced to one partial aggregate, a window over those few rows
computes the value each chunk carries over from the others, and the main window then runs per chunk. The
result is identical to that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from punctual.functions.numbers import integer_divide
from punctual.session import shuffle_partitions
from punctual.sources.files import materialize

LONG_GROUP_SETTING = "spark.punctual.longGroupRows"
DEFAULT_LONG_GROUP_ROWS = 50_000

# Skew detection samples about this many rows from a group whose size is at the threshold.
_PROBE_ROWS = 100

_CHUNKS_PER_TASK = 16

_CHUNK_COLUMN = "_piece"
_ROW_ID_COLUMN = "_serial"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding rows or the whole group that can be merged from partial results.

    ``fold`` aggregates both input values and per-chunk results. ``merge`` combines the result within a
    row's chunk with the value carried over from other chunks; either may be null.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _PRECEDING_ROWS
    default: int | None = None
    keeps_last: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Apply ``fold`` to ``value`` as a window function."""
        result = self.fold(value).over(window.rowsBetween(*self.frame))
        return (
            result if self.default is None else F.coalesce(result, F.lit(self.default))
        )

    def of_piece(self, order_by: Sequence[str]) -> Column:
        """Return the per-chunk ``groupBy`` aggregate, which does not rely on input row order."""
        if self.keeps_last:
            return F.max_by(
                self.value, F.when(self.value.isNotNull(), F.struct(*order_by))
            )
        return self.fold(self.value)


def sum_before(value: Column) -> WindowAggregate:
    """Sum the preceding rows, ignoring nulls; 0 on the first row."""
    return WindowAggregate(
        value, F.sum, lambda chunk_sum, carry: chunk_sum + carry, default=0
    )


def count_before() -> WindowAggregate:
    """Count the preceding rows, giving the row's zero-based index in its group."""
    return sum_before(F.lit(1))


def min_before(value: Column) -> WindowAggregate:
    """Return the minimum over the preceding rows."""
    return WindowAggregate(value, F.min, F.least)


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum over the preceding rows."""
    return WindowAggregate(value, F.max, F.greatest)


def last_before(value: Column) -> WindowAggregate:
    """Return the last non-null value in the preceding rows."""
    return WindowAggregate(
        value, partial(F.last, ignorenulls=True), F.coalesce, keeps_last=True
    )


def previous_row(*columns: str) -> WindowAggregate:
    """Return the previous row's columns as a struct; null on the first row."""
    return last_before(F.struct(*columns))


def group_min(value: Column) -> WindowAggregate:
    """Return the minimum over the whole group."""
    return WindowAggregate(value, F.min, F.least, frame=_ALL_ROWS)


def group_max(value: Column) -> WindowAggregate:
    """Return the maximum over the whole group."""
    return WindowAggregate(value, F.max, F.greatest, frame=_ALL_ROWS)


def target_chunk_count(spark: SparkSession) -> int:
    """Return the target number of chunks: enough per task for hash partitioning to balance the load."""
    return _CHUNKS_PER_TASK * shuffle_partitions(spark)


def _with_monotonic_id(df: DataFrame) -> DataFrame:
    """Add an increasing row id that is consecutive within a partition and has gaps between partitions.

    Partitioning can change between evaluations, so the result is materialized to keep the ids stable.
    """
    return materialize(df.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id()))


def _range_sort(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned.sortWithinPartitions(*order_by)


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], chunk_id: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row index per group to already sorted rows, without shuffling them.

    ``chunk_id`` must ascend within a group, and each chunk's rows must be contiguous in one partition.
    """
    chunk_keys = [*keys, _CHUNK_COLUMN]
    with_ids = _with_monotonic_id(df.withColumn(_CHUNK_COLUMN, chunk_id))
    size = F.col("_size")
    chunk_stats = with_ids.groupBy(*chunk_keys).agg(
        F.count("*").alias("_size"), F.min(_ROW_ID_COLUMN).alias("_start")
    )
    rows_before = (
        F.sum(size).over(Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)) - size
    )
    offsets = materialize(
        chunk_stats.select(*chunk_keys, (F.col("_start") - rows_before).alias("_gap"))
    )
    return with_ids.join(offsets, chunk_keys).select(
        *df.columns, (F.col(_ROW_ID_COLUMN) - F.col("_gap")).alias(output_col)
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
    columns: Sequence[str] = ("*",),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based row index, global or per ``within`` group, using a distributed sort on ``order_by``.

    Only ``columns``, which must include ``within``, are materialized and returned with the index.
    Spark chooses the number of sort partitions unless ``num_partitions`` is given.
    """
    return number_presorted_rows(
        _range_sort(df, [*within, *order_by], num_partitions).select(*columns),
        within,
        F.spark_partition_id(),
        output_col,
    )


def scan_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add named window aggregates over groups that are known to be large. Keys must not be null.

    Rows are sorted and split into equal-sized chunks. Later ``passes`` may use columns added by earlier ones.
    """
    df = _with_monotonic_id(_range_sort(df, [*keys, *order_by]))
    chunk_size = df.count() // target_chunk_count(df.sparkSession) + 1
    df = df.withColumn(
        _CHUNK_COLUMN, integer_divide(F.col(_ROW_ID_COLUMN), chunk_size)
    ).drop(_ROW_ID_COLUMN)
    chunk_keys = [*keys, _CHUNK_COLUMN]
    across_chunks = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    within_chunk = Window.partitionBy(*chunk_keys).orderBy(*order_by)

    for aggregates in passes:
        carry_cols = {name: f"_inherited_{name}" for name in aggregates}
        partials = df.groupBy(*chunk_keys).agg(
            *[agg.of_piece(order_by).alias(name) for name, agg in aggregates.items()]
        )
        carry_df = partials.select(
            *chunk_keys,
            *[
                agg.over(F.col(name), across_chunks).alias(carry_cols[name])
                for name, agg in aggregates.items()
            ],
        )
        results = {
            name: agg.merge(agg.over(agg.value, within_chunk), F.col(carry_cols[name]))
            for name, agg in aggregates.items()
        }
        df = (
            df.join(carry_df, chunk_keys)
            .withColumns(results)
            .drop(*carry_cols.values())
        )
    return df.drop(_CHUNK_COLUMN)


def select_rows_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk_id: Column,
    positions_fn: Callable[[Column], Column],
) -> DataFrame:
    """Select the rows at a few zero-based positions in each large group, sorting only the chunks that contain them.

    ``positions_fn`` maps a group's size to an array of positions, and the output column ``index`` is the
    row's index into that array. ``chunk_id`` must be non-decreasing in ``order_by`` order.
    """
    chunk_keys = [*keys, _CHUNK_COLUMN]
    chunked = df.withColumn(_CHUNK_COLUMN, chunk_id)
    size = F.col("count")
    group_window = Window.partitionBy(*keys)
    chunk_stats = (
        chunked.groupBy(*chunk_keys)
        .count()
        .withColumns(
            {
                "_start": F.sum(size).over(group_window.orderBy(_CHUNK_COLUMN)) - size,
                "_total": F.sum(size).over(group_window),
            }
        )
    )
    position_in_chunk = F.col("_position") - F.col("_start") + 1
    targets = materialize(
        chunk_stats.select(
            "*", F.posexplode(positions_fn(F.col("_total"))).alias("index", "_position")
        )
        .filter(position_in_chunk.between(1, size))
        .select(*chunk_keys, "index", position_in_chunk.alias("_place"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*chunk_keys, "index").orderBy(*order_by)
    )
    numbered = chunked.join(targets, chunk_keys).withColumn("_number", row_number)
    return numbered.filter(F.col("_number") == F.col("_place")).select(
        *df.columns, "index"
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """A table's grouping columns and the keys of its skewed groups, those too large for a single task.

    With ``in_key_order``, rows are range-partitioned instead of hash-partitioned. That costs a sampling
    pass, but avoids a second shuffle when the result is written partitioned by its first key.
    """

    keys: Sequence[str]
    long_keys: DataFrame | None
    in_key_order: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        in_key_order: bool = False,
        limit: int | None = None,
    ) -> SkewAwareGroups:
        """Detect groups with more than about ``limit`` rows (default: ``spark.punctual.longGroupRows``).

        Sizes are estimated from a sample of the key columns. The estimate only selects a group's execution
        strategy, and both strategies give the same result for every row.
        """
        limit = limit or int(
            df.sparkSession.conf.get(LONG_GROUP_SETTING, str(DEFAULT_LONG_GROUP_ROWS))
        )
        fraction = min(1.0, _PROBE_ROWS / limit)
        sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        skewed_keys = sample_counts.filter(F.col("count") > limit * fraction).select(
            *keys
        )
        return cls(
            keys,
            None if skewed_keys.isEmpty() else materialize(skewed_keys),
            in_key_order,
        )

    def scan(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        *passes: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        """Add named window aggregates, in one shuffle for regular groups and in chunks for skewed ones."""
        if self.long_keys is None:
            return self._scan_whole(df, order_by, passes)
        regular_df = df.join(self.long_keys, list(self.keys), "left_anti")
        skewed_df = df.join(self.long_keys, list(self.keys), "left_semi")
        return self._scan_whole(regular_df, order_by, passes).unionByName(
            scan_in_chunks(skewed_df, self.keys, order_by, *passes)
        )

    def _scan_whole(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        passes: Sequence[Mapping[str, WindowAggregate]],
    ) -> DataFrame:
        if self.in_key_order:
            df = df.repartitionByRange(shuffle_partitions(df.sparkSession), *self.keys)
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        for aggregates in passes:
            df = df.withColumns(
                {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
            )
        return df
