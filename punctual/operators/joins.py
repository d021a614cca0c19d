"""Join and deduplication helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

# Allow this multiple of the session's broadcast threshold, since broadcasting avoids shuffling the fact table.
_BROADCAST_THRESHOLD_MULTIPLIER = 12
# This many copies must also fit in the driver heap: a lookup table grows when hashed, and a plan has several.
_LOOKUPS_PER_HEAP = 24

_FIELD_BYTES = 8


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, scanning it to estimate its in-memory size."""
    spark = df.sparkSession
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    max_bytes = min(
        _BROADCAST_THRESHOLD_MULTIPLIER * broadcast_threshold(spark),
        heap_bytes // _LOOKUPS_PER_HEAP,
    )
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType | DateType)
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    row_bytes_expr = " + ".join(
        [str(_FIELD_BYTES * (len(df.columns) + 1)), *length_exprs]
    )
    return (
        max_bytes > 0
        and (df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0) <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``fits_broadcast``; otherwise let Spark choose the join strategy.

    Without the hint, Spark only detects that a derived table is small after it starts shuffling the other side.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a summary that was just aggregated to one row per join key.

    There is no broadcast hint because summaries grow with the data. Adaptive query execution broadcasts
    small ones and otherwise splits skewed partitions. Splitting requires both sides to come directly from
    a shuffle, which is not the case for an aggregate already partitioned by the join key. Rebalancing the
    summary, the smaller side, adds that shuffle.
    """
    return df.join(summary.hint("rebalance"), join_keys, how)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order_by`` order.

    Partial aggregation reduces duplicates before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")
