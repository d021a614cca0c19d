"""Deterministic sampling. Results depend only on the seed and the keys, not on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.numbers import SEED, seeded_hash, seeded_uniform


def sample_by_key(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep all rows for a random ``fraction`` of the keys, using a filter that needs no shuffle."""
    return df.filter(seeded_uniform("group sample", seed, key) < fraction)


def sample_exact_size(
    df: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly, or all rows if there are fewer. ``key`` must be unique.

    The sample is the rows with the lowest seeded hashes. A plain top-k would send ``size`` rows from
    every input partition to one task. A histogram of the hashes' bit lengths first gives an upper bound
    on the selected hashes, which prunes the input to about twice ``size`` candidates in total.
    """
    key_hash = F.shiftrightunsigned(seeded_hash("row sample", seed, key), 1)
    log2_bucket = F.floor(F.log2(key_hash + 1.0))
    cumulative_count, max_bucket = 0, 0
    for max_bucket, count in sorted(df.groupBy(log2_bucket).count().collect()):
        cumulative_count += count
        if cumulative_count >= size:
            break
    return df.filter(log2_bucket <= max_bucket).orderBy(key_hash, key).limit(size)
