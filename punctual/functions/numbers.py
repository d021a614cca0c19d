"""Indicators, ratios and deterministic pseudorandom numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient, which is exact for every bigint."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide non-negative integers and round half up, using integer arithmetic so ties round exactly."""
    scale = 10**decimals
    return (
        integer_divide(numerator * (2 * scale) + denominator, denominator * 2) / scale
    )


def seeded_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the salt, seed and keys to a deterministic pseudorandom bigint.

    Unlike ``rand()``, the result is stable across row orderings and task retries. ``salt`` decorrelates
    draws that share a seed, so that sampling is independent of holdout assignment.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1), derived from ``seeded_hash``."""
    return F.shiftrightunsigned(seeded_hash(salt, seed, *keys), 11) / float(2**53)
