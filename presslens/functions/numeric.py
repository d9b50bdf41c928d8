"""Safe arithmetic for dirty numeric data, and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Cast to double, returning null for NaN or infinite values."""
    return F.when(F.abs(value) < float("inf"), value.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a zero denominator, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def draw(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key to a deterministic pseudo-random 64-bit integer.

    Unlike ``rand()``, the result is stable across row ordering, partitioning and recomputation.
    Distinct integer keys never collide. ``salt`` makes values that share a seed independent.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def seeded_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return the hash from :func:`draw` scaled to the interval [0, 1)."""
    return F.shiftrightunsigned(draw(key, seed, salt), 11) / float(1 << 53)
