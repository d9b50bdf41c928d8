"""Exact integer quantiles, computed from the cumulative counts of distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.operators.distribution import broadcast_if_small
from presslens.operators.ordering import integer_range_buckets, with_running_aggregates
from presslens.sources.storage import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the ``count`` of each distinct combination of ``columns``, materialized for reuse."""
    return materialize(df.groupBy(*columns).count())


def quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    interpolate: bool = False,
) -> DataFrame:
    """Compute quantiles from :func:`value_counts`, with one row per group and one column per probability.

    Quantile q lies at position (n - 1) * q of the n sorted 32-bit values. Fractional positions are
    rounded half up unless ``interpolate`` is set. Groups with only null values are omitted.
    """
    frequencies = (
        counts.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.sum("count").alias("count"))
    )
    group_sizes = broadcast_if_small(
        frequencies.groupBy(*group_cols).agg(F.sum("count").alias("n"))
    )
    cumulative = with_running_aggregates(
        frequencies,
        group_cols,
        integer_range_buckets(value_col, 32),
        value_col,
        {"n_up_to": F.col("count")},
    )

    def value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col("n_up_to") > position, F.col(value_col).cast("bigint"))
        )

    def compute_quantile(q: float) -> Column:
        position = (F.col("n") - 1) * q
        if not interpolate:
            return value_at(F.floor(position + 0.5))
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    grouped = cumulative.join(group_sizes, list(group_cols)).groupBy(*group_cols, "n")
    return grouped.agg(
        *(compute_quantile(q).alias(name) for name, q in probabilities.items())
    ).drop("n")
