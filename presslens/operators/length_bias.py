"""Cumulative fake rate as a function of text length.

Inputs must have non-null ``length`` and ``isfake`` columns. Outputs have ``max_length`` and the
cumulative ``n_articles``, ``n_fake`` and ``fake_share`` up to that point.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.numeric import ratio
from presslens.operators.ordering import (
    integer_range_buckets,
    with_running_aggregates,
    with_global_row_number,
)
from presslens.sources.storage import materialize


def rate_by_length(texts: DataFrame) -> DataFrame:
    """Return the cumulative fake rate at each distinct length."""
    counts = texts.groupBy(F.col("length").alias("max_length")).agg(*_counts())
    return _cumulative_rates(counts, "max_length").select(
        F.col("max_length").cast("bigint"), "n_articles", "n_fake", "fake_share"
    )


def rate_by_rank(texts: DataFrame, key: str, step: int) -> DataFrame:
    """Return the cumulative fake rate after every ``step`` texts, shortest first, and after the last text."""
    ranked = with_global_row_number(texts, [F.asc("length"), F.asc(key)])
    counts = ranked.groupBy(F.expr(f"(place - 1) div {step}").alias("step")).agg(
        F.max("length").cast("bigint").alias("max_length"), *_counts()
    )
    return _cumulative_rates(counts, "step").select(
        "n_articles", "max_length", "n_fake", "fake_share"
    )


def rate_up_to(texts: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the fake rate up to each length limit in a single pass, with the limit's name in ``point``."""

    def count_up_to(name: str, limit: int) -> Column:
        within_limit = F.col("length") <= limit
        return F.struct(
            F.lit(name).alias("point"),
            F.lit(limit).cast("bigint").alias("max_length"),
            F.count_if(within_limit).alias("n_articles"),
            F.count_if(within_limit & (F.col("isfake") == 1)).alias("n_fake"),
        )

    points = texts.agg(
        F.array(*(count_up_to(*limit) for limit in limits.items())).alias("points")
    )
    return _with_fake_share(points.select(F.inline("points")))


def _counts() -> list[Column]:
    return [F.count("*").alias("n_articles"), F.sum("isfake").alias("n_fake")]


def _cumulative_rates(counts: DataFrame, order_col: str) -> DataFrame:
    sums = {name: F.col(name) for name in ("n_articles", "n_fake")}
    return _with_fake_share(
        with_running_aggregates(
            materialize(counts),
            [],
            integer_range_buckets(order_col, 32),
            order_col,
            sums,
        )
    )


def _with_fake_share(df: DataFrame) -> DataFrame:
    return df.withColumn("fake_share", ratio(F.col("n_fake"), F.col("n_articles")))
