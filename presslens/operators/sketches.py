"""Bounded-size sketches for approximate counts, used when exact counts are not worth the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256

# A theta sketch keeps the 2**14 smallest hashes, for a standard error of 0.8%. Unlike Spark's
# HyperLogLog sketch, it gives the same estimate regardless of input order or duplicates.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch tracking m items has a count error of at most this factor * total / m.
_FREQUENT_ITEMS_ERROR = 2.625


def build_distinct_sketches(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Build partial ``sketch`` rows per group, which :func:`estimate_distinct_count` can merge in any grouping."""
    sketch = F.theta_sketch_agg(value_col, DISTINCT_SKETCH_BITS).alias("sketch")
    return (
        _with_merge_group(df)
        .groupBy(*group_cols, "_merge_group")
        .agg(sketch)
        .drop("_merge_group")
    )


def estimate_distinct_count() -> Column:
    """Return an aggregate that estimates the distinct count from :func:`build_distinct_sketches` output."""
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS))


def frequent_items(
    df: DataFrame, item_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Return (item, estimate, n_total) for values of ``item_col`` found in at least ``min_share`` of the rows.

    Each estimate is within ``max_error * n_total`` of the true count; ``n_total`` is exact. There are no
    false negatives, and false positives are at most ``2 * max_error`` below ``min_share``.
    """
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_reported = math.ceil(1 / (min_share - 2 * max_error))
    partial_sketches = (
        _with_merge_group(df)
        .groupBy("_merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(item_col), F.lit(max_tracked)
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, for which Spark cannot build a sketch, yields no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_reported)
    )
    return merged.select(
        F.inline(top_items).alias(item_col, "estimate"), "n_total"
    ).filter(F.col("estimate") >= (min_share - max_error) * F.col("n_total"))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
