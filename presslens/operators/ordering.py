"""Ranking and running aggregates that avoid sorting an entire table or group in a single task."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.operators.distribution import broadcast_if_small, shuffle_partitions
from presslens.sources.storage import materialize

# Maximum number of top-k candidate rows merged by a single task.
MAX_MERGED_ROWS = 25_000_000

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33

# The innermost range bucket spans 2**12 values; each outer level groups 2**20 buckets of the level below.
_INNER_BITS = 12
_OUTER_BITS = 20


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, which must be a total ordering.

    Spark sends the top ``k`` rows of every partition to a single task. With very many partitions, a
    tree reduction prunes the candidates first.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    fan_in = max(MAX_MERGED_ROWS // max(k, 1), 2)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        indexed_df = df.sortWithinPartitions(*order).withColumn(
            "_id", F.monotonically_increasing_id()
        )
        df = (
            indexed_df.filter(F.col("_id") % (1 << _ROW_BITS) < k)
            .drop("_id")
            .repartition(n_partitions)
        )
    return df.orderBy(*order).limit(k)


def top_k_with_rank(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return :func:`top_k_rows` with a 1-based rank in ``place``."""
    return top_k_rows(df, order, k).withColumn(
        "place", F.row_number().over(Window.orderBy(*order))
    )


def top_k_by_key(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest unique integer ``key``, with their rank in ``place``.

    Counting rows per key range reads only one column and gives an upper bound on the first ``k`` keys.
    That bound is pushed down into the scan of the other columns.
    """
    ranges = df.groupBy(F.shiftright(key, _INNER_BITS)).agg(
        F.max(key).alias("last"), F.count("*").alias("n")
    )
    rows_before = F.sum("n").over(Window.orderBy("last")) - F.col("n")
    first_ranges = top_k_rows(ranges, [F.asc("last")], k).withColumn(
        "before", rows_before
    )
    (max_key,) = first_ranges.filter(F.col("before") < k).agg(F.max("last")).first()
    return top_k_with_rank(df.filter(F.col(key) <= max_key), [F.asc(key)], k)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "place"
) -> DataFrame:
    """Add a 1-based row number for the total ordering ``order`` by sorting and applying partition offsets."""
    indexed_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_partition", F.shiftright("_id", _ROW_BITS))
    rows_before = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    offsets = (
        indexed_df.groupBy("_partition")
        .count()
        .select("_partition", rows_before.alias("_before"))
    )
    row_number = F.col("_before") + F.col("_id") % (1 << _ROW_BITS) + 1
    # The offsets have only one row per partition, so they are safe to broadcast.
    return indexed_df.join(F.broadcast(offsets), "_partition").select(
        *df.columns, row_number.alias(name)
    )


def integer_range_buckets(column: str, bit_width: int) -> list[Column]:
    """Return nested range buckets of an integer column, as blocks for :func:`with_running_aggregates`."""
    return [
        F.shiftright(column, shift)
        for shift in reversed(range(_INNER_BITS, bit_width, _OUTER_BITS))
    ]


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    blocks: Sequence[Column],
    order: str,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, including the current row.

    Rows are ordered by ``blocks``, from coarse to fine, then by the unique ``order`` column. Each
    window is limited to one block. Aggregates of preceding blocks are computed from per-block totals,
    level by level, and joined back, so a group of any size is distributed across the cluster.

    ``df`` is read once per level, so it should be materialized. Nulls are ignored.
    Until the first non-null value, a sum is 0 and a maximum is null.
    """
    maxima = maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    block_cols = [f"_block{depth}" for depth in range(len(blocks))]
    prepared_df = df.withColumns({**dict(zip(block_cols, blocks)), **sums, **maxima})

    block_window = Window.partitionBy(*group_cols, *block_cols).orderBy(order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result = prepared_df.withColumns(
        {name: func(name).over(running_window) for name, func in agg_funcs.items()}
    )

    totals = prepared_df
    for depth in reversed(range(len(block_cols))):
        keys = [*group_cols, *block_cols[: depth + 1]]
        totals = totals.groupBy(*keys).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )
        parent_window = Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
        preceding_window = parent_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = totals.select(
            *(F.col(key).alias(f"_of_{key}") for key in keys),
            *(
                func(name).over(preceding_window).alias(f"_earlier_{name}")
                for name, func in agg_funcs.items()
            ),
        )
        # Innermost blocks are small, but an outer block may hold all rows, so shuffling on it would cause skew.
        prefix_totals = (
            prefix_totals
            if depth == len(block_cols) - 1
            else broadcast_if_small(prefix_totals)
        )
        join_condition = reduce(
            and_, (F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys)
        )
        result = (
            result.join(prefix_totals, join_condition)
            .withColumns(
                {
                    name: F.zeroifnull(name) + F.zeroifnull(f"_earlier_{name}")
                    for name in sums
                }
            )
            .withColumns(
                {name: F.greatest(name, f"_earlier_{name}") for name in maxima}
            )
            .drop(*prefix_totals.columns)
        )
    return result.drop(*block_cols)
