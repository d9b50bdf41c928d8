"""Helpers for combining and reshaping result tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    source_col: str, dfs_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``source_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )


def build_value_grid(
    spark: SparkSession, values_by_col: Mapping[str, Sequence]
) -> DataFrame:
    """Build the Cartesian product of small value lists, so reports can include combinations with no data."""
    grid_df = spark.range(1, numPartitions=1).drop("id")
    for name, values in values_by_col.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
    return grid_df
