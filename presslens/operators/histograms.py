"""Equal-width histograms, as tables that are ready to plot."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.operators.quantiles import value_counts


def histograms(
    df: DataFrame, series_col: str, value_col: str, bins: Mapping[str, int]
) -> DataFrame:
    """Return (series, bin, lower_edge, upper_edge, count) rows, with ``bins`` giving the number of bins per series.

    The bins span the series' non-null values, extended by 0.5 on each side if all values are equal. Each bin
    includes its lower edge, and the last bin also includes its upper edge. Empty bins have a count of 0.
    """
    counts = (
        value_counts(df, series_col, value_col)
        .dropna()
        .filter(F.col(series_col).isin(*bins))
    )
    padding = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bins_by_series = F.create_map(
        *(F.lit(part) for entry in bins.items() for part in entry)
    )
    ranges = counts.groupBy(series_col).agg(
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) - F.min(value_col) + 2 * padding).alias("span"),
        bins_by_series[F.col(series_col)].alias("bins"),
    )
    low = F.col("low")
    span = F.col("span")
    n_bins = F.col("bins")

    def bin_edge(index: Column) -> Column:
        return low + span * index / n_bins

    # Multiply before dividing to avoid rounding errors for integers that lie on a bin edge.
    bin_index = F.least(
        F.floor((F.col(value_col) - low) * n_bins / span), n_bins - 1
    ).cast("int")
    # Safe to broadcast: there is only one range per series in ``bins``.
    binned = counts.join(F.broadcast(ranges), series_col).select(
        *ranges.columns, bin_index.alias("bin"), "count"
    )
    all_bins = ranges.select(
        "*", F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin")
    )
    return (
        binned.unionByName(all_bins.withColumn("count", F.lit(0)))
        .withColumns(
            {
                "lower_edge": bin_edge(F.col("bin")),
                "upper_edge": bin_edge(F.col("bin") + 1),
            }
        )
        .groupBy(series_col, "bin", "lower_edge", "upper_edge")
        .agg(F.sum("count").alias("count"))
    )
