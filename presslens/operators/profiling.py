"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.text import MISSING, fingerprint
from presslens.operators.quantiles import QUARTILES, quantiles, value_counts
from presslens.operators.reshaping import build_value_grid


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return counts, min and max per column, plus mean, standard deviation and quartiles for ``int`` columns."""
    int_cols = [name for name, dtype in df.dtypes if dtype == "int"]

    def build_summary(name: str) -> Column:
        numeric_value = F.col(name) if name in int_cols else F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            (F.count("*") - F.count(name)).alias("n_nulls"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
            F.avg(numeric_value).alias("mean_value"),
            F.stddev_samp(numeric_value).alias("std_value"),
        )

    summaries = df.agg(F.array(*map(build_summary, df.columns)).alias("all")).select(
        F.inline("all")
    )
    if not int_cols:
        return summaries.withColumns(
            {quartile: F.lit(None).cast("bigint") for quartile in QUARTILES}
        )
    counts = value_counts(
        df.unpivot([], int_cols, "column_name", "value"), "column_name", "value"
    )
    quartiles = quantiles(counts, ["column_name"], "value", QUARTILES)
    return summaries.join(quartiles, "column_name", "left")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct count and the count and share of missing ("nan") values per string column."""
    grouped_values = df.unpivot([], list(columns), "column_name", "value").groupBy(
        "column_name",
        fingerprint("value"),
        (F.col("value") == MISSING).alias("missing"),
    )
    n_missing = F.sum(F.when(F.col("missing"), F.col("count")).otherwise(0))
    profiles = (
        grouped_values.count()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_distinct"),
            n_missing.alias("n_missing"),
            (n_missing / F.sum("count")).alias("missing_share"),
        )
    )
    column_names_df = build_value_grid(df.sparkSession, {"column_name": columns})
    return column_names_df.join(profiles, "column_name", "left").fillna(
        0, ["n_distinct", "n_missing"]
    )
