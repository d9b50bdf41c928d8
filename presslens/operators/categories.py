"""Encoding of categorical columns, with rare values grouped into one category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.operators.distribution import broadcast_if_small, collect_small
from presslens.operators.ordering import top_k_rows
from presslens.sources.storage import materialize

OTHER = "<OTHER>"


def top_k_values(df: DataFrame, field: str, k: int) -> list[str]:
    """Return a field's ``k`` most frequent values, sorted by value. Ties are broken by code point order."""
    top_values = top_k_rows(
        df.groupBy(field).count().dropna(), [F.desc("count"), F.asc(field)], k
    )
    return sorted(
        collect_small(top_values, f"the commonest values of {field}")[field].to_pylist()
    )


def group_rare_values(
    totals: DataFrame, value_col: str, size_col: str, k: int
) -> DataFrame:
    """Replace nulls and values outside the top ``k`` by ``size_col`` with OTHER. Expects one row per value."""
    top_values = top_k_rows(
        totals.dropna(subset=value_col), [F.desc(size_col), F.asc(value_col)], k
    )
    lookup = broadcast_if_small(top_values.select(F.col(value_col).alias("_name")))
    joined = totals.join(lookup, F.col(value_col) == F.col("_name"), "left")
    return joined.withColumn(value_col, F.coalesce("_name", F.lit(OTHER))).drop("_name")


def one_hot(df: DataFrame, key: str, fields: Sequence[str], k: int) -> DataFrame:
    """One-hot encode fields in long format: one (key, field, category, feature_index) per row and field.

    The ``k`` most frequent values of a field each get their own category, and the rest map to OTHER.
    Features are indexed by field, in the order given, and then by category.
    """
    values = materialize(df.unpivot(key, list(fields), "field", "value"))
    rank = F.row_number().over(
        Window.partitionBy("field").orderBy(F.desc("count"), "value")
    )
    # Keeping the top k + 1 values is enough to detect whether a field needs the OTHER category.
    ranked = values.groupBy("field", "value").count().withColumn("place", rank)
    category = F.when(F.col("place") <= k, F.col("value")).otherwise(OTHER)
    feature_order = Window.orderBy(
        F.array_position(F.lit(list(fields)), F.col("field")), "value"
    )
    features = materialize(
        ranked.filter(F.col("place") <= k + 1)
        .select("field", category.alias("value"))
        .distinct()
        .withColumn("own_index", F.row_number().over(feature_order) - 1)
    )
    fallback_indices = features.filter(F.col("value") == OTHER).select(
        "field", F.col("own_index").alias("pooled_index")
    )
    return (
        values.join(broadcast_if_small(features), ["field", "value"], "left")
        .join(broadcast_if_small(fallback_indices), "field", "left")
        .select(
            key,
            "field",
            F.when(F.col("own_index").isNull(), OTHER)
            .otherwise(F.col("value"))
            .alias("category"),
            F.coalesce("own_index", "pooled_index").alias("feature_index"),
        )
    )
