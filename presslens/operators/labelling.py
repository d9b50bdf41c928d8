"""Ground-truth and predicted labels for articles and claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.labels import (
    ARTICLE_LABELS,
    CLAIM_LABELS,
    LabelScheme,
    prediction,
)


def assign_labels(
    df: DataFrame, rating_col: str, scheme: LabelScheme, strict: bool = False
) -> DataFrame:
    """Keep the rows whose ``rating_col`` maps to a label, and add that label as ``isfake``."""
    has_label = scheme.is_listed if strict else scheme.is_labelled
    return df.filter(has_label(F.col(rating_col))).withColumn(
        "isfake", scheme.isfake(F.col(rating_col))
    )


def labelled_articles(articles: DataFrame, strict: bool = False) -> DataFrame:
    return assign_labels(articles, "type", ARTICLE_LABELS, strict)


def labelled_claims(claims: DataFrame, strict: bool = False) -> DataFrame:
    return assign_labels(claims, "label", CLAIM_LABELS, strict)


def count_by_class(df: DataFrame) -> tuple[int, int]:
    """Return the row counts per class as (real, fake)."""
    return tuple(
        df.agg(*(F.count_if(F.col("isfake") == label) for label in (0, 1))).first()
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the predicted class, derived from ``score``, as ``prediction``."""
    return scored.withColumn("prediction", prediction(F.col("score")))
