"""Plans for length bias: article models fail on claims because claims are short and length correlates with the label.

All plans here use strict labelling and measure raw text length in code points.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.labels import class_name
from presslens.operators.labelling import labelled_articles, labelled_claims
from presslens.operators.length_bias import rate_by_length, rate_by_rank, rate_up_to
from presslens.operators.quantiles import QUARTILES, quantiles, value_counts
from presslens.operators.reshaping import union_all
from presslens.sources.storage import materialize
from presslens.sources.tables import Tables

# Maps each dataset to its (labelling function, key column, text column).
DATASETS = {
    "articles": (labelled_articles, "row_no", "content"),
    "claims": (labelled_claims, "claim_no", "statement"),
}

RANK_STEP = 30
FIVE_POINTS = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}

# The rank error of an approximate quantile over n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def dataset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, fake rate and median length for articles and claims, overall and by class."""
    group_cols = ["dataset", "scope"]
    scopes = F.explode(F.array(F.lit("all"), class_name(F.col("isfake"))))
    counts_df = value_counts(
        _all_lengths(spark, data_dir), "dataset", "isfake", "length"
    )
    counts_df = counts_df.withColumn("scope", scopes)
    summary_df = counts_df.groupBy(*group_cols).agg(
        F.sum("count").alias("n"),
        (F.sum(F.col("isfake") * F.col("count")) / F.sum("count")).alias("fake_share"),
    )
    medians_df = quantiles(
        counts_df, group_cols, "length", {"median_length": 0.5}, interpolate=True
    )
    return summary_df.join(medians_df, group_cols, "left")


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate length quartiles and the exact minimum and maximum per dataset and class."""
    approx_quartiles = F.percentile_approx(
        "length", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    lengths_df = (
        _all_lengths(spark, data_dir)
        .dropna()
        .withColumn("length", F.col("length").cast("bigint"))
    )
    return lengths_df.groupBy("dataset", "isfake").agg(
        F.count("*").alias("n"),
        F.min("length").alias("min_length"),
        *(approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("length").alias("max_length"),
    )


def length_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the article fake rate up to each threshold in the five-number summary of claim lengths."""
    claim_counts_df = value_counts(
        _dataset_lengths("claims", spark, data_dir), "dataset", "length"
    )
    thresholds = (
        quantiles(claim_counts_df, ["dataset"], "length", FIVE_POINTS)
        .drop("dataset")
        .first()
    )
    articles_df = _article_lengths(spark, data_dir)
    if thresholds is None:
        return rate_up_to(articles_df, dict.fromkeys(FIVE_POINTS, 0)).limit(0)
    return rate_up_to(articles_df, thresholds.asDict())


def fake_rate_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fake rate by article length."""
    return rate_by_length(_article_lengths(spark, data_dir))


def fake_rate_by_rank(
    spark: SparkSession, data_dir: str, step: int = RANK_STEP
) -> DataFrame:
    """Compute the fake rate of the N shortest articles, increasing N by ``step`` (default 30)."""
    return rate_by_rank(
        materialize(_article_lengths(spark, data_dir)), "record_no", step
    )


def _dataset_lengths(dataset: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (dataset, record_no, isfake, length) rows; length is null when the text is null."""
    label_fn, key_col, text_col = DATASETS[dataset]
    return label_fn(Tables(spark, data_dir).read(dataset), strict=True).select(
        F.lit(dataset).alias("dataset"),
        F.col(key_col).alias("record_no"),
        "isfake",
        F.length(text_col).alias("length"),
    )


def _all_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(_dataset_lengths(dataset, spark, data_dir) for dataset in DATASETS)


def _article_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dataset_lengths("articles", spark, data_dir).filter(
        F.col("length").isNotNull()
    )
