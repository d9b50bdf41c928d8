"""Readability (LIX) plans. Spikes in the score distribution indicate pages scraped by mistake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.cleaning import DATE, EMAIL, NUMBER, URL, clean_text
from presslens.functions.text import count_occurrences, snippet, word_count
from presslens.operators.categories import group_rare_values
from presslens.operators.histograms import histograms
from presslens.operators.ordering import top_k_with_rank
from presslens.operators.preprocessing import preprocess_articles
from presslens.operators.readability import (
    LIX_COUNTS,
    pooled_readability,
    with_readability,
)
from presslens.operators.reshaping import union_with_source
from presslens.sources.storage import materialize
from presslens.sources.tables import Tables

LIX_BINS = 1_000
NAMED_SITES = 50
SUSPICIOUS_BAND = (352, 353)
PLACEHOLDER_COUNTS = {
    "n_emails": EMAIL,
    "n_dates": DATE,
    "n_urls": URL,
    "n_numbers": NUMBER,
}


def lix_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LIX score and its underlying counts for each raw article."""
    scored = with_readability(Tables(spark, data_dir).spread("articles"))
    return scored.select("row_no", *LIX_COUNTS, "lix", "log_lix")


def log_lix_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fine-grained histograms of log LIX before and after preprocessing."""
    tables = Tables(spark, data_dir)
    articles = tables.spread("articles")
    stages = {
        "raw": articles.select("content"),
        "processed": preprocess_articles(articles, tables.stop_words()).select(
            "content"
        ),
    }
    scored = with_readability(union_with_source("stage", stages))
    bins = histograms(scored, "stage", "log_lix", dict.fromkeys(stages, LIX_BINS))
    return bins.withColumnRenamed("count", "n_articles")


def lix_by_domain(
    spark: SparkSession, data_dir: str, sites: int = NAMED_SITES
) -> DataFrame:
    """Rank domains by descending LIX. Domains outside the top ``sites`` by article count form one group."""
    scored = with_readability(Tables(spark, data_dir).spread("articles"))
    domain_scores = materialize(
        pooled_readability(scored.withColumn("n_articles", F.lit(1)), ["domain"])
    )
    group_scores = pooled_readability(
        group_rare_values(domain_scores, "domain", "n_articles", sites), ["domain"]
    )
    ranked = top_k_with_rank(group_scores, [F.desc("lix"), F.asc("domain")], sites + 1)
    return ranked.select("domain", "n_articles", "lix", "place")


def lix_band_outliers(
    spark: SparkSession, data_dir: str, band: tuple[float, float] = SUSPICIOUS_BAND
) -> DataFrame:
    """Return articles whose LIX is within ``band`` (bounds exclusive), to investigate a histogram spike."""
    scored = with_readability(Tables(spark, data_dir).spread("articles"))
    outliers = scored.filter((F.col("lix") > band[0]) & (F.col("lix") < band[1]))
    return outliers.select(
        "row_no", "domain", "lix", snippet("content").alias("snippet")
    )


def text_statistic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-article features: length, LIX and counts of emails, dates, URLs and numbers."""
    scored = with_readability(Tables(spark, data_dir).spread("articles"))
    # Cleaning lowercases the text first, so each uppercase placeholder corresponds to one replacement.
    return scored.withColumn("cleaned", clean_text("content")).select(
        "row_no",
        F.length("content").cast("bigint").alias("n_chars"),
        "n_words",
        word_count("title").alias("n_title_words"),
        "lix",
        *(
            count_occurrences("cleaned", placeholder).alias(name)
            for name, placeholder in PLACEHOLDER_COUNTS.items()
        ),
    )
