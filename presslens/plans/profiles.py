"""Data profiling plans: column statistics, label and domain distributions, text lengths and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.labels import ARTICLE_LABELS
from presslens.functions.text import MISSING, cleaned_words, words
from presslens.functions.timestamps import extract_year
from presslens.operators.distribution import small_batches
from presslens.operators.duplicates import repeated_texts
from presslens.operators.histograms import histograms
from presslens.operators.labelling import labelled_articles
from presslens.operators.ordering import with_global_row_number
from presslens.operators.preprocessing import (
    TEXT_FIELDS,
    preprocess_articles,
    with_metadata_text,
)
from presslens.operators.profiling import profile_columns, summarize_columns
from presslens.operators.reshaping import union_with_source
from presslens.sources.storage import materialize
from presslens.sources.tables import Tables

CANDIDATE_FEATURES = ("domain", "type", *TEXT_FIELDS, "tags", "source")
WORD_COUNT_LIMITS = {"content": 2_500, "title": 25}
WORD_COUNT_BINS = {"content": 100, "title": 25}


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min and max per article and claim column, plus mean, stddev and quartiles if numeric."""
    tables = Tables(spark, data_dir)
    return union_with_source(
        "table_name",
        {
            "articles": summarize_columns(tables.read("articles").drop("row_no")),
            "claims": summarize_columns(tables.read("claims").drop("claim_no")),
        },
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cardinality and missing values in the preprocessed columns of the labelled articles."""
    tables = Tables(spark, data_dir)
    processed = preprocess_articles(
        labelled_articles(tables.spread("articles")), tables.stop_words()
    )
    return profile_columns(processed, CANDIDATE_FEATURES)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank article types by descending frequency to help identify unexpected labels."""
    articles = Tables(spark, data_dir).read("articles")
    counts = (
        articles.fillna(MISSING).groupBy("type").agg(F.count("*").alias("n_articles"))
    )
    ranked = with_global_row_number(counts, [F.desc("n_articles"), F.asc("type")])
    return ranked.select(
        "type", "n_articles", _article_share(articles, "n_articles"), "place"
    )


def domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's share of the corpus, article counts by label and null content count."""
    articles = Tables(spark, data_dir).read("articles")
    article_type = F.col("type")
    isfake = F.when(
        ARTICLE_LABELS.is_labelled(article_type), ARTICLE_LABELS.isfake(article_type)
    )
    conditions = {
        "n_real": isfake == 0,
        "n_fake": isfake == 1,
        "n_unlabelled": isfake.isNull(),
        "n_no_content": F.col("content").isNull(),
    }
    domain_counts = (
        articles.fillna(MISSING, "domain")
        .groupBy("domain")
        .agg(
            F.count("*").alias("n_articles"),
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    return domain_counts.select(
        "domain", "n_articles", _article_share(articles, "n_articles"), *conditions
    )


def latest_update_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ``updated_at`` year with counts of valid, invalid and null timestamps."""
    articles = Tables(spark, data_dir).read("articles")
    years = articles.select(
        "updated_at", extract_year(F.col("updated_at")).alias("year")
    )
    return years.agg(
        F.max("year").alias("latest_year"),
        F.count("year").alias("n_valid"),
        (F.count("updated_at") - F.count("year")).alias("n_invalid"),
        (F.count("*") - F.count("updated_at")).alias("n_null"),
    )


def repeated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate article texts with their copy count, domain count and share of the corpus."""
    articles = Tables(spark, data_dir).read("articles")
    return repeated_texts(articles).select(
        "first_row_no",
        "n_copies",
        "n_domains",
        _article_share(articles, "n_copies"),
        "opening",
    )


def text_length_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean word count, character count and word length for preprocessed content, titles and metadata."""
    tables = Tables(spark, data_dir)
    processed = with_metadata_text(
        preprocess_articles(tables.spread("articles"), tables.stop_words())
    )
    texts = processed.select("content", "title", F.col("meta_text").alias("metadata"))
    tokenizers = {"content": cleaned_words, "title": cleaned_words, "metadata": words}
    tokenized = texts.withColumns(
        {f"{field}_words": tokenize(field) for field, tokenize in tokenizers.items()}
    )

    def agg_means(field: str) -> Column:
        n_words = F.size(f"{field}_words")
        n_word_chars = F.length(F.concat_ws("", f"{field}_words"))
        return F.struct(
            F.lit(field).alias("field"),
            F.avg(n_words).alias("mean_words"),
            F.avg(F.length(field)).alias("mean_chars"),
            F.try_divide(F.sum(n_word_chars), F.sum(n_words)).alias("mean_word_length"),
        )

    with small_batches(spark):
        return materialize(
            tokenized.agg(F.array(*map(agg_means, tokenizers)).alias("fields")).select(
                F.inline("fields")
            )
        )


def word_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word count histograms for preprocessed content and titles. Counts over the limit go in the last bin."""
    tables = Tables(spark, data_dir)
    counts = preprocess_articles(tables.spread("articles"), tables.stop_words()).select(
        *(
            F.least(F.size(cleaned_words(field)), F.lit(limit)).alias(field)
            for field, limit in WORD_COUNT_LIMITS.items()
        )
    )
    unpivoted = counts.unpivot([], counts.columns, "field", "n_words")
    bins = histograms(unpivoted, "field", "n_words", WORD_COUNT_BINS)
    return bins.withColumnRenamed("count", "n_articles")


def _article_share(articles: DataFrame, count_col: str) -> Column:
    return (F.col(count_col) / articles.select(F.count("*")).scalar()).alias("share")
