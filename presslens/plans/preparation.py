"""Plans for text cleaning and preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.sql import register_sql_functions
from presslens.functions.text import MISSING, has_keywords
from presslens.jobs.corpus import build_corpus
from presslens.operators.preprocessing import (
    TEXT_FIELDS,
    clean_article_text,
    prepare_labelled_claims,
    preprocess_articles,
    with_metadata_text,
)
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the five text columns and replace addresses, dates, URLs and numbers with placeholders."""
    return clean_article_text(Tables(spark, data_dir).spread("articles")).select(
        "row_no", *TEXT_FIELDS
    )


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the corpus after text cleaning, stop word removal and stemming."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "build_corpus")
    return build_corpus(
        spark, tables.path("articles"), tables.path("stop_words"), workspace.root
    )


def export_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the preprocessed corpus as CSV for tools outside Spark and read it back."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "build_corpus")
    return build_corpus(
        spark, tables.path("articles"), tables.path("stop_words"), workspace.root, "csv"
    )


def prepare_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the out-of-domain test set: claims with binary labels and the same preprocessing as articles."""
    tables = Tables(spark, data_dir)
    claims_df = prepare_labelled_claims(tables.spread("claims"), tables.stop_words())
    return Workspace.fresh(spark, "prepare_claims").write("claims", claims_df)


def metadata_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each article's preprocessed title, keywords and description with its raw tags."""
    tables = Tables(spark, data_dir)
    processed_df = with_metadata_text(
        preprocess_articles(tables.spread("articles"), tables.stop_words())
    )
    return processed_df.select(
        "row_no", "meta_text", F.length("meta_text").cast("bigint").alias("n_chars")
    )


def articles_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text columns of articles whose keyword list is neither missing nor empty."""
    articles_df = (
        Tables(spark, data_dir)
        .read("articles")
        .filter(has_keywords(F.col("meta_keywords")))
    )
    return articles_df.select("row_no", *TEXT_FIELDS).fillna(MISSING)


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's cleaned title, LIX score, and default and strict labels using Spark SQL."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT row_no, clean_text(title) AS clean_title, lix(content) AS lix,
               isfake(type) AS isfake, strict_isfake(type) AS strict_isfake
        FROM {articles}
        """,
        articles=Tables(spark, data_dir).spread("articles"),
    )
