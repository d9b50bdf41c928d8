"""Preprocessing of scraped records into the corpus. Each text transformation is row-wise and needs no shuffle.

Each step declares all text columns; Catalyst prunes those that are not used downstream.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.cleaning import clean_text, preprocess_text
from presslens.functions.labels import CLAIM_LABELS
from presslens.functions.text import EMPTY_KEYWORD_LIST, MISSING
from presslens.operators.distribution import spread
from presslens.operators.labelling import labelled_articles, labelled_claims
from presslens.operators.sampling import with_split

TEXT_FIELDS = ("content", "title", "authors", "meta_keywords", "meta_description")
METADATA_FIELDS = ("title", "meta_keywords", "meta_description", "tags")
UNUSED_FIELDS = ("id", "keywords", "summary")


def fill_missing(articles: DataFrame) -> DataFrame:
    """Replace null strings and empty keyword lists with "nan"."""
    return articles.fillna(MISSING).replace(
        EMPTY_KEYWORD_LIST, MISSING, "meta_keywords"
    )


def clean_article_text(articles: DataFrame) -> DataFrame:
    return fill_missing(articles).withColumns(
        {field: clean_text(field) for field in TEXT_FIELDS}
    )


def preprocess_articles(articles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Clean article text, remove stop words and apply stemming. Also supports streaming DataFrames."""
    processed_cols = {
        field: preprocess_text(field, stop_words) for field in TEXT_FIELDS
    }
    return fill_missing(articles.drop(*UNUSED_FIELDS)).withColumns(processed_cols)


def with_metadata_text(processed: DataFrame) -> DataFrame:
    """Concatenate the title, keywords, description and tags into ``meta_text``."""
    return processed.withColumn("meta_text", F.concat_ws(" ", *METADATA_FIELDS))


def build_split_corpus(articles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Build the corpus used by all models: preprocessed, labelled articles with ``isfake`` and ``split``."""
    return preprocess_articles(
        spread(with_split(labelled_articles(articles)), "row_no"), stop_words
    )


def preprocess_claims(claims: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add ``content`` by preprocessing the statement in the same way as an article body."""
    statement = F.coalesce("statement", F.lit(MISSING))
    return claims.withColumn("content", preprocess_text(statement, stop_words))


def prepare_labelled_claims(
    claims: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return labelled claims with the schema needed to evaluate article models on them."""
    is_listed = CLAIM_LABELS.is_listed(F.col("label")).alias("listed")
    return preprocess_claims(labelled_claims(claims), stop_words).select(
        "claim_no", "label", "isfake", is_listed, "content"
    )
