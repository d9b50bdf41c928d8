"""Plans for vocabularies and feature vectors. Vectors use long format, one row per non-zero value."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.vectors import project
from presslens.jobs.corpus import export_features, save_vocabulary
from presslens.models.text_models import METADATA_LOGISTIC, fit_vectorizers
from presslens.operators.categories import one_hot
from presslens.operators.embeddings import explode_vectors
from presslens.operators.labelling import labelled_articles
from presslens.operators.preprocessing import (
    preprocess_articles,
    preprocess_claims,
    with_metadata_text,
)
from presslens.operators.reshaping import union_with_source
from presslens.operators.sampling import SAMPLE_SHARE, bernoulli_sample
from presslens.operators.svd import leading_directions
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import (
    BAG_OF_WORDS,
    TFIDF,
    count_terms_and_articles,
    fit_vocabulary,
    accent_folded_tfidf_spec,
)
from presslens.sources.storage import Workspace, materialize
from presslens.sources.tables import Tables

CATEGORICAL_FIELDS = ("domain", "authors", "source")
NAMED_CATEGORIES = 99


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each unigram and bigram in the preprocessed bodies."""
    return count_terms_and_articles(
        _load_processed_articles(Tables(spark, data_dir)), BAG_OF_WORDS
    )


def bow_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the bag-of-words vocabulary of the 10,000 most frequent unigrams and bigrams."""
    workspace = Workspace.fresh(spark, "bow_vocabulary")
    return save_vocabulary(
        _load_processed_articles(Tables(spark, data_dir)), BAG_OF_WORDS, workspace
    )


def sampled_vocabulary(
    spark: SparkSession, data_dir: str, share: float = SAMPLE_SHARE
) -> DataFrame:
    """Fit the bag-of-words vocabulary on a random sample of articles to reduce cost."""
    sample_df = bernoulli_sample(
        _load_processed_articles(Tables(spark, data_dir)), share
    )
    return fit_vocabulary(sample_df, BAG_OF_WORDS).withColumnRenamed(
        "n_occurrences", "n_in_sample"
    )


def bow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bag-of-words term counts for each article."""
    texts_df = materialize(_load_processed_articles(Tables(spark, data_dir)))
    return Vectorizer.fit(BAG_OF_WORDS, texts_df).entries(texts_df, "row_no")


def content_metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the body and metadata term-count vectors, using a separate vocabulary for each."""
    texts_df = materialize(
        _load_processed_articles(Tables(spark, data_dir), "meta_text")
    )
    content_vectorizer, metadata_vectorizer = fit_vectorizers(
        METADATA_LOGISTIC, texts_df
    )
    index = F.col("term_index")
    feature_blocks = {
        "content": content_vectorizer.entries(texts_df, "row_no").withColumn(
            "feature_index", index
        ),
        "metadata": metadata_vectorizer.entries(texts_df, "row_no").withColumn(
            "feature_index", index + content_vectorizer.width
        ),
    }
    return union_with_source("block", feature_blocks).select(
        "row_no", "feature_index", "block", "term", "n_occurrences"
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the TF-IDF vocabulary: up to 100,000 terms and their IDF, filtered by document frequency."""
    workspace = Workspace.fresh(spark, "tfidf_vocabulary")
    return save_vocabulary(
        _load_processed_articles(Tables(spark, data_dir)), TFIDF, workspace
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an L2-normalised TF-IDF vector for each article."""
    texts_df = materialize(_load_processed_articles(Tables(spark, data_dir)))
    return (
        Vectorizer.fit(TFIDF, texts_df).entries(texts_df, "row_no").drop("term_index")
    )


def folded_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF vectors of raw article bodies with lowercasing, accent folding and stop word removal."""
    tables = Tables(spark, data_dir)
    return (
        _fit_folded_vectorizer(tables)
        .entries(tables.spread("articles"), "row_no")
        .drop("term_index")
    )


def transfer_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF vectors for claims using the saved article vocabulary and IDF weights."""
    tables = Tables(spark, data_dir)
    claims_df = preprocess_claims(tables.spread("claims"), tables.stop_words())
    return Vectorizer.of(TFIDF, tfidf_vocabulary(spark, data_dir)).entries(
        claims_df, "claim_no"
    )


def svd_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the accent-folded TF-IDF vectors onto their top 128 SVD components."""
    tables = Tables(spark, data_dir)
    vectorizer = _fit_folded_vectorizer(tables)
    vectors_df = materialize(
        tables.spread("articles").select("row_no", vectorizer.vector().alias("vector"))
    )
    components = leading_directions(vectors_df, "vector", vectorizer.width)
    return explode_vectors(
        vectors_df,
        "row_no",
        vector_to_array(project("vector", components)),
        "component",
    )


def export_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bag-of-words vectors for all three splits and return term totals for each exported vector."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "export_features")
    exported_df = export_features(
        spark, tables.path("articles"), tables.path("stop_words"), workspace.root
    )
    term_counts = F.unwrap_udt("vector")["values"]
    return exported_df.select(
        "row_no",
        "split",
        "isfake",
        F.size(term_counts).cast("bigint").alias("n_terms"),
        F.aggregate(term_counts, F.lit(0.0), lambda acc, x: acc + x)
        .cast("bigint")
        .alias("n_occurrences"),
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the domain, authors and source of each labelled article."""
    tables = Tables(spark, data_dir)
    processed_df = preprocess_articles(
        labelled_articles(tables.spread("articles")), tables.stop_words()
    )
    return one_hot(processed_df, "row_no", CATEGORICAL_FIELDS, NAMED_CATEGORIES)


def _load_processed_articles(tables: Tables, *extra_cols: str) -> DataFrame:
    processed_df = preprocess_articles(tables.spread("articles"), tables.stop_words())
    return with_metadata_text(processed_df).select("row_no", "content", *extra_cols)


def _fit_folded_vectorizer(tables: Tables) -> Vectorizer:
    return Vectorizer.fit(
        accent_folded_tfidf_spec(tables.stop_words("terms")), tables.spread("articles")
    )
