"""Jobs that score new articles with a saved model."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.cleaning import preprocess_text
from presslens.functions.labels import verdict
from presslens.functions.text import snippet
from presslens.models.text_models import SavedModel, get_recipe
from presslens.operators.distribution import spread
from presslens.operators.preprocessing import preprocess_articles, with_metadata_text
from presslens.sources.bundles import read_bundles
from presslens.sources.storage import Workspace
from presslens.sources.tables import read_stop_words, read_table


def load_model(spark: SparkSession, weights: str, model: str) -> SavedModel:
    """Load the named model from the weights table at ``weights``."""
    return SavedModel.load(
        get_recipe(model), read_table(spark, "saved_weights", weights)
    )


def score_articles(
    articles: DataFrame, stop_words: Collection[str], model: SavedModel
) -> DataFrame:
    """Preprocess and score raw articles, returning (row_no, domain, score, verdict)."""
    # Wrap the domain in a struct to preserve nulls, which preprocessing would replace with "nan".
    processed_df = preprocess_articles(
        articles.withColumn("site", F.struct("domain")), stop_words
    )
    scored_df = model.scored(with_metadata_text(processed_df))
    return scored_df.select(
        "row_no", "site.domain", "score", verdict(F.col("score")).alias("verdict")
    )


def score_table(
    spark: SparkSession,
    articles: str,
    stop_words: str,
    weights: str,
    output: str,
    model: str = "tfidf_svm",
) -> DataFrame:
    """Score a table of articles. Writes ``output``/verdicts and returns the stored rows."""
    raw_df = spread(read_table(spark, "articles", articles), "row_no")
    verdicts = score_articles(
        raw_df, read_stop_words(spark, stop_words), load_model(spark, weights, model)
    )
    return Workspace(spark, output).write("verdicts", verdicts)


def score_bundles(
    spark: SparkSession,
    text_folder: str,
    stop_words: str,
    weights: str,
    output: str,
    model: str = "tfidf_svm",
) -> DataFrame:
    """Score a directory of text files containing articles delimited by "---".

    Writes ``output``/verdicts, with a snippet of each article before and after preprocessing, and
    returns the stored rows.
    """
    if get_recipe(model).fields != ["content"]:
        raise ValueError(
            f"pasted articles have no metadata, which {model} needs; choose another model"
        )
    key_cols = ["file_name", "article_no"]
    # One file may hold most of the articles, so repartition to avoid skew in the expensive steps.
    articles = read_bundles(spark, text_folder).repartition(*key_cols)
    processed_df = articles.select(
        *key_cols,
        snippet("content").alias("raw_snippet"),
        preprocess_text("content", read_stop_words(spark, stop_words)).alias("content"),
    )
    # fillna adds a JVM-side step, so preprocessing is evaluated once for both the snippet and the score.
    verdicts = (
        load_model(spark, weights, model)
        .scored(processed_df.fillna("", "content"))
        .select(
            *key_cols,
            "raw_snippet",
            snippet("content").alias("processed_snippet"),
            "score",
            verdict(F.col("score")).alias("verdict"),
        )
    )
    return Workspace(spark, output).write("verdicts", verdicts)
