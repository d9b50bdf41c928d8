"""Batch inference and evaluation plans for externally trained linear models, without retraining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.functions.labels import verdict
from presslens.jobs.evaluation import count_model_outcomes
from presslens.jobs.scoring import load_model, score_bundles
from presslens.models.text_models import SavedModel, predictions_by_model
from presslens.operators.labelling import labelled_articles, with_prediction
from presslens.operators.metrics import per_slice_means, with_rates
from presslens.operators.preprocessing import (
    prepare_labelled_claims,
    preprocess_articles,
)
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables

SAVED_MODELS = ("bow_logistic", "tfidf_svm")


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and predicted label from both saved models for every article."""
    tables = Tables(spark, data_dir)
    processed = preprocess_articles(tables.spread("articles"), tables.stop_words())
    predictions = predictions_by_model(
        _load_saved_models(tables), processed, ["row_no"]
    )
    return predictions.withColumn("verdict", verdict(F.col("score")))


def score_article_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each article in the bundle files with the saved SVM model."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "score_bundles")
    bundles_dir = tables.unpack("article_bundles", workspace)
    return score_bundles(
        spark,
        bundles_dir,
        tables.path("stop_words"),
        tables.path("saved_weights"),
        workspace.root,
    )


def saved_model_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SVM model's predicted fake rate and mean score per original article type."""
    tables = Tables(spark, data_dir)
    processed = preprocess_articles(
        labelled_articles(tables.spread("articles")), tables.stop_words()
    )
    scored = load_model(spark, tables.path("saved_weights"), "tfidf_svm").scored(
        processed
    )
    return per_slice_means(with_prediction(scored), "type")


def cross_domain_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both saved models on articles and claims, and report the out-of-domain F1 drop."""
    tables = Tables(spark, data_dir)
    stop_words = tables.stop_words()
    strictly_labelled = labelled_articles(tables.spread("articles"), strict=True)
    datasets = {
        "articles": preprocess_articles(strictly_labelled, stop_words),
        "claims": prepare_labelled_claims(tables.spread("claims"), stop_words),
    }
    confusion_counts = count_model_outcomes(_load_saved_models(tables), datasets)
    in_domain_f1 = F.max(F.when(F.col("dataset") == "articles", F.col("f1")))
    return with_rates(
        confusion_counts, ["accuracy", "precision_rate", "recall_rate", "f1"]
    ).withColumn(
        "f1_drop", in_domain_f1.over(Window.partitionBy("model_name")) - F.col("f1")
    )


def _load_saved_models(tables: Tables) -> dict[str, SavedModel]:
    return {
        name: load_model(tables.spark, tables.path("saved_weights"), name)
        for name in SAVED_MODELS
    }
