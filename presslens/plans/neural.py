"""Plans for evaluating neural classifiers from their raw outputs and training logs."""

from pyspark.sql import DataFrame, SparkSession

from presslens.operators.metrics import (
    confusion_table,
    count_outcomes,
    per_batch_metrics,
    per_class_report,
)
from presslens.operators.neural_outputs import (
    MODEL_AND_DATASET,
    compute_loss_curves,
    get_valid_outputs,
    with_true_labels,
)
from presslens.sources.tables import Tables

BATCH_SIZE = 100


def logit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, prediction and true label for each valid, deduplicated classifier output."""
    tables = Tables(spark, data_dir)
    outputs_df = get_valid_outputs(tables.read("classifier_outputs"))
    labelled_df = with_true_labels(
        outputs_df, tables.read("articles"), tables.read("claims")
    )
    return labelled_df.select(
        "output_id", *MODEL_AND_DATASET, "isfake", "score", "prediction"
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each model and dataset."""
    return per_class_report(_outcome_counts(spark, data_dir), MODEL_AND_DATASET)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and dataset."""
    return confusion_table(_outcome_counts(spark, data_dir), MODEL_AND_DATASET)


def batch_metrics(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute per-batch loss, accuracy and F1 in scoring order to show variation across batches."""
    predictions_df = logit_predictions(spark, data_dir)
    return per_batch_metrics(predictions_df, MODEL_AND_DATASET, "output_id", batch_size)


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean loss and running maximum validation F1 at each step of each training run."""
    return compute_loss_curves(Tables(spark, data_dir).read("training_log"))


def _outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_outcomes(logit_predictions(spark, data_dir), MODEL_AND_DATASET)
