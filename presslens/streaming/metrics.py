"""Streaming evaluation metrics for neural classifier outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators.distribution import shuffle_partitions
from presslens.operators.metrics import OUTCOMES, merge_outcome_counts, with_rates
from presslens.operators.neural_outputs import (
    MODEL_AND_DATASET,
    RECORD_KEY,
    get_true_labels,
    get_valid_outputs,
)
from presslens.sources.storage import Workspace
from presslens.sources.tables import read_table
from presslens.streaming.feeds import (
    FILES_PER_BATCH,
    MergedTable,
    run_available_now,
    read_table_stream,
)

OUTCOME_SCHEMA = "model_name string, dataset string, n bigint, tp bigint, fp bigint, fn bigint, tn bigint"


def monitor_outputs(
    spark: SparkSession,
    feed: str,
    articles: str,
    claims: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update accuracy and F1 per model and dataset from a feed of classifier outputs.

    Ground-truth labels are assumed to be static. The first run writes them to ``output``, bucketed by record
    key, so micro-batches do not recompute or shuffle them. Outputs are deduplicated in Spark's state store,
    and each batch appends its counts to ``output``/outcomes. Returns the cumulative metrics.
    """
    workspace = Workspace(spark, output)
    labels = get_true_labels(
        read_table(spark, "articles", articles), read_table(spark, "claims", claims)
    )
    outputs = get_valid_outputs(
        read_table_stream(spark, "classifier_outputs", feed, files_per_batch)
    )
    with workspace.bucketed(
        "labels", labels, RECORD_KEY, shuffle_partitions(spark)
    ) as labels_table:

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            _outcomes_table(workspace).write(
                count_batch_outcomes(
                    batch_df, batch_df.sparkSession.table(labels_table)
                ),
                batch_id,
            )

        run_available_now(outputs.writeStream.foreachBatch(write_batch), workspace)
    return read_monitored_metrics(spark, output)


def count_batch_outcomes(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute confusion matrix counts per model and dataset, pre-aggregating outputs to avoid join skew."""
    labelled = (
        outputs.groupBy("model_name", *RECORD_KEY, "prediction")
        .agg(F.count("*").alias("n"))
        .join(labels, RECORD_KEY)
    )
    counts = {
        name: F.when(
            (F.col("isfake") == actual) & (F.col("prediction") == predicted), F.col("n")
        )
        for name, (actual, predicted) in OUTCOMES.items()
    }
    return merge_outcome_counts(labelled.withColumns(counts), MODEL_AND_DATASET)


def read_monitored_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics from :func:`monitor_outputs` as of its last completed micro-batch."""
    return with_rates(_outcomes_table(Workspace(spark, output)).read())


def _outcomes_table(workspace: Workspace) -> MergedTable:
    return MergedTable(
        workspace.child("outcomes"),
        OUTCOME_SCHEMA,
        lambda df: merge_outcome_counts(df, MODEL_AND_DATASET),
    )
