"""Transformations for the raw outputs and training logs of neural classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.labels import prediction
from presslens.functions.numeric import finite
from presslens.operators.labelling import labelled_articles, labelled_claims
from presslens.operators.ordering import integer_range_buckets, with_running_aggregates
from presslens.operators.reshaping import union_with_source
from presslens.sources.storage import materialize

RECORD_KEY = ["dataset", "record_no"]
MODEL_AND_DATASET = ["model_name", "dataset"]


def get_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Return deduplicated outputs that have one or two finite logits, with record key, score and prediction.

    A single logit is the log-odds of fake; two logits are ordered (real, fake). When streaming, all
    seen ids are kept in state, so duplicates are dropped no matter how late they arrive.
    """
    first_logit, second_logit = (finite(F.get("logits", index)) for index in (0, 1))
    n_logits = F.array_size("logits")
    return (
        outputs.select(
            "output_id",
            "model_name",
            F.when(F.col("row_no").isNotNull(), "articles")
            .otherwise("claims")
            .alias("dataset"),
            F.coalesce("row_no", "claim_no").alias("record_no"),
            F.when(n_logits == 1, first_logit)
            .when(n_logits == 2, second_logit - first_logit)
            .alias("score"),
        )
        .dropna(subset=["record_no", "score"])
        .distinct()
        .withColumn("prediction", prediction(F.col("score")))
    )


def get_true_labels(articles: DataFrame, claims: DataFrame) -> DataFrame:
    """Return (dataset, record_no, isfake) for all labelled records."""
    return union_with_source(
        "dataset",
        {
            "articles": labelled_articles(articles).selectExpr(
                "row_no AS record_no", "isfake"
            ),
            "claims": labelled_claims(claims).selectExpr(
                "claim_no AS record_no", "isfake"
            ),
        },
    )


def with_true_labels(
    outputs: DataFrame, articles: DataFrame, claims: DataFrame
) -> DataFrame:
    """Join the ``isfake`` label onto the outputs, dropping outputs for unlabelled records.

    Both sides enter the join through a plain shuffle, so adaptive execution can handle skewed join keys.
    """
    return outputs.join(get_true_labels(articles, claims), RECORD_KEY)


def compute_loss_curves(training_log: DataFrame) -> DataFrame:
    """Compute the running mean of finite losses and the running maximum validation F1 per run and step."""
    steps = training_log.select(
        "run_id",
        "step",
        finite(F.col("loss")).alias("loss"),
        finite(F.col("val_f1")).alias("val_f1"),
    ).distinct()
    curves = with_running_aggregates(
        materialize(steps),
        ["run_id"],
        integer_range_buckets("step", 32),
        "step",
        sums={"n_losses": F.col("loss").isNotNull().cast("int"), "loss": F.col("loss")},
        maxima={"best_val_f1": F.col("val_f1")},
    )
    mean_loss = F.try_divide("loss", "n_losses").alias("mean_loss")
    return curves.select("run_id", "step", "n_losses", mean_loss, "best_val_f1")
