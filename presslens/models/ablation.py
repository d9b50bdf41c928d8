"""Feature ablation: fit the classifier on all article columns, then leave out each one in turn."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.numeric import ratio
from presslens.functions.vectors import (
    one_hot_vector,
    concat_vectors,
    drop_vector_columns,
)
from presslens.models.linear import LinearScorer, score_models
from presslens.models.text_models import METADATA_LOGISTIC, fit_vectorizers
from presslens.models.training_set import TrainingSet
from presslens.operators.categories import top_k_values
from presslens.operators.distribution import run_concurrently
from presslens.operators.labelling import with_prediction
from presslens.operators.metrics import (
    OUTCOMES,
    count_outcomes_on_grid,
    log_loss,
    with_rates,
)

CATEGORY_FIELDS = ("domain", "authors", "source")
BLOCKS = ("content", "metadata", *CATEGORY_FIELDS)
NONE = "none"


def run_feature_ablation(
    train: DataFrame, val: DataFrame, n_categories: int = 99
) -> DataFrame:
    """Return confusion counts, F1 and log loss on ``val`` for the full model and each ``left_out`` feature block.

    Both inputs need ``isfake``, preprocessed ``content``, ``meta_text`` and the category fields. Vocabularies and
    categories are fitted on ``train`` only. The models are fitted concurrently and score ``val`` in a single pass.
    """
    spark = train.sparkSession
    blocks = [
        (vectorizer.vector(), vectorizer.width)
        for vectorizer in fit_vectorizers(METADATA_LOGISTIC, train)
    ]
    categories = run_concurrently(
        spark, lambda field: top_k_values(train, field, n_categories), CATEGORY_FIELDS
    )
    for field, values in zip(CATEGORY_FIELDS, categories):
        # Index 0 is reserved for values outside the top categories.
        category_index = F.zeroifnull(
            F.array_position(F.lit(values).cast("array<string>"), F.col(field))
        )
        blocks.append(
            (one_hot_vector(category_index, len(values) + 1), len(values) + 1)
        )
    vectors, widths = zip(*blocks)
    features = concat_vectors(*vectors)
    offsets = np.cumsum([0, *widths]).tolist()
    full_set = TrainingSet.of(train.withColumn("vector", features), offsets[-1])
    block_ranges = {NONE: range(0)} | dict(
        zip(BLOCKS, map(range, offsets, offsets[1:]))
    )

    def fit_without(left_out: range) -> LinearScorer:
        ablated = full_set.rows.withColumn(
            "vector", drop_vector_columns("vector", left_out)
        )
        model = METADATA_LOGISTIC.fit(
            TrainingSet.of(ablated, full_set.width - len(left_out))
            if left_out
            else full_set
        )
        return LinearScorer(
            np.insert(model.weights, left_out.start, np.zeros(len(left_out))),
            model.intercept,
        )

    models = run_concurrently(spark, fit_without, block_ranges.values())
    scored = score_models(val.withColumn("vector", features), models, "trial")
    predictions = with_prediction(scored).withColumn("loss", log_loss())
    trial_metrics = with_rates(
        count_outcomes_on_grid(predictions, {"trial": range(len(models))}, ["loss"])
    )
    mean_loss = ratio(F.col("loss"), F.col("n"))
    return trial_metrics.select(
        F.lit(list(block_ranges))[F.col("trial")].alias("left_out"),
        F.col("n").alias("n_val"),
        *OUTCOMES,
        F.col("f1").alias("val_f1"),
        mean_loss.alias("val_loss"),
        (mean_loss - F.first(mean_loss).over(Window.orderBy("trial"))).alias(
            "loss_change"
        ),
    )
