"""Tuning of the SVM regularisation parameter on a fixed validation set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslens.models.linear import score_models
from presslens.models.svm import fit_svms
from presslens.models.training_set import TrainingSet
from presslens.operators.labelling import with_prediction
from presslens.operators.metrics import OUTCOMES, count_outcomes_on_grid, with_rates
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import TFIDF

# Eight values from 0.0001 to 10, evenly spaced on a log scale.
C_VALUES = tuple(10 ** (-4 + 5 * trial / 7) for trial in range(8))


def sweep_svm_c(
    train: DataFrame, val: DataFrame, c_values: Sequence[float] = C_VALUES
) -> DataFrame:
    """Return one row per value of C with its validation metrics, its rank (``place``) and a ``best`` flag.

    Both inputs need ``isfake`` and preprocessed ``content``. Features are computed once, the models are
    trained together, and all of them score ``val`` in a single pass.
    """
    vectorizer = Vectorizer.fit(TFIDF, train)
    training_set = TrainingSet.of(
        train.withColumn("vector", vectorizer.vector()), vectorizer.width
    )
    models = fit_svms(training_set, c_values)

    predictions = with_prediction(
        score_models(val.withColumn("vector", vectorizer.vector()), models, "trial")
    )
    trials = with_rates(
        count_outcomes_on_grid(predictions, {"trial": range(len(c_values))})
    )
    return trials.select(
        "trial",
        F.lit(list(c_values))[F.col("trial")].alias("c"),
        F.col("n").alias("n_val"),
        *OUTCOMES,
        F.col("accuracy").alias("val_accuracy"),
        F.col("f1").alias("val_f1"),
        F.row_number()
        .over(Window.orderBy(F.desc("f1"), F.desc("accuracy"), "trial"))
        .alias("place"),
        (F.row_number().over(Window.orderBy(F.desc("f1"), "trial")) == 1).alias("best"),
    )
