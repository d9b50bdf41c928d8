"""Linear classifiers fitted with MLlib.

``c`` is the inverse regularization strength: the objective is c times the summed loss plus half the
squared L2 norm of the weights. MLlib averages the loss instead, so ``regParam`` is set to 1 / (c * rows).
Training stops when twenty iterations improve the objective by less than ``tolerance`` times its initial value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.vectors import dot, project
from presslens.models.training_set import TrainingSet

MAX_ITERATIONS = 1_000
SMOOTHING = 1.0

# Variance floor as a multiple of the regularization parameter. This value converged in the fewest iterations.
VARIANCE_FLOOR = 10_000

_COLUMNS = {"featuresCol": "vector", "labelCol": "isfake"}


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    intercept: float

    @classmethod
    def for_larger_class(cls, train: TrainingSet) -> "LinearScorer":
        """Return a fallback that always predicts the majority class, for when no model can be fitted."""
        return cls(np.zeros(train.width), float(np.sign(train.n_fake - train.n_real)))

    def score(self, vector: Column | str) -> Column:
        return dot(vector, self.weights) + self.intercept

    def scored(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", self.score("vector"))


def score_models(
    rows: DataFrame, models: Sequence[LinearScorer], index_col: str
) -> DataFrame:
    """Score each ``vector`` with every model in one pass, returning (isfake, model index as ``index_col``, score)."""
    dot_products = vector_to_array(
        project("vector", np.column_stack([model.weights for model in models]))
    )
    intercept = F.lit([float(model.intercept) for model in models])[F.col(index_col)]
    exploded = rows.select("isfake", F.posexplode(dot_products).alias(index_col, "sum"))
    return exploded.select(
        "isfake", index_col, (F.col("sum") + intercept).alias("score")
    )


def fit_logistic(
    train: TrainingSet, c: float = 1.0, balanced: bool = False, tolerance: float = 1e-4
) -> LinearScorer:
    """Fit a logistic regression model. Scores are log-odds."""
    if not train.is_learnable:
        return LinearScorer.for_larger_class(train)
    reg_param = 1 / (c * train.size)
    estimator = LogisticRegression(
        regParam=reg_param,
        tol=tolerance,
        maxIter=MAX_ITERATIONS,
        standardization=False,
        weightCol="weight",
        **_COLUMNS,
    )
    model = estimator.fit(
        _with_variance_floor(train, balanced, VARIANCE_FLOOR * reg_param)
    )
    return LinearScorer(model.coefficients.toArray(), model.intercept)


def fit_naive_bayes(train: TrainingSet) -> LinearScorer:
    """Fit a multinomial naive Bayes model. Scores are the posterior log-odds of fake versus real."""
    if not train.is_learnable:
        return LinearScorer.for_larger_class(train)
    model = NaiveBayes(smoothing=SMOOTHING, **_COLUMNS).fit(train.rows)
    real_log_probs, fake_log_probs = model.theta.toArray()
    return LinearScorer(
        fake_log_probs - real_log_probs, float(model.pi[1] - model.pi[0])
    )


def build_naive_bayes_table(
    labels: DataFrame, term_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute multinomial naive Bayes parameters, with one row per class and vocabulary term.

    ``labels`` holds the ``isfake`` label of each text, and ``term_counts`` holds (isfake, term, n_occurrences).
    """
    zero_counts = vocabulary.select(
        F.explode(F.lit([0, 1])).alias("isfake"),
        "term",
        F.lit(0).alias("n_occurrences"),
    )
    counts = (
        term_counts.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("isfake", "term")
        .agg(F.sum("n_occurrences").alias("n_occurrences"))
    )
    smoothed = F.col("n_occurrences") + SMOOTHING
    likelihood = smoothed / F.sum(smoothed).over(Window.partitionBy("isfake"))
    prior = F.count("*") / labels.select(F.count("*")).scalar()
    priors = labels.groupBy("isfake").agg(F.ln(prior).alias("log_prior"))
    return counts.withColumn("log_likelihood", F.ln(likelihood)).join(priors, "isfake")


def _with_variance_floor(
    train: TrainingSet, balanced: bool, variance_floor: float
) -> DataFrame:
    """Return the weighted rows plus a synthetic row that adds ``variance_floor`` to every feature's variance.

    MLlib always scales features by their standard deviation internally. This inflates rare terms, so fitting
    on term vectors takes hundreds of iterations. The synthetic row is an extreme outlier with a tiny weight,
    so it controls the feature scaling without affecting the objective or the solution.
    """
    outlier_value = 1e9
    synthetic_row = train.rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("isfake"),
        array_to_vector(F.array_repeat(F.col("id") + outlier_value, train.width)).alias(
            "vector"
        ),
        F.lit(variance_floor * train.size / outlier_value**2).alias("weight"),
    )
    return train.weighted(balanced).unionByName(synthetic_row).coalesce(train.tasks)
