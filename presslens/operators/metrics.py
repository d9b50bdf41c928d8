"""Binary classification metrics. Fake (1) is the positive class throughout.

All rates derive from each group's four confusion matrix counts, so predictions are aggregated only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.numeric import ratio, softplus
from presslens.operators.distribution import broadcast_if_small
from presslens.operators.ordering import integer_range_buckets, with_running_aggregates
from presslens.operators.reshaping import build_value_grid
from presslens.sources.storage import materialize

# Maps each outcome to its (actual, predicted) labels.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def count_outcomes(
    predictions: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute n, tp, fp, fn and tn per group from ``isfake`` and ``prediction``, and sum any ``sum_cols``."""
    return predictions.groupBy(*group_cols).agg(
        *_outcome_counts(), *(F.sum(name).alias(name) for name in sum_cols)
    )


def merge_outcome_counts(
    outcomes: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum partial outcome counts by group."""
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n", *OUTCOMES, *sum_cols)
    )
    return outcomes.groupBy(*group_cols).agg(*totals)


def count_outcomes_on_grid(
    predictions: DataFrame, grid: Mapping[str, Sequence], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`count_outcomes`, zero-filling any combination in ``grid`` that has no predictions."""
    outcomes = count_outcomes(predictions, list(grid), sum_cols)
    grid_df = build_value_grid(predictions.sparkSession, grid)
    return merge_outcome_counts(
        outcomes.unionByName(grid_df, allowMissingColumns=True), list(grid), sum_cols
    )


def with_rates(
    outcomes: DataFrame, rates: Sequence[str] = ("accuracy", "f1")
) -> DataFrame:
    """Add the requested rates: accuracy, precision_rate, recall_rate or f1. A zero denominator gives 0."""
    rate_exprs = {"accuracy": _accuracy(), **_class_rates("tp", "fp", "fn")}
    return outcomes.withColumns({name: rate_exprs[name] for name in rates})


def per_class_report(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a classification report with a row per group and ``scope``: real, fake, macro and weighted."""
    real = _class_rates("tn", "fn", "fp")
    fake = _class_rates("tp", "fp", "fn")
    n, n_fake = F.col("n"), F.col("tp") + F.col("fn")
    macro = {name: (real[name] + fake[name]) / 2 for name in real}
    weighted = {
        name: ratio(real[name] * (n - n_fake) + fake[name] * n_fake, n) for name in real
    }

    def build_row(scope: str, rates: Mapping[str, Column], support: Column) -> Column:
        rate_cols = (rate.alias(name) for name, rate in rates.items())
        return F.struct(
            F.lit(scope).alias("scope"), *rate_cols, support.alias("support")
        )

    rows = F.array(
        build_row("real", real, n - n_fake),
        build_row("fake", fake, n_fake),
        build_row("macro", macro, n),
        build_row("weighted", weighted, n),
    )
    return outcomes.select(*group_cols, F.inline(rows), _accuracy().alias("accuracy"))


def confusion_table(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's confusion matrix, with one row per actual class."""
    rows = F.stack(F.lit(2), F.lit("Real"), "tn", "fp", F.lit("Fake"), "fn", "tp")
    return outcomes.select(
        *group_cols, rows.alias("actual", "predicted_real", "predicted_fake")
    )


def confusion_report(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the :func:`confusion_table` rows with per-class support and rates, plus group accuracy."""

    def build_row(
        actual: str, pred_real_col: str, pred_fake_col: str, rates: Mapping[str, Column]
    ) -> Column:
        return F.struct(
            F.lit(actual).alias("actual"),
            (F.col(pred_real_col) + F.col(pred_fake_col)).alias("support"),
            F.col(pred_real_col).alias("predicted_real"),
            F.col(pred_fake_col).alias("predicted_fake"),
            *(rate.alias(name) for name, rate in rates.items()),
        )

    real = _class_rates("tn", "fn", "fp")
    fake = _class_rates("tp", "fp", "fn")
    rows = F.array(
        build_row("Real", "tn", "fp", real), build_row("Fake", "fn", "tp", fake)
    )
    return outcomes.select(*group_cols, F.inline(rows), _accuracy().alias("accuracy"))


def per_slice_means(predictions: DataFrame, slice_col: str) -> DataFrame:
    """Return the article count, mean prediction and mean score per slice, rounded to three decimals."""
    return predictions.groupBy(slice_col).agg(
        F.count("*").alias("n_articles"),
        F.round(F.avg("prediction"), 3).alias("mean_guess"),
        F.round(F.avg("score"), 3).alias("mean_score"),
    )


def log_loss() -> Column:
    """Return the per-row log loss of ``score`` against ``isfake``. It is finite for any finite score."""
    return softplus(
        F.when(F.col("isfake") == 1, -F.col("score")).otherwise(F.col("score"))
    )


def per_batch_metrics(
    predictions: DataFrame, group_cols: Sequence[str], order_col: str, batch_size: int
) -> DataFrame:
    """Compute log loss, accuracy and F1 for consecutive batches, along with their per-group means."""
    ranked = with_running_aggregates(
        materialize(predictions),
        group_cols,
        integer_range_buckets(order_col, 64),
        order_col,
        {"place": F.lit(1)},
    )
    outcomes = ranked.groupBy(
        *group_cols, F.expr(f"(place - 1) div {batch_size}").alias("batch_no")
    ).agg(*_outcome_counts(), F.avg(log_loss()).alias("loss"))
    batch_metrics = materialize(with_rates(outcomes).drop(*OUTCOMES))
    means = (F.avg(name).alias(f"mean_{name}") for name in ("loss", "accuracy", "f1"))
    return batch_metrics.join(
        broadcast_if_small(batch_metrics.groupBy(*group_cols).agg(*means)),
        list(group_cols),
    )


def _outcome_counts() -> list[Column]:
    counts = (
        F.count_if(
            (F.col("isfake") == actual) & (F.col("prediction") == predicted)
        ).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return [F.count("*").alias("n"), *counts]


def _accuracy() -> Column:
    return ratio(F.col("tp") + F.col("tn"), F.col("n"))


def _class_rates(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision_rate": ratio(tp, tp + fp),
        "recall_rate": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }
