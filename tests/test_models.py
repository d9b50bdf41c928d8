"""Classifier tests: held-out accuracy, optimality, test set leakage, and degenerate input."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors

from presslens.functions.vectors import as_matrix
from presslens.jobs.corpus import build_texts_from_articles
from presslens.jobs.scoring import score_bundles, score_table
from presslens.jobs.training import train_text_model
from presslens.models import linear
from presslens.models.linear import fit_logistic, fit_naive_bayes
from presslens.models.svm import fit_svm, fit_svms
from presslens.models.training_set import TrainingSet
from presslens.models.tuning import C_VALUES
from presslens.operators import distribution
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import TFIDF
from presslens.plans import scoring, splits
from presslens.plans.features_sql import BOW_FEATURES_SQL
from presslens.plans.preparation_sql import PREPARE_CLAIMS_SQL
from presslens.plans.scoring_sql import SCORE_ARTICLES_SQL
from presslens.plans.splits_sql import LABEL_ARTICLES_SQL
from presslens.sources.storage import Workspace
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    write_table,
    write_tables,
)


@pytest.fixture(scope="module")
def assigned(spark, medium_data) -> dict[int, dict]:
    return {
        row["row_no"]: row
        for row in collect_rows(splits.duplicate_free_test_set(spark, medium_data))
    }


def hinge_objective(
    weights: np.ndarray,
    intercept: float,
    vectors: np.ndarray,
    signs: np.ndarray,
    c: float,
) -> float:
    return (
        c * (np.maximum(1 - signs * (vectors @ weights + intercept), 0) ** 2).sum()
        + weights @ weights / 2
    )


def min_hinge_objective(
    vectors: np.ndarray, gram: np.ndarray, signs: np.ndarray, c: float
) -> float:
    """Return the exact minimum by refitting ridge regression on margin violators until the active set is stable."""
    active_set = np.arange(len(signs))
    for _ in range(100):
        system = np.pad(
            gram[np.ix_(active_set, active_set)] + np.eye(len(active_set)) / (2 * c),
            (0, 1),
            constant_values=1,
        )
        system[-1, -1] = 0
        *dual_coefs, intercept = np.linalg.solve(
            system, np.append(signs[active_set], 0)
        )
        margin_violators = np.flatnonzero(
            signs * (gram[:, active_set] @ dual_coefs + intercept) < 1
        )
        if np.array_equal(margin_violators, active_set):
            return hinge_objective(
                dual_coefs @ vectors[active_set], intercept, vectors, signs, c
            )
        active_set = margin_violators
    raise AssertionError("the exact solver did not settle")


def test_svm_sweep_converges_to_optimum_for_every_c(spark, medium_data, tmp_path):
    input_paths = (
        f"{medium_data}/{name}.parquet" for name in ("articles", "stop_words")
    )
    texts_df = build_texts_from_articles(
        *input_paths, Workspace(spark, str(tmp_path))
    ).filter("split = 'train'")
    vectorizer = Vectorizer.fit(TFIDF, texts_df)
    train = TrainingSet.of(
        texts_df.withColumn("vector", vectorizer.vector()), vectorizer.width
    )
    train_table = train.rows.toArrow()
    vectors = as_matrix(train_table["vector"]).dense()
    signs = 2 * train_table["isfake"].to_numpy() - 1
    gram = vectors @ vectors.T
    for c, scorer in zip(C_VALUES, fit_svms(train, C_VALUES)):
        objective = hinge_objective(scorer.weights, scorer.intercept, vectors, signs, c)
        assert objective == pytest.approx(
            min_hinge_objective(vectors, gram, signs, c), rel=0.002
        )


def test_variance_floor_does_not_change_solution(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 4)) * [1, 1, 0.1, 3]
    rows = [(int(v[0] + v[1] + rng.normal() > 0.5), Vectors.dense(v)) for v in vectors]
    train = TrainingSet.of(spark.createDataFrame(rows, ["isfake", "vector"]), 4)
    with_floor = fit_logistic(train, 0.1)
    monkeypatch.setattr(
        linear,
        "_with_variance_floor",
        lambda train, balanced, _: train.weighted(balanced),
    )
    baseline = fit_logistic(train, 0.1)
    assert [*with_floor.weights, with_floor.intercept] == pytest.approx(
        [*baseline.weights, baseline.intercept], abs=0.01
    )


def test_score_bundles_rejects_metadata_model(spark, tmp_path):
    with pytest.raises(ValueError, match="no metadata"):
        score_bundles(spark, *[str(tmp_path)] * 4, model="metadata_logistic")


def test_held_out_rows_do_not_leak_and_saved_model_reproduces_scores(
    spark, small_data, tmp_path
):
    articles_path = f"{small_data}/articles.parquet"
    stop_words_path = f"{small_data}/stop_words.parquet"
    predictions = collect_rows(
        train_text_model(spark, articles_path, stop_words_path, str(tmp_path / "first"))
    )
    train_ids = {row["row_no"] for row in predictions if row["split"] == "train"}
    altered_rows = [
        (
            row
            if row["row_no"] in train_ids
            else row | {"content": "something else entirely"}
        )
        for row in pq.read_table(articles_path).to_pylist()
    ]
    altered_path = write_table(tmp_path / "altered.parquet", "articles", altered_rows)
    train_text_model(spark, altered_path, stop_words_path, str(tmp_path / "again"))
    original_weights, retrained_weights = (
        pq.read_table(tmp_path / run / "weights").to_pylist()
        for run in ("first", "again")
    )
    assert_same_rows(retrained_weights, original_weights)

    scores_df = score_table(
        spark,
        articles_path,
        stop_words_path,
        str(tmp_path / "first" / "weights"),
        str(tmp_path),
    )
    scores = {row["row_no"]: row["score"] for row in collect_rows(scores_df)}
    assert [scores[row["row_no"]] for row in predictions] == [
        row["score"] for row in predictions
    ]
    n_test = sum(row["split"] == "test" for row in predictions)
    assert pq.read_table(tmp_path / "first" / "test_vectors").num_rows == n_test
    assert pq.read_table(tmp_path / "first" / "report").num_rows == 8


def test_join_scoring_matches_reference_when_model_is_too_large_to_broadcast(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", 1_000)
    scores_df = scoring.score_articles(spark, small_data)
    assert_same_rows(collect_rows(scores_df), run_sql(SCORE_ARTICLES_SQL, small_data))


def test_naive_bayes_matches_closed_form_solution(spark):
    rows = [(0, Vectors.sparse(3, {0: 3.0})), (1, Vectors.sparse(3, {0: 1.0, 1: 4.0}))]
    scorer = fit_naive_bayes(
        TrainingSet.of(spark.createDataFrame(rows, ["isfake", "vector"]), 3)
    )
    assert scorer.weights == pytest.approx(
        np.log(np.array([2, 5, 1]) / 8) - np.log(np.array([4, 1, 1]) / 6)
    )
    assert scorer.intercept == 0


@pytest.fixture(scope="module")
def told_by_their_feed(spark, tmp_path_factory) -> str:
    articles = [
        {"row_no": n, "type": ["reliable", "fake"][n % 2], "source": f"feed{n % 2}"}
        for n in range(200)
    ]
    return write_tables(tmp_path_factory.mktemp("feeds"), articles=articles)


def write_empty_vocabulary_data(data_dir: Path, n_articles: int) -> str:
    types = ["reliable", "fake", "fake"]
    articles = [
        {"row_no": n, "type": types[n % 3], "content": "?"} for n in range(n_articles)
    ]
    return write_tables(data_dir, articles=articles)


@pytest.fixture(scope="module")
def one_termless_article(spark, tmp_path_factory) -> str:
    return write_empty_vocabulary_data(tmp_path_factory.mktemp("one"), 1)


@pytest.fixture(scope="module")
def twelve_termless_articles(spark, tmp_path_factory) -> str:
    return write_empty_vocabulary_data(tmp_path_factory.mktemp("twelve"), 12)
