"""Tests that the storage, shuffle and iteration costs of model fitting grow no faster than the input."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import functions as F

from presslens.functions.vectors import (
    DenseRows,
    Rows,
    SparseRows,
    one_hot_vector,
    select_indices,
)
from presslens.models import svm, training_set
from presslens.models.training_set import TrainingSet
from presslens.operators.task_sums import sum_arrays


def test_partition_count_grows_only_above_max_rows_per_task(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(20_000 * cores, numPartitions=4 * cores).select(
        (F.col("id") % 2).cast("int").alias("isfake"),
        one_hot_vector(F.col("id") % 2, 2).alias("vector"),
    )
    assert TrainingSet.of(df, 2).rows.rdd.getNumPartitions() == cores
    monkeypatch.setattr(training_set, "MAX_ROWS_PER_TASK", 12_000)
    assert TrainingSet.of(df, 2).rows.rdd.getNumPartitions() == 2 * cores


def test_select_indices_preserves_sparsity(spark):
    df = spark.createDataFrame(
        [(Vectors.sparse(9, {1: 2.0, 4: 3.0, 7: 5.0}),), (Vectors.sparse(9, {}),)],
        ["vector"],
    )
    selected = [
        vector
        for (vector,) in df.select(
            select_indices("vector", np.array([7, 0, 1]))
        ).collect()
    ]
    assert all(isinstance(vector, SparseVector) for vector in selected)
    assert [vector.toArray().tolist() for vector in selected] == [[5, 0, 2], [0, 0, 0]]


def make_labelled_vectors_df(spark, rows: Rows, labels: np.ndarray):
    vectors = rows.to_arrow()
    vector_udf = F.arrow_udf(lambda ids: vectors.take(ids), VectorUDT())
    label_udf = F.arrow_udf(
        lambda ids: pa.array(labels.astype(np.int32)).take(ids), "int"
    )
    return spark.range(len(rows)).select(
        "id", label_udf("id").alias("isfake"), vector_udf("id").alias("vector")
    )


@pytest.fixture(scope="module")
def term_vectors(spark) -> TrainingSet:
    """Build a sparse training set with a few very common terms and many rare ones."""
    rng = np.random.default_rng(7)
    n_rows = 6_000
    n_features = 1_000
    terms = (n_features ** rng.random(30 * n_rows)).astype(int)
    rows = SparseRows.from_entries(
        np.arange(n_rows).repeat(30),
        terms,
        np.full(len(terms), 0.3),
        n_rows,
        n_features,
    )
    scores = rows.dot(rng.normal(size=n_features)) + rng.normal(0, 2, n_rows)
    return TrainingSet.of(
        make_labelled_vectors_df(spark, rows, scores > np.median(scores)), n_features
    )


def logged_fits(caplog) -> list[tuple[float, int]]:
    """Return the objective value and pass count of each logged SVM fit."""
    return [record.args for record in caplog.records if record.name == svm.log.name]


def test_preconditioning_reaches_same_optimum_in_fewer_passes(
    term_vectors, caplog, monkeypatch
):
    caplog.set_level(logging.INFO, svm.log.name)
    svm.fit_svm(term_vectors)
    monkeypatch.setattr(svm, "DIAGONAL_SHARE", 0)
    svm.fit_svm(term_vectors)
    (objective, passes), (baseline_objective, baseline_passes) = logged_fits(caplog)
    assert objective == pytest.approx(baseline_objective, rel=svm.TOLERANCE)
    assert passes < baseline_passes / 2


def test_pass_count_stays_bounded_with_ten_times_the_rows(spark, caplog):
    caplog.set_level(logging.INFO, svm.log.name)
    rng, n_features = np.random.default_rng(13), 5_000
    for n_rows in (6_000, 60_000):
        terms = (n_features ** rng.random(30 * n_rows)).astype(int)
        rows = SparseRows.from_entries(
            np.arange(n_rows).repeat(30),
            terms,
            np.full(len(terms), 0.15),
            n_rows,
            n_features,
        )
        scores = rows.dot(rng.normal(size=n_features)) + rng.normal(0, 1, n_rows)
        signs = np.where(scores > np.median(scores), 1, -1)
        model = svm.fit_svm(
            TrainingSet.of(make_labelled_vectors_df(spark, rows, signs > 0), n_features)
        )
        loss_grads = (
            -2
            * signs
            * np.maximum(1 - signs * (rows.dot(model.weights) + model.intercept), 0)
        )
        gradient = np.append(
            model.weights + rows.weighted_sum(loss_grads), loss_grads.sum()
        )
        assert gradient @ gradient / 2 <= svm.TOLERANCE * (
            loss_grads @ loss_grads / 4 + model.weights @ model.weights / 2
        )
    (_, small_input_passes), (_, large_input_passes) = logged_fits(caplog)
    assert large_input_passes <= min(1.5 * small_input_passes, 20)


def test_fit_with_feature_map_converges_to_optimum(spark, caplog):
    caplog.set_level(logging.INFO, svm.log.name)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6_000, 3))
    frequencies = rng.normal(size=(3, 40))
    basis = rng.normal(size=(40, 30))
    labels = (vectors**2).sum(axis=1) + rng.normal(0, 2, len(vectors)) > 3
    feature_map = svm.FeatureMap(lambda rows: np.cos(rows.times(frequencies)), basis)
    (model,) = svm.fit_svms(
        TrainingSet.of(make_labelled_vectors_df(spark, DenseRows(vectors), labels), 3),
        [1.0],
        features=feature_map,
    )
    mapped = np.cos(vectors @ frequencies) @ basis
    signs = 2 * labels - 1
    hinge_losses = np.maximum(1 - signs * (mapped @ model.weights + model.intercept), 0)
    gradient = model.weights - 2 * (signs * hinge_losses) @ mapped
    ((objective, passes),) = logged_fits(caplog)
    assert gradient @ gradient / 2 <= svm.TOLERANCE * objective and passes < 30


def test_features_are_expanded_in_small_batches(spark):
    vectors = np.random.default_rng(9).normal(size=(6_000, 128))

    def expand(rows: Rows) -> np.ndarray:
        if len(rows) > 600:
            raise MemoryError(f"{len(rows)} rows at once")
        return rows.values[:, :2]

    train = TrainingSet.of(
        make_labelled_vectors_df(spark, DenseRows(vectors), vectors[:, 0] > 0), 128
    )
    (model,) = svm.fit_svms(train, [0.01], features=svm.FeatureMap(expand, np.eye(2)))
    assert (
        np.mean(
            (vectors[:, :2] @ model.weights + model.intercept > 0)
            == (vectors[:, 0] > 0)
        )
        > 0.99
    )
    assert svm._build_blocks(train, False).map(
        lambda block: len(block[0])
    ).sum() == len(vectors)


def test_fit_with_feature_map_scans_input_once(spark):
    vectors = np.random.default_rng(10).normal(size=(6_000, 2))
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("int")
    def count_reads(labels: pa.Array) -> pa.Array:
        rows_read.add(len(labels))
        return labels

    train = TrainingSet.of(
        make_labelled_vectors_df(spark, DenseRows(vectors), vectors[:, 0] > 0), 2
    )
    instrumented_train = replace(
        train, rows=train.rows.withColumn("isfake", count_reads("isfake"))
    )
    svm.fit_svms(
        instrumented_train, [0.001], features=svm.FeatureMap(DenseRows.dense, np.eye(2))
    )
    assert rows_read.value == len(vectors)


def test_c_sweep_shares_passes_across_models(spark, term_vectors, caplog):
    caplog.set_level(logging.INFO, svm.log.name)
    c_values = [0.001, 0.01, 0.1]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "sweep")
    try:
        sweep_models = svm.fit_svms(term_vectors, c_values)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    max_passes = max(passes for _, passes in logged_fits(caplog))
    assert len(sc.statusTracker().getJobIdsForGroup("sweep")) <= max_passes + 1
    assert sweep_models[1].weights == pytest.approx(
        svm.fit_svm(term_vectors, c_values[1]).weights
    )


def test_sum_arrays_collects_only_final_sum_to_driver(spark, monkeypatch):
    arrays = np.arange(2_000.0).reshape(10, 2, 100)
    original_collect = RDD.collect
    collected = []

    def collect_spy(rdd):
        collected.extend(results := original_collect(rdd))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    assert np.array_equal(
        sum_arrays(spark.sparkContext.parallelize(list(arrays), 12)), arrays.sum(axis=0)
    )
    assert sum(part.size for part in collected) == arrays[0].size


def test_vector_batches_fit_in_socket_buffer(spark, monkeypatch):
    monkeypatch.setattr(svm, "BLOCK_BYTES", 1 << 30)
    vectors = np.random.default_rng(11).normal(size=(4_000, 200))
    train = TrainingSet.of(
        make_labelled_vectors_df(spark, DenseRows(vectors), vectors[:, 0] > 0), 200
    )
    rows_per_block = (
        svm._build_blocks(train, False).map(lambda block: len(block[0])).collect()
    )
    assert (
        sum(rows_per_block) == len(vectors)
        and max(rows_per_block) * vectors[0].nbytes < 1e6
    )


def test_sparse_and_dense_gradients_match():
    rng = np.random.default_rng(12)
    rows = SparseRows.from_entries(
        rng.integers(1, 39, 60), rng.integers(0, 9, 60), rng.normal(size=60), 40, 9
    )
    zero_rows = rows.filtered(rows.values > 99)
    signs = np.ones(40)
    sample_weights = rng.random(40)
    models = [rng.normal(size=10), np.zeros(10), np.append(np.zeros(9), 2)]
    sparse_blocks = [(matrix, signs, sample_weights) for matrix in (rows, zero_rows)]
    dense_blocks = [
        (DenseRows(matrix.dense()), signs, sample_weights)
        for matrix in (rows, zero_rows)
    ]
    assert svm._losses_and_gradients(sparse_blocks, models) == pytest.approx(
        svm._losses_and_gradients(dense_blocks, models)
    )
