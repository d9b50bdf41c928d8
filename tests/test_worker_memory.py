"""Test that peak worker memory stays close to the input batch plus output size, regardless of text length."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from presslens.functions.cleaning import preprocess_text
from presslens.functions.terms import fold_accents
from presslens.functions.vectors import SparseRows, as_matrix, dot
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import BAG_OF_WORDS

# Keep a reference to each Arrow memory pool: it must outlive the arrays allocated from it.
POOLS = []


@pytest.fixture
def bare_functions(spark, monkeypatch):
    """Patch arrow_udf so column functions return the underlying per-batch Python function."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda *columns: func)


def run_with_peak_memory(
    func: Callable[[pa.Array], pa.Array], batch: pa.Array
) -> tuple[pa.Array, int]:
    default_pool = pa.default_memory_pool()
    POOLS.append(pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(POOLS[-1])
    tracemalloc.start()
    try:
        return func(batch), tracemalloc.get_traced_memory()[1] + POOLS[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)


def test_vectorizing_long_texts_uses_bounded_memory(bare_functions):
    repeats = [0, 70_000, *range(1_200), 0]
    batch = pa.array([["red", "fox", "ran"] * n for n in repeats])
    terms = pa.array(
        ["fox", "red fox", "ran red", "fox red", "red fox ran", "fox", None, "red "]
    )
    vectors, peak_bytes = run_with_peak_memory(
        Vectorizer(BAG_OF_WORDS, terms, None).vector(), batch
    )
    assert np.array_equal(
        as_matrix(vectors).dense(),
        [[n, n, max(n - 1, 0), 0, 0, 0, 0, 0] for n in repeats],
    )
    assert peak_bytes < 50e6


def test_preprocessing_long_texts_uses_bounded_memory(bare_functions):
    batch = pa.array([None, *("The cats " * n for n in range(2_000)), None])
    texts, peak_bytes = run_with_peak_memory(preprocess_text("text", {"the"}), batch)
    assert texts.to_pylist() == [
        None,
        *(" ".join(["cat"] * n) for n in range(2_000)),
        None,
    ]
    assert peak_bytes < 1.5 * batch.nbytes


def test_accent_folding_long_texts_uses_bounded_memory(bare_functions):
    batch = pa.array([None, *("été " * n for n in range(2_000))])
    texts, peak_bytes = run_with_peak_memory(fold_accents("text"), batch)
    assert texts.to_pylist() == [None, *("ete " * n for n in range(2_000))]
    assert peak_bytes < 2 * batch.nbytes


def test_distinct_long_tokens_use_bounded_memory_across_batches(bare_functions):
    preprocess = preprocess_text("text", set())
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")

    def run_task(offsets: pa.Array) -> pa.Array:
        for offset in offsets.to_pylist():
            # Synthetic data: distinct long strings without whitespace, like those found in scraped pages.
            batch = pa.array(
                [
                    str(n).translate(digits_to_letters) + "x" * 2_000
                    for n in range(offset, offset + 500)
                ]
            )
            assert preprocess(batch).equals(batch)
        return offsets

    assert run_with_peak_memory(run_task, pa.array(range(0, 12_000, 500)))[1] < 35e6


def make_fully_populated_vectors(n_rows: int, n_features: int) -> pa.Array:
    indices = np.tile(np.arange(n_features), n_rows)
    return SparseRows(
        np.arange(n_rows + 1) * n_features, indices, np.ones(len(indices)), n_features
    ).to_arrow()


def test_scoring_long_vectors_uses_bounded_memory(bare_functions):
    batch = make_fully_populated_vectors(5_000, 1_000)
    scores, peak_bytes = run_with_peak_memory(dot("vector", np.arange(1_000.0)), batch)
    assert scores.to_pylist() == [499_500] * 5_000
    assert peak_bytes < batch.nbytes / 4
