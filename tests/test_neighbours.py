"""Test nearest neighbours and SMOTE oversampling against a brute-force search."""

from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from presslens.plans import embeddings
from presslens.plans.embeddings_sql import POOL_TOKEN_VECTORS_SQL
from presslens.plans.splits_sql import LABEL_ARTICLES_SQL
from presslens.sources.storage import materialize
from tests.support import assert_same_rows, collect_rows, run_sql, runs, write_tables

Points = dict[int, np.ndarray]


def brute_force_neighbours(points: Points) -> list[dict]:
    ids = np.array(list(points))
    matrix = np.array(list(points.values()))
    rows = []
    for point_id, vector in points.items():
        distances = np.sqrt(((matrix - vector) ** 2).sum(axis=1))
        nearest = [
            idx for idx in np.lexsort((ids, distances))[:6] if ids[idx] != point_id
        ][:5]
        rows += [
            {
                "id": point_id,
                "place": rank,
                "neighbour_id": int(ids[idx]),
                "distance": float(distances[idx]),
            }
            for rank, idx in enumerate(nearest, start=1)
        ]
    return rows


def neighbour_error_rate(points: Points, pairs: list[tuple[int, int]]) -> float:
    matrix = np.array(list(points.values()))
    # Each point is nearest to itself, so its fifth neighbour is at index 5.
    fifth_idx = np.argpartition(
        (matrix**2).sum(axis=1) - 2 * matrix @ matrix.T, 5, axis=1
    )[:, 5]
    knn_radius = dict(zip(points, np.linalg.norm(matrix - matrix[fifth_idx], axis=1)))
    return fmean(
        np.linalg.norm(points[a] - points[b]) > knn_radius[a] + 1e-7 for a, b in pairs
    )


def assert_close_neighbours(points: Points, rows: list[dict]) -> None:
    pairs = [(row["id"], row["neighbour_id"]) for row in rows]
    assert Counter(a for a, b in set(pairs) if a != b) == dict.fromkeys(points, 5)
    true_distances = [np.linalg.norm(points[a] - points[b]) for a, b in pairs]
    assert [row["distance"] for row in rows] == pytest.approx(true_distances, abs=1e-6)
    assert neighbour_error_rate(points, pairs) <= 0.2


def make_points_df(spark, points: Points, sparse: bool = False):
    def to_vector(values: np.ndarray):
        nonzero = np.flatnonzero(values)
        return (
            Vectors.sparse(len(values), nonzero, values[nonzero])
            if sparse
            else Vectors.dense(values)
        )

    return materialize(
        spark.createDataFrame(
            [(n, to_vector(v)) for n, v in points.items()], ["id", "vector"]
        )
    )


def make_point_cloud(kind: str) -> Points:
    rng = np.random.default_rng(4)
    if kind == "ties":
        matrix = rng.integers(0, 7, (900, 4)).astype(float)
    elif kind == "far from the origin":
        matrix = 1e6 + rng.normal(size=(600, 3))
    elif kind == "sparse":
        matrix = rng.poisson(0.05, (700, 300)) * rng.random((700, 300))
    else:
        matrix = np.vstack(
            [rng.normal(size=(1_000, 32)), np.zeros((500, 32)), np.full((1, 32), 1e4)]
        )
    return dict(zip(rng.permutation(len(matrix)).tolist(), matrix))


def make_structured_point_cloud(n: int, sparse: bool) -> Points:
    """Generate noisy rank-8 embeddings or, if sparse, L2-normalised term vectors in clusters of ten."""
    rng = np.random.default_rng(n)
    if not sparse:
        return dict(
            enumerate(
                rng.normal(size=(n, 8)) @ rng.normal(size=(8, 32))
                + rng.normal(0, 0.3, (n, 32))
            )
        )
    cluster_terms = (rng.random((n // 10, 200)) < 0.06).repeat(10, axis=0)
    counts = rng.poisson(2 * cluster_terms + 0.02) + np.eye(1, 200)
    return dict(enumerate(counts / np.linalg.norm(counts, axis=1, keepdims=True)))


@pytest.fixture(scope="module")
def classes(medium_data) -> tuple[Points, Points]:
    """Return the pooled vectors of the real (minority) and fake (majority) articles."""
    rows = run_sql(
        f"""SELECT row_no, isfake, list(val ORDER BY dim) AS vector
            FROM ({POOL_TOKEN_VECTORS_SQL}) JOIN ({LABEL_ARTICLES_SQL}) USING (row_no) GROUP BY ALL""",
        medium_data,
    )
    return tuple(
        {r["row_no"]: np.array(r["vector"]) for r in rows if r["isfake"] == c}
        for c in (0, 1)
    )


def test_minority_neighbours_match_brute_force(spark, medium_data, classes):
    columns = ("id", "place", "neighbour_id", "distance")
    exact_df = embeddings.minority_neighbours(spark, medium_data).toDF(*columns)
    assert_same_rows(collect_rows(exact_df), brute_force_neighbours(classes[0]))
    approx_df = embeddings.minority_neighbours_approx(spark, medium_data).toDF(*columns)
    assert_close_neighbours(classes[0], collect_rows(approx_df))


def test_smote_balances_classes(spark, medium_data, classes):
    real, fake = classes
    rows = collect_rows(embeddings.smote_oversample(spark, medium_data))
    assert sorted(row["synthetic_no"] for row in rows) == list(
        range(1, len(fake) - len(real) + 1)
    )
    pairs = [(row["base_row_no"], row["neighbour_row_no"]) for row in rows]
    assert neighbour_error_rate(real, pairs) <= 0.2
    base_counts = Counter(base for base, _ in pairs)
    assert max(base_counts.values()) - min(base_counts[row_no] for row_no in real) <= 1
    assert fmean(row["gap"] for row in rows) == pytest.approx(0.5, abs=0.07)
    for row, (base, neighbour) in zip(rows, pairs):
        assert row["isfake"] == 0 and base != neighbour and 0 <= row["gap"] < 1
        assert np.allclose(
            row["vector"], real[base] + row["gap"] * (real[neighbour] - real[base])
        )


def test_neighbour_and_smote_plans_handle_large_minority_class(spark, tmp_path):
    tokens = {
        n: vector[:16].astype(np.float32)
        for n, vector in make_structured_point_cloud(8_000, sparse=False).items()
    }
    data_dir = write_tables(
        tmp_path,
        articles=[
            {"row_no": n, "type": "reliable" if n < 3_000 else "fake"} for n in tokens
        ],
        encoder_outputs=[
            {"row_no": n, "attention_mask": [1], "token_vectors": [v]}
            for n, v in tokens.items()
        ],
    )
    real = {n: np.tile(tokens[n], 2).astype(float) for n in range(3_000)}
    columns = ("id", "place", "neighbour_id", "distance")
    assert_close_neighbours(
        real,
        collect_rows(
            embeddings.minority_neighbours_approx(spark, data_dir).toDF(*columns)
        ),
    )
    exact_df = embeddings.minority_neighbours(spark, data_dir).toDF(*columns)
    assert_same_rows(collect_rows(exact_df), brute_force_neighbours(real))
    pairs = (
        embeddings.smote_oversample(spark, data_dir)
        .select("base_row_no", "neighbour_row_no")
        .collect()
    )
    assert len(pairs) == 2_000 and neighbour_error_rate(real, pairs) <= 0.2


@runs(
    [
        embeddings.minority_neighbours,
        embeddings.minority_neighbours_approx,
        embeddings.smote_oversample,
    ],
    "awkward_data",
    "empty_data",
)
def test_empty_minority_class_returns_no_rows(result):
    assert result.rows == []
