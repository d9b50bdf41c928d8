"""Tests for features and approximations that have no single reference SQL query."""

import math
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import filterfalse, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from presslens.operators import distribution
from presslens.operators.sketches import (
    estimate_distinct_count,
    build_distinct_sketches,
    frequent_items,
)
from presslens.plans import features, lengths, tokens
from presslens.plans.features_sql import ONE_HOT_CATEGORIES_SQL, TERM_STATISTICS_SQL
from presslens.plans.lengths_sql import SORTED_LENGTHS_SQL
from presslens.plans.preparation_sql import PREPROCESS_CORPUS_SQL
from presslens.plans.tokens_sql import EXACT_VOCABULARY_SIZES_SQL, RAW_TOKEN_COUNTS_SQL
from tests.support import assert_same_rows, collect_rows, run_sql, runs

DATA_FIXTURES = ("medium_data", "awkward_data", "empty_data")


def reference_term_counts(text: str, stop_words=()) -> Counter:
    unigrams = [token for token in re.findall(r"\w+", text) if token not in stop_words]
    return Counter(unigrams + [" ".join(pair) for pair in pairwise(unigrams)])


def most_frequent_terms(counts: Counter, size: int) -> set[str]:
    return set(sorted(counts, key=lambda term: (-counts[term], term))[:size])


def reference_folded_tfidf(data_dir: str) -> dict[int, dict[str, float]]:
    stop_words = {
        row["word"]
        for row in run_sql("FROM stop_words WHERE list_name = 'terms'", data_dir)
    }
    counts_by_doc = {}
    for article in run_sql(
        "SELECT row_no, coalesce(content, '') AS content FROM articles", data_dir
    ):
        decomposed = unicodedata.normalize("NFKD", article["content"].lower())
        folded = "".join(filterfalse(unicodedata.combining, decomposed))
        counts_by_doc[article["row_no"]] = reference_term_counts(folded, stop_words)
    doc_freq = Counter(term for counts in counts_by_doc.values() for term in counts)
    corpus_counts = Counter(
        term
        for counts in counts_by_doc.values()
        for term in counts.elements()
        if doc_freq[term] >= 3
    )
    vocabulary = most_frequent_terms(corpus_counts, 10_000)
    idf = {
        term: math.log((1 + len(counts_by_doc)) / (1 + doc_freq[term])) + 1
        for term in vocabulary
    }

    def compute_tfidf(counts: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * idf[term]
            for term, n in counts.items()
            if term in vocabulary
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    return {row_no: compute_tfidf(counts) for row_no, counts in counts_by_doc.items()}


@runs(features.folded_tfidf_features, *DATA_FIXTURES)
def test_folded_tfidf_matches_python_reference(result):
    expected = [
        {"row_no": row_no, "term": term, "weight": weight}
        for row_no, vector in reference_folded_tfidf(result.data_dir).items()
        for term, weight in vector.items()
    ]
    assert_same_rows(result.rows, expected)


@runs(features.svd_projection, *DATA_FIXTURES)
def test_svd_projection_approximates_exact_decomposition(result):
    matrix = (
        pd.DataFrame(reference_folded_tfidf(result.data_dir))
        .fillna(0)
        .sort_index(axis=1)
        .to_numpy()
        .T
    )
    eigenvalues = (
        np.linalg.eigvalsh(matrix @ matrix.T)[::-1] if matrix.size else np.zeros(0)
    )
    k = min(128, (eigenvalues > 1e-9).sum())
    projection_pdf = pd.DataFrame(result.rows, columns=["row_no", "component", "val"])
    projected = projection_pdf.pivot(
        index="row_no", columns="component", values="val"
    ).to_numpy()
    assert projected.shape == (len(matrix), k)
    energies = (projected**2).sum(axis=0)
    assert (np.diff(energies) <= 1e-9).all()
    assert (energies.cumsum() >= 0.95 * eigenvalues[:k].cumsum()).all()
    assert ((projected**2).sum(axis=1) <= (matrix**2).sum(axis=1) + 1e-9).all()


@runs(features.export_split_features, *DATA_FIXTURES)
def test_exported_vectors_use_training_vocabulary(result):
    corpus = run_sql(PREPROCESS_CORPUS_SQL, result.data_dir)
    counts_by_doc = {
        row["row_no"]: reference_term_counts(row["content"].lower()) for row in corpus
    }
    train_counts = [
        counts_by_doc[row["row_no"]] for row in result.rows if row["split"] == "train"
    ]
    vocabulary = most_frequent_terms(
        Counter(term for counts in train_counts for term in counts.elements()), 10_000
    )
    for row in result.rows:
        in_vocab_counts = [
            n for term, n in counts_by_doc[row["row_no"]].items() if term in vocabulary
        ]
        assert (row["n_terms"], row["n_occurrences"]) == (
            len(in_vocab_counts),
            sum(in_vocab_counts),
        )


def test_sampled_vocabulary_covers_most_of_full_vocabulary(spark, medium_data):
    exact = Counter(
        {
            row["term"]: row["n_occurrences"]
            for row in run_sql(TERM_STATISTICS_SQL, medium_data)
        }
    )
    rows = sorted(
        collect_rows(features.sampled_vocabulary(spark, medium_data)),
        key=lambda row: row["term"],
    )
    assert [row["term_index"] for row in rows] == list(range(10_000))
    assert all(1 <= row["n_in_sample"] <= exact[row["term"]] for row in rows)
    assert sum(exact[row["term"]] for row in rows) >= 0.85 * sum(
        n for _, n in exact.most_common(10_000)
    )


def test_rare_categories_are_grouped_as_other_without_broadcast(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", 150)
    actual = collect_rows(features.one_hot_categories(spark, medium_data))
    assert_same_rows(actual, run_sql(ONE_HOT_CATEGORIES_SQL, medium_data))
    assert any(row["category"] == "<OTHER>" for row in actual)


@runs(tokens.vocabulary_size_approx, *DATA_FIXTURES)
def test_vocabulary_estimates_are_within_five_percent(result):
    sizes = run_sql(EXACT_VOCABULARY_SIZES_SQL, result.data_dir)
    exact = {(row["stage"], row["field"]): row["size"] for row in sizes}
    assert (
        len({(row["stage"], row["field"]) for row in result.rows})
        == len(result.rows)
        == 12
    )
    for row in result.rows:
        assert row["estimate"] == pytest.approx(
            exact.get((row["stage"], row["field"]), 0), rel=0.05, abs=2
        )


def test_distinct_estimate_ignores_order_and_duplicates(spark):
    ids_df = spark.range(200_000, numPartitions=1)
    input_dfs = [ids_df, ids_df.union(ids_df.where("id % 3 = 0")).repartition(40)]
    estimates = {
        build_distinct_sketches(df, [], "id").agg(estimate_distinct_count()).first()[0]
        for df in input_dfs
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.05)]


@runs(tokens.top_tokens_approx, *DATA_FIXTURES)
def test_top_tokens_include_heavy_hitters_with_bounded_count_error(result):
    counts = run_sql(RAW_TOKEN_COUNTS_SQL, result.data_dir)
    exact = Counter({row["token"]: row["n_occurrences"] for row in counts})
    total = exact.total()
    heavy_hitters = {token for token, n in exact.items() if n >= 0.001 * total}
    assert heavy_hitters <= {row["token"] for row in result.rows}
    for row in result.rows:
        assert row["n_total"] == total and exact[row["token"]] >= 0.0008 * total
        assert abs(row["estimate"] - exact[row["token"]]) <= 0.0001 * total


def test_frequent_items_stay_within_error_bound_when_sketch_overflows(spark):
    item = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 75 == 1, -2)
        .otherwise(F.col("id"))
    )
    items_df = spark.range(300_000, numPartitions=7).select(
        item.cast("string").alias("item")
    )
    estimates = {
        row.item: row.estimate
        for row in frequent_items(items_df, "item", 0.01, 0.001).collect()
    }
    assert estimates == pytest.approx({"-1": 100_000, "-2": 4_000}, abs=300)


@runs(lengths.length_quantiles_approx, *DATA_FIXTURES)
def test_approximate_quartiles_are_observed_lengths_within_rank_error(result):
    groups = run_sql(SORTED_LENGTHS_SQL, result.data_dir)
    exact = {(row["dataset"], row["isfake"]): row["lengths"] for row in groups}
    assert len(result.rows) == len(exact)
    for row in result.rows:
        values = exact[row["dataset"], row["isfake"]]
        assert (row["n"], row["min_length"], row["max_length"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for quartile in (1, 2, 3):
            estimate = row[f"q{quartile}"]
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quartile / 4 * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )
