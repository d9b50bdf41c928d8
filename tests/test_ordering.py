"""Test ranks, running totals and quantiles against plain Python reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from presslens.operators import ordering
from presslens.operators.histograms import histograms
from presslens.operators.ordering import (
    top_k_by_key,
    integer_range_buckets,
    with_running_aggregates,
    top_k_rows,
    with_global_row_number,
)
from presslens.operators.quantiles import quantiles, value_counts
from tests.support import physical_plan


def test_running_aggregates_span_all_bucket_levels(spark):
    rng = random.Random(2)
    keys = sorted(
        {
            rng.getrandbits(rng.choice([8, 14, 36, 63])) * rng.choice([-1, 1])
            for _ in range(900)
        }
    )
    names = ["hot", "hot", "cold", None]
    rows = [
        (rng.choice(names), key, rng.choice([None, -4, 1, key % 97])) for key in keys
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, key bigint, value bigint"
    )
    value = F.col("value")
    result = with_running_aggregates(
        df,
        ["name"],
        integer_range_buckets("key", 64),
        "key",
        {"total": value},
        {"peak": value},
    )
    assert "SinglePartition" not in physical_plan(result)
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        window_values = [
            v
            for name, key, v in rows
            if name == row["name"] and key <= row.key and v is not None
        ]
        assert (row.total, row.peak) == (
            sum(window_values),
            max(window_values, default=None),
        )


def test_running_totals_without_group_keys(spark):
    df = spark.range(0, 50_000, 7)
    result = with_running_aggregates(
        df, [], integer_range_buckets("id", 32), "id", {"total": F.col("id")}
    )
    assert sorted(row.total for row in result.collect()) == list(
        accumulate(range(0, 50_000, 7))
    )


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3_000).withColumn("name", (F.col("id") % 3).cast("string"))
    numbered_rows = (
        with_global_row_number(df, [F.desc("name"), F.asc("id")])
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in numbered_rows] == list(range(1, 3_001))
    assert [row.id for row in numbered_rows] == sorted(
        range(3_000), key=lambda n: (-(n % 3), n)
    )


def test_top_k_tree_merge_matches_full_sort(spark, monkeypatch):
    df = spark.range(5_000, numPartitions=9).withColumn(
        "score", F.col("id") * 7919 % 101
    )
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 100)
    top_df = top_k_rows(df, [F.desc("score"), F.asc("id")], 60)
    assert "RoundRobin" in physical_plan(top_df)
    expected = sorted(range(5_000), key=lambda n: (-(n * 7919 % 101), n))[:60]
    assert [row.id for row in top_df.collect()] == expected


@pytest.mark.parametrize("gap", [1, 1_000, 10**12])
def test_top_k_by_key_handles_key_gaps(spark, gap):
    keys_df = (
        spark.range(-3_000, 9_000)
        .select((F.col("id") * gap).alias("key"))
        .repartition(5)
    )
    actual = top_k_by_key(keys_df, "key", 7_100).collect()
    assert actual == [
        (number * gap, rank)
        for rank, number in enumerate(range(-3_000, 4_100), start=1)
    ]


def test_quantiles_use_nearest_value_or_interpolate(spark):
    groups = {
        "one": [5],
        "even": [1, 2, 4, 9000],
        "odd": [-70_000, 3, 3, 3, 8, 20, 2**31 - 1],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = value_counts(
        spark.createDataFrame(rows, "name string, value int"), "name", "value"
    )
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    for name, *actual in quantiles(
        counts_df, ["name"], "value", probabilities
    ).collect():
        assert actual == [
            groups[name][int((len(groups[name]) - 1) * q + 0.5)]
            for q in probabilities.values()
        ]
    for name, *actual in quantiles(
        counts_df, ["name"], "value", probabilities, interpolate=True
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[name], list(probabilities.values()))
        )


@pytest.mark.parametrize("values", [[0, 1, 2, 2, 7, 8], [3, 3]])
def test_histograms_match_numpy(spark, values):
    df = spark.createDataFrame(
        [("x", value) for value in [*values, None]], "series string, value int"
    )
    bins = histograms(df, "series", "value", {"x": 4}).orderBy("bin").collect()
    counts, edges = np.histogram(values, 4)
    assert [row["count"] for row in bins] == list(counts)
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == pytest.approx(
        edges
    )
