"""Tests for the bitmap-filtered lookup join, compared with a plain left join."""

import pytest

from presslens.llm import joins
from presslens.operators import distribution
from tests.llm.support import sorted_tuples


@pytest.fixture
def sides(spark, settings, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(3_000).selectExpr(
        "int(nullif(id % 1000, 7)) AS key", "id", "spark_partition_id() AS home"
    )
    return left_df, spark.range(0, 2_000, 20).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("slots", [1, joins.FILTER_SLOTS])
def test_sparse_lookup_matches_left_join_even_with_saturated_filter(
    sides, monkeypatch, slots
):
    monkeypatch.setattr(joins, "FILTER_SLOTS", slots)
    left_df, lookup_df = sides
    joined_df = joins.sparse_lookup(left_df, lookup_df, ["key"])
    assert sorted_tuples(joined_df.collect()) == sorted_tuples(
        left_df.join(lookup_df, "key", "left").collect()
    )


def test_unmatched_rows_are_not_shuffled(sides):
    rows = (
        joins.sparse_lookup(*sides, ["key"])
        .selectExpr("*", "spark_partition_id() AS now")
        .collect()
    )
    partition_pairs = {(row.home, row.now) for row in rows if row.value is None}
    assert (
        len(partition_pairs)
        == len(dict(partition_pairs))
        == len({target for _, target in partition_pairs})
        == 3
    )
