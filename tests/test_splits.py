"""Test that splits and samples have exact sizes, are independent of partitioning and are consistent across plans."""

import csv
from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presslens.jobs.corpus import export_encoder_sets
from presslens.operators import sampling
from presslens.operators.sampling import balanced_sample_mask, with_split
from presslens.plans import splits
from presslens.plans.preparation_sql import PREPROCESS_CORPUS_SQL
from tests.support import assert_same_rows, physical_plan, collect_rows, run_sql


def expected_split_sizes(n: int) -> Counter:
    n_train = n * 8 // 10
    return +Counter(
        train=n_train, val=(n - n_train) // 2, test=n - n_train - (n - n_train) // 2
    )


def assert_stratified(rows: list[dict]) -> None:
    for label in (0, 1):
        split_sizes = Counter(row["split"] for row in rows if row["isfake"] == label)
        assert split_sizes == expected_split_sizes(split_sizes.total())


def split_assignments(rows: list[dict]) -> dict[int, str]:
    return {row["row_no"]: row["split"] for row in rows}


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("size", [1, 2, 7, 1_003, 30_000])
def test_split_sizes_are_exact(spark, size):
    df = spark.range(size).selectExpr("id AS row_no", "int(id % 4 > 0) AS isfake")
    assert_stratified(collect_rows(with_split(df)))


def test_split_is_shuffle_free_and_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = spark.range(5_000).selectExpr("id AS row_no", "int(id % 4 > 0) AS isfake")
    split_df = with_split(df)
    assert "Exchange" not in physical_plan(split_df)
    monkeypatch.setattr(sampling, "FIRST_BITS", 2)
    monkeypatch.setattr(sampling, "FURTHER_BITS", 3)
    expected = split_assignments(collect_rows(split_df))
    assert split_assignments(collect_rows(with_split(df.repartition(13)))) == expected
    assert split_assignments(collect_rows(with_split(df, seed=1))) != expected
    test_ids = [row_no for row_no, split in expected.items() if split == "test"]
    assert fmean(test_ids) == pytest.approx(2_500, abs=250)


def test_balanced_sample_keeps_all_rows_of_single_class(spark):
    df = spark.range(9).selectExpr("id AS row_no", "1 AS isfake")
    assert df.filter(balanced_sample_mask(df, F.col("isfake"))).count() == 9


def test_random_split_sizes(spark, data_dir):
    split_sizes = Counter(
        row["split"] for row in collect_rows(splits.random_split(spark, data_dir))
    )
    assert split_sizes == expected_split_sizes(
        splits.label_articles(spark, data_dir).count()
    )


def test_sample_is_30_percent_of_train_split(spark, data_dir):
    stratified_rows = collect_rows(splits.stratified_split(spark, data_dir))
    assert_stratified(stratified_rows)
    rows = collect_rows(splits.sample_train_articles(spark, data_dir))
    assert split_assignments(rows) == split_assignments(stratified_rows)
    assert all(row["sampled"] is False for row in rows if row["split"] != "train")
    assert (
        abs(sum(row["sampled"] - 0.3 for row in rows if row["split"] == "train")) < 0.51
    )


def test_undersampling_balances_classes(spark, data_dir):
    rows = collect_rows(splits.undersample_majority(spark, data_dir))
    class_sizes = Counter(row["isfake"] for row in rows)
    assert Counter(row["isfake"] for row in rows if row["kept"]) == {
        c: min(class_sizes.values()) for c in class_sizes
    }


def test_encoder_sets_strip_newlines_and_tabs_and_balance_train_split(spark, data_dir):
    rows = collect_rows(splits.encoder_training_sets(spark, data_dir))
    assert_stratified(rows)
    content = {
        a["row_no"]: a["content"]
        for a in pq.read_table(f"{data_dir}/articles.parquet").to_pylist()
    }
    labelled_ids = (
        row["row_no"] for row in collect_rows(splits.label_articles(spark, data_dir))
    )
    expected = {
        n: content[n].translate(dict.fromkeys(b"\n\r\t"))
        for n in labelled_ids
        if content[n] is not None
    }
    assert {row["row_no"]: row["text"] for row in rows} == expected
    assert all(row["used"] for row in rows if row["split"] != "train")
    train_counts = Counter(row["isfake"] for row in rows if row["split"] == "train")
    used_counts = Counter(
        row["isfake"] for row in rows if row["split"] == "train" and row["used"]
    )
    assert used_counts == {label: min(train_counts.values()) for label in train_counts}


def test_export_encoder_sets_writes_only_used_rows(spark, small_data, tmp_path):
    rows = collect_rows(
        export_encoder_sets(spark, f"{small_data}/articles.parquet", str(tmp_path))
    )
    for split in ("train", "val", "test"):
        written_ids = pq.read_table(tmp_path / "encoder_sets" / f"split={split}")[
            "row_no"
        ].to_pylist()
        used_ids = [
            row["row_no"] for row in rows if row["used"] and row["split"] == split
        ]
        assert sorted(written_ids) == sorted(used_ids)


def test_split_leakage_matches_python_reference(spark, data_dir):
    rows = collect_rows(splits.duplicate_free_test_set(spark, data_dir))
    assert split_assignments(rows) == split_assignments(
        collect_rows(splits.stratified_split(spark, data_dir))
    )
    content = {
        row["row_no"]: row["content"]
        for row in run_sql(PREPROCESS_CORPUS_SQL, data_dir)
    }
    prefixes = {
        s: [row["opening"] for row in rows if row["split"] == s]
        for s in ("train", "val", "test")
    }
    for row in rows:
        assert row["opening"] == content[row["row_no"]][:100]
        assert row["kept"] is (
            row["split"] == "test" and row["opening"] not in prefixes["train"]
        )

    def compute_overlap_stats(split: str, against: str) -> dict:
        n = len(prefixes[split])
        n_left = sum(prefix not in prefixes[against] for prefix in prefixes[split])
        share_left = n_left / n if n else None
        return {
            "split": split,
            "against": against,
            "n_articles": n,
            "n_left": n_left,
            "share_left": share_left,
        }

    expected = [
        compute_overlap_stats("val", "train"),
        compute_overlap_stats("test", "train"),
        compute_overlap_stats("test", "val"),
    ]
    assert_same_rows(
        collect_rows(splits.split_overlap_rates(spark, data_dir)), expected
    )
