"""Test the physical plan properties that jobs need to scale to a large cluster."""

import re

import pytest

from presslens.jobs import corpus
from presslens.operators import distribution
from presslens.operators.distribution import spread
from presslens.operators.neural_outputs import get_valid_outputs, with_true_labels
from presslens.plans.catalog import PLANS
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables
from tests.support import physical_plan, write_table


@pytest.fixture
def plan_of(spark, medium_data, settings):
    """Return a function that gets a physical plan by name, using many input splits to simulate a large table."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return lambda name: physical_plan(PLANS[name](spark, medium_data))


@pytest.mark.parametrize(
    "name",
    [
        "clean_articles",
        "metadata_text",
        "lix_scores",
        "text_statistic_features",
        "sql_text_functions",
        "subword_encode",
        "score_articles",
        "random_split",
        "sample_train_articles",
        "undersample_majority",
    ],
)
def test_row_wise_plans_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "costly_call", "times"),
    [
        ("score_articles", "preprocess", 1),
        ("saved_model_type_metrics", "preprocess", 1),
        ("saved_model_type_metrics", "vectorize", 1),
        ("term_statistics", "preprocess", 1),
        ("term_statistics", "regexp_extract_all", 1),
        ("sampled_vocabulary", "preprocess", 1),
        ("sampled_vocabulary", "regexp_extract_all", 1),
        ("metadata_text", "preprocess", 3),
        ("token_lookup", "preprocess", 5),
        ("token_counts", "_clean", 1),
        ("token_counts", "_stem_tokens", 1),
        ("text_statistic_features", "_clean", 1),
        ("lix_band_outliers", "regexp_extract_all", 1),
        ("sql_text_functions", "regexp_extract_all", 1),
        ("subword_encode", "encode", 1),
    ],
)
def test_expensive_expressions_run_once_per_value(plan_of, name, costly_call, times):
    assert plan_of(name).count(f"{costly_call}(") == times


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "ReadSchema: struct<row_no:bigint,content:string>" in plan_of(
        "score_articles"
    )
    assert "ReadSchema: struct<row_no:bigint,type:string>" in plan_of("random_split")
    assert re.search(r"PushedFilters: \[.*In\(type", plan_of("label_articles"))


@pytest.mark.parametrize("name", ["fake_rate_by_length", "fake_rate_by_rank"])
def test_fake_rate_plans_require_only_articles_table(spark, tmp_path, name):
    write_table(
        tmp_path / "articles.parquet",
        "articles",
        [{"row_no": 0, "type": "fake", "content": "a"}],
    )
    assert PLANS[name](spark, str(tmp_path)).first().fake_share == 1


def test_label_join_splits_skewed_key_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    outputs_df = spark.range(90_000).selectExpr(
        "id AS output_id",
        "'model' AS model_name",
        "IF(id % 3 = 0, 0, id) AS row_no",
        "bigint(NULL) AS claim_no",
        "array(float(sin(id))) AS logits",
    )
    articles_df = spark.range(90_000).selectExpr("id AS row_no", "'fake' AS type")
    claims_df = spark.range(1).selectExpr("id AS claim_no", "'true' AS label")
    labelled_df = with_true_labels(
        get_valid_outputs(outputs_df), articles_df, claims_df
    )
    assert labelled_df.toArrow().num_rows == 90_000
    assert "skew=true" in physical_plan(labelled_df)


def test_spread_repartitions_only_when_input_has_too_few_partitions(spark, medium_data):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        Tables(spark, medium_data).spread("articles").rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(100, numPartitions=2 * parallelism)
    assert spread(partitioned_df, "id") is partitioned_df


def test_join_with_large_split_table_does_not_sort_texts(
    spark, small_data, tmp_path, settings, monkeypatch
):
    articles_path = Tables(spark, small_data).path("articles")
    workspace = Workspace(spark, str(tmp_path))
    split_df = corpus.build_split(spark, articles_path, workspace.root)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", 1)
    monkeypatch.setattr(corpus, "_store_texts", lambda joined_df, *_: joined_df)
    texts_df = corpus.build_texts_from_stages(
        articles_path, workspace.path("split"), workspace
    )
    assert "Sort" not in physical_plan(texts_df)
    assert sorted(texts_df.select(*split_df.columns).collect()) == sorted(
        split_df.collect()
    )


def test_cleaning_vectorizing_and_scoring_share_one_arrow_eval_node(plan_of):
    assert plan_of("saved_model_type_metrics").count("ArrowEvalPython") == 1
