"""Test training and evaluation from the persisted outputs of upstream jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from presslens.jobs import corpus
from presslens.jobs.training import (
    train_from_corpus,
    train_from_features,
    train_linear_models,
)
from presslens.operators import preprocessing
from presslens.operators.sampling import bernoulli_sample
from presslens.operators.vocabulary import BAG_OF_WORDS, TermSpec, fit_vocabulary
from presslens.plans import splits
from presslens.sources.tables import Tables
from tests.support import balanced_accuracy, collect_rows


def forbidden(*_):
    raise AssertionError("this step must not run again")


@pytest.fixture(scope="module")
def stages(spark, small_data, tmp_path_factory) -> tuple[str, str]:
    """Write the corpus and the stratified split, and return their paths."""
    tables = Tables(spark, small_data)
    output_dir = tmp_path_factory.mktemp("stages")
    corpus.build_corpus(
        spark, tables.path("articles"), tables.path("stop_words"), str(output_dir)
    )
    splits.stratified_split(spark, small_data).write.parquet(str(output_dir / "split"))
    return str(output_dir / "corpus"), str(output_dir / "split")


def test_training_from_features_skips_cleaning_splitting_and_tokenising(
    spark, stages, tmp_path, monkeypatch
):
    monkeypatch.setattr(preprocessing, "preprocess_text", forbidden)
    monkeypatch.setattr(corpus, "with_split", forbidden)
    features_df = corpus.export_corpus_features(spark, *stages, str(tmp_path))
    monkeypatch.setattr(TermSpec, "tokens", forbidden)
    rows = collect_rows(
        train_from_features(
            spark,
            *(str(tmp_path / name) for name in ("features", "vocabulary", "model"))
        )
    )
    assert (
        len(rows) == features_df.count()
        and balanced_accuracy([row for row in rows if row["split"] == "train"]) > 0.9
    )


def test_vocabulary_can_be_fitted_on_train_sample(spark, stages, tmp_path, monkeypatch):
    monkeypatch.setattr(preprocessing, "preprocess_text", forbidden)
    rows = collect_rows(
        train_from_corpus(
            spark, *stages, str(tmp_path), "bow_logistic", vocabulary_share=0.3
        )
    )
    train_df = spark.read.parquet(str(tmp_path / "texts")).filter("split = 'train'")
    sample_df = bernoulli_sample(train_df, 0.3)
    assert sample_df.count() == pytest.approx(0.3 * train_df.count(), rel=0.3)

    terms = set(pq.read_table(tmp_path / "weights")["term"].to_pylist()) - {
        "<intercept>"
    }
    assert terms == {
        row.term for row in fit_vocabulary(sample_df, BAG_OF_WORDS).collect()
    }
    assert terms != {
        row.term for row in fit_vocabulary(train_df, BAG_OF_WORDS).collect()
    }
    assert balanced_accuracy([row for row in rows if row["split"] == "train"]) > 0.9
