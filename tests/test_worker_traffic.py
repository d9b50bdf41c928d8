"""Test that Python workers never write large results while input is pending, which can stall the connection."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from presslens.functions import cleaning
from presslens.functions.batches import spool_batches
from presslens.jobs.corpus import build_texts_from_articles
from presslens.operators.distribution import (
    BATCH_SETTING,
    SMALL_BATCH_BYTES,
    small_batches,
)
from presslens.plans.catalog import PLANS
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables
from tests.support import write_tables


@pytest.fixture
def long_articles(spark, tmp_path, monkeypatch) -> Tables:
    """Write 9 MB of articles and patch preprocessing to fail on batches larger than 1 MB."""
    original_texts_in_parts = cleaning.texts_in_parts

    def apply_with_size_limit(func, texts: pa.Array) -> pa.Array:
        if texts.nbytes > 1e6:
            raise MemoryError(f"{texts.nbytes} bytes at once")
        return original_texts_in_parts(func, texts)

    monkeypatch.setattr(cleaning, "texts_in_parts", apply_with_size_limit)
    templates = [
        {"type": "fake", "content": "red fox " * 11_250},
        {"type": "reliable", "content": "old dog " * 11_250},
    ]
    return Tables(
        spark,
        write_tables(
            tmp_path, articles=[{"row_no": n, **templates[n % 2]} for n in range(100)]
        ),
    )


def test_training_texts_are_processed_in_small_batches(spark, long_articles):
    input_paths = long_articles.path("articles"), long_articles.path("stop_words")
    assert (
        build_texts_from_articles(*input_paths, Workspace.fresh(spark, "texts")).count()
        == 100
    )


@pytest.mark.parametrize("n_batches", [0, 1, 5])
def test_spool_batches_consumes_all_input_before_yielding(n_batches):
    batches = [
        pa.record_batch({"tokens": [["red"] * (n + 1), None]}) for n in range(n_batches)
    ]
    source, output_batches = iter(batches), []
    for batch in spool_batches(source):
        assert next(source, None) is None
        output_batches.append(batch)
    assert output_batches == batches


@pytest.mark.parametrize("chosen", [None, "32m"])
def test_overlapping_contexts_restore_batch_size(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_SETTING, chosen)
    with ExitStack() as stack:
        with small_batches(session):
            stack.enter_context(small_batches(session))
        assert session.conf.get(BATCH_SETTING) == str(SMALL_BATCH_BYTES)
    assert session.conf.get(BATCH_SETTING, None) == chosen


def test_text_length_means_uses_small_batches(spark, long_articles):
    means = {
        field: values
        for field, *values in PLANS["text_length_means"](
            spark, long_articles.folder
        ).collect()
    }
    assert means == {
        "content": [22_500, 89_999, 3],
        "title": [1, 3, 3],
        "metadata": [4, 15, 3],
    }
