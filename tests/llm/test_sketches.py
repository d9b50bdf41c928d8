"""Tests for scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from presslens.llm.sketches import (
    downsample_sketch,
    containment,
    containment_in_corpus,
    fingerprint,
    format_fingerprint,
    containment_similarity,
    merge,
    merge_sketches,
    sketch,
)
from tests.llm.support import EDGE_CASE_TEXTS, reference_words, random_prose, table
from tests.support import evaluate_column_function, physical_plan


def reference_shingles(text: str | None) -> set[tuple]:
    words = reference_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_sketch_keeps_shingle_hashes_below_threshold(spark):
    full_sketches = evaluate_column_function(
        spark, lambda text: sketch(text, scale=1), EDGE_CASE_TEXTS
    )
    assert list(map(len, full_sketches)) == [
        len(reference_shingles(text)) for text in EDGE_CASE_TEXTS
    ]
    expected = [
        [value for value in hashes if value < 2**60] for hashes in full_sketches
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: sketch(text, scale=8), EDGE_CASE_TEXTS
        )
        == expected
    )
    assert (
        evaluate_column_function(
            spark, lambda text: downsample_sketch(sketch(text), 8), EDGE_CASE_TEXTS
        )
        == expected
    )
    assert len(expected[-1]) == pytest.approx(7_001 / 8, rel=0.1)


@pytest.mark.parametrize("quoted", [0, 200, 400])
def test_estimates_containment_of_short_text_in_long_text(spark, quoted):
    rng = random.Random(7)
    book = random_prose(rng, 50_000)
    page = " ".join(
        [*book.split()[30_000 : 30_000 + quoted], random_prose(rng, 400 - quoted)]
    )
    pair_df = table(spark, [(page, book)], "page string, book string")
    page_in_book, book_in_page, similarity = pair_df.select(
        containment(sketch("page"), sketch("book")),
        containment(sketch("book"), sketch("page")),
        containment_similarity(fingerprint("book"), fingerprint("page")),
    ).first()
    exact = len(reference_shingles(page) & reference_shingles(book)) / len(
        reference_shingles(page)
    )
    assert (
        page_in_book
        == similarity
        == pytest.approx(exact, abs=0.12 if 0 < exact < 1 else 0)
        and book_in_page < 0.02
    )


def test_merged_sketches_equal_full_text_sketch(spark):
    words = random_prose(random.Random(8), 600).split()
    texts = [" ".join(words[:304]), " ".join(words[300:]), " ".join(words)]
    texts_df = table(spark, [texts], "head string, tail string, whole string")
    merged_sketch, full_sketch = texts_df.select(
        merge(sketch("head"), sketch("tail")), sketch("whole")
    ).first()
    assert merged_sketch == full_sketch

    rows = [
        *enumerate([*texts, random_prose(random.Random(9), 99), None]),
        (0, texts[0]),
        (None, texts[1]),
    ]
    sketches_df = table(spark, rows).withColumn("hashes", sketch("text"))
    containment_df = containment_in_corpus(
        sketches_df, merge_sketches(sketches_df.filter("doc_id < 2"))
    )
    assert dict(containment_df.collect()) == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0, None: 1}


def test_similarity_falls_back_to_exact_match_for_empty_sketches(spark):
    pairs_df = table(
        spark,
        [(1, None, ""), (2, "a", "a"), (3, "a", "b"), (4, "", "a")],
        "n int, a string, b string",
    )
    left, right = (fingerprint(name, scale=2**40) for name in "ab")
    result_df = pairs_df.select(
        "n",
        containment_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    assert sorted(result_df.collect()) == [
        (1, 1, True),
        (2, 1, True),
        (3, 0, False),
        (4, 0, False),
    ]


def test_fingerprint_avoids_python_udfs_and_shuffles(spark):
    fingerprints_df = (
        spark.range(0)
        .union(spark.range(5))
        .select(fingerprint(F.col("id").cast("string")))
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(fingerprints_df))
    assert table(spark, []).select(fingerprint("text")).collect() == []
