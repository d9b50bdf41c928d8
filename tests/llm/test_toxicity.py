"""Tests for the toxicity models on a synthetic vocabulary with placeholder toxic words."""

import random
from statistics import fmean

import numpy as np
import pytest

from presslens.llm.toxicity import DISCOUNT, THRESHOLD, ClassModels, ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import evaluate_column_function

LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(rng: random.Random, is_toxic: bool) -> str:
    """Generate a random text. Toxic texts contain toxic words or a toxic-only bigram of two benign words."""
    words = [f"w{int(rng.paretovariate(0.3))}" for _ in range(rng.randint(40, 120))]
    phrase = rng.choice(
        [f"Rude{rng.randrange(5)}!", "get lost"] if is_toxic else ["", "lost get"]
    )
    for _ in range(3):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(14)
    docs = [(doc_id, text(rng, doc_id % 5 == 0)) for doc_id in range(1_500)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs]
    edge_case_docs = [docs[0], (None, "rude1"), (-1, None), (-2, "")]
    edge_case_labels = [(None, 1), (-1, 1), (-2, 0), (3, None)]
    return table(spark, docs + edge_case_docs), table(
        spark, labels + edge_case_labels + labels[:1], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled) -> ToxicityModel:
    return ToxicityModel.fit(*labelled, max_bytes_per_class=200_000)


def test_classifies_held_out_texts_by_unigrams_and_bigrams(spark, model):
    rng = random.Random(15)
    for is_toxic in (False, True):
        scores = evaluate_column_function(
            spark, model.score, [text(rng, is_toxic) for _ in range(300)]
        )
        assert fmean((score >= THRESHOLD) == is_toxic for score in scores) >= 0.97


def test_score_is_length_invariant_and_does_not_truncate_text(spark, model):
    clean_text = text(random.Random(16), False)
    base_score, repeated_score, toxic_suffix_score = evaluate_column_function(
        spark,
        model.score,
        [
            clean_text,
            f"{clean_text} " * 3_000,
            f"{clean_text} " * 50 + "rude1 w1 " * 200,
        ],
    )
    assert (
        repeated_score == pytest.approx(base_score, abs=0.01)
        and toxic_suffix_score > THRESHOLD
    )


def test_edge_case_texts_are_not_toxic(spark, model):
    scores = evaluate_column_function(spark, model.score, EDGE_CASE_TEXTS)
    assert scores[:3] == [0, 0, 0] and all(0 <= score < THRESHOLD for score in scores)


def test_scores_are_zero_when_trained_on_single_class(spark, labelled):
    docs_df, labels_df = labelled
    assert evaluate_column_function(
        spark,
        ToxicityModel.fit(docs_df, labels_df.filter("toxic = 0")).score,
        ["rude1", None],
    ) == [0, 0]


def test_class_models_are_normalized_and_treat_rare_words_like_unseen_words(spark):
    rng = random.Random(17)
    rows = [(n % 2, rng.choices(range(1, 30 + 5 * (n % 2)), k=30)) for n in range(600)]
    models = ClassModels.fit(
        spark.createDataFrame(rows, "toxic int, words array<bigint>")
    )
    vocabulary = np.arange(1, 35)
    for previous_word in (0, 1, 32, 999):
        assert models.probabilities(np.full(34, previous_word), vocabulary).sum(
            axis=1
        ) == pytest.approx([1, 1])

    models = ClassModels.fit(
        spark.createDataFrame(
            [*rows, (1, [1, 77, 2, 77])], "toxic int, words array<bigint>"
        )
    )
    non_toxic_probs, toxic_probs = models.probabilities(
        np.full(3, 999), np.array([77, 78, 32])
    )
    rare_ratio, unseen_ratio, toxic_ratio = toxic_probs / non_toxic_probs
    # Word 32 has a continuation count of 35 in toxic texts; the non-toxic model gets only the discount mass.
    assert rare_ratio == pytest.approx(unseen_ratio) and toxic_ratio > 35 / DISCOUNT
