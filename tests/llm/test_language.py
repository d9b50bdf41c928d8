"""Tests for language identification on synthetic languages, and for Viterbi decoding against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from presslens.llm.language import LanguageModel, viterbi_decode
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, table
from tests.support import evaluate_column_function

LETTERS = {
    "aa": "aaeeiklmnst",
    "bb": "ooueiklmrpz",
    "ru": "абвгдежзик",
    "hi": ["कि", "ता", "मु", "न"],
}
DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(18)
    rows = [
        (doc_id, random_prose(rng, 100, LETTERS[lang]), lang)
        for doc_id, lang in enumerate(["aa"] * 200 + list(LETTERS) * 30)
    ]
    return LanguageModel.fit(
        table(
            spark,
            [*rows, rows[0], (None, None, "aa"), (-1, "unlabelled", None)],
            DOCS_SCHEMA,
        )
    )


@pytest.mark.parametrize("penalty", [0, 0.7, 100])
def test_viterbi_matches_brute_force_optimum(penalty):
    lengths = [3, 0, 6, 1, 6, 2, 0]
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(19).integers(-3, 1, (3, offsets[-1])).astype(float)
    path = viterbi_decode(scores, offsets, penalty)

    def score_path(states, start: int) -> float:
        switches = sum(a != b for a, b in pairwise(states))
        return (
            sum(scores[state, start + i] for i, state in enumerate(states))
            - penalty * switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(states, start)
            for states in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], start) == pytest.approx(best_score)


def test_identifies_short_held_out_texts(spark, model):
    rng = random.Random(20)
    languages = list(LETTERS) * 50
    results = evaluate_column_function(
        spark,
        model.identify,
        [random_prose(rng, 6, LETTERS[lang]).upper() for lang in languages],
    )
    assert [result["lang"] for result in results] == languages


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        ("aa", "sana tasan " * 20 + "nata"),
        ("bb", "zorpu poru " * 5 + "ruzo"),
        ("ru", "где"),
        ("hi", "किता"),
    ]
    text = "🙂 " + " - ".join(segment for _, segment in segments) + "!"
    _, result = evaluate_column_function(spark, model.identify, ["é" * 9, text])
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in result["spans"]
    ] == segments
    assert (result["lang"], result["score"]) == (
        "aa",
        pytest.approx(184 / (184 + 49 + 3 + 4)),
    )


def test_single_foreign_word_switches_language_only_without_penalty(spark, model):
    texts = ["sana tasan nata zorpu sana tasan nata"]
    assert len(evaluate_column_function(spark, model.identify, texts)[0]["spans"]) == 1
    assert (
        len(
            evaluate_column_function(
                spark, lambda column: model.identify(column, switch_penalty=0), texts
            )[0]["spans"]
        )
        == 3
    )


def test_handles_ties_unknown_scripts_and_edge_case_texts(spark, model):
    tie, unknown, *edge_case_results = evaluate_column_function(
        spark, model.identify, ["абвг sana", "한국어", "\u0301", *EDGE_CASE_TEXTS]
    )
    assert (
        (tie["lang"], tie["score"]) == ("aa", 0.5)
        and unknown["score"] == 0
        and unknown["lang"] in LETTERS
    )
    for text, result in zip(["\u0301", *EDGE_CASE_TEXTS], edge_case_results):
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            result["lang"] in LETTERS
            if has_letters
            else result == {"lang": "und", "score": 0, "spans": []}
        )
    assert (
        evaluate_column_function(spark, model.identify, [None]) == edge_case_results[:1]
    )


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = LanguageModel.fit(table(spark, [], DOCS_SCHEMA))
    assert evaluate_column_function(spark, untrained_model.identify, ["word"]) == [
        {"lang": "und", "score": 0, "spans": []}
    ]
