"""Test plans against hand-computed results for a small synthetic dataset."""

from math import log, sqrt

import pytest

from presslens.plans import features, lengths, neural, profiles, readability, scoring
from tests.support import assert_same_rows, runs, write_tables

ARTICLES = [
    {"row_no": 1, "domain": "a.test", "type": "reliable", "content": "cat dog"},
    {"row_no": 2, "domain": "a.test", "type": "fake", "content": "cat. cat. elephant"},
    {"row_no": 3, "domain": "b.test", "type": "fake", "content": "cat dog"},
    {"row_no": 4, "domain": None, "type": "reliable", "content": None},
    {"row_no": 5, "domain": "b.test", "type": "unknown", "content": "dog"},
]
CLAIMS = [
    {"claim_no": 1, "label": "true", "statement": "cat", "false_count": 2},
    {"claim_no": 2, "label": "false", "statement": "dog dog", "false_count": 10},
    {
        "claim_no": 3,
        "label": "half-true",
        "statement": "a dog and a dog too",
        "false_count": 3,
    },
    {"claim_no": 4, "label": None, "statement": "", "false_count": None},
]
WEIGHTS = [
    {"model_name": "bow_logistic", "term": "cat", "weight": 1.0},
    {"model_name": "bow_logistic", "term": "dog", "weight": -1.0},
    {"model_name": "bow_logistic", "term": "<intercept>", "weight": -0.5},
    {"model_name": "tfidf_svm", "term": "cat", "idf": 3.0, "weight": -1.0},
    {"model_name": "tfidf_svm", "term": "dog", "idf": 4.0, "weight": 2.0},
]
# Batch 0 has 60 true positives, 10 false positives and 30 true negatives; batch 1 has 2 false negatives.
SCORED = (
    [(2, [1.0])] * 60
    + [(1, [0.0, 1.0])] * 10
    + [(4, [-1.0])] * 30
    + [(3, [0.0]), (3, [5.0, 5.0]), (5, [1.0])]
)
OUTPUTS = [
    {"output_id": n, "model_name": "m", "row_no": row, "logits": logits}
    for n, (row, logits) in enumerate(SCORED)
]
STEPS = [
    (1, None, None),
    (2, 4.0, 0.5),
    (5, float("inf"), 0.25),
    (9_000, 1.0, 0.75),
    (9_000, 1.0, 0.75),
]

RIGHT = log(1 + 1 / 2.718281828459045)
WRONG = log(1 + 2.718281828459045)
BATCH_MEANS = ((0.9 * RIGHT + 0.1 * WRONG + log(2)) / 2, 0.45, 6 / 13)

EXPECTED = {
    neural.confusion_counts: [
        ("m", "articles", "Real", 30, 10),
        ("m", "articles", "Fake", 2, 60),
    ],
    neural.class_report: [
        ("m", "articles", "real", 30 / 32, 30 / 40, 5 / 6, 40, 90 / 102),
        ("m", "articles", "fake", 60 / 70, 60 / 62, 10 / 11, 62, 90 / 102),
        ("m", "articles", "macro", 201 / 224, 213 / 248, 115 / 132, 102, 90 / 102),
        ("m", "articles", "weighted", 423 / 476, 90 / 102, 1480 / 1683, 102, 90 / 102),
    ],
    neural.batch_metrics: [
        (
            "m",
            "articles",
            0,
            100,
            0.9 * RIGHT + 0.1 * WRONG,
            0.9,
            12 / 13,
            *BATCH_MEANS,
        ),
        ("m", "articles", 1, 2, log(2), 0.0, 0.0, *BATCH_MEANS),
    ],
    neural.training_loss_curve: [
        (1, 1, 0, None, None),
        (1, 2, 1, 4.0, 0.5),
        (1, 5, 1, 4.0, 0.5),
        (1, 9_000, 2, 2.5, 0.75),
    ],
    readability.lix_by_domain: [
        ("a.test", 2, 6 / 3 + 100 / 6, 1),
        ("b.test", 2, 4.0, 2),
        ("<OTHER>", 1, 1.0, 3),
    ],
    scoring.cross_domain_evaluation: [
        ("bow_logistic", "articles", 4, 1, 0, 1, 2, 3 / 4, 1.0, 1 / 2, 2 / 3, 0.0),
        ("bow_logistic", "claims", 3, 0, 1, 2, 0, 0.0, 0.0, 0.0, 0.0, 2 / 3),
        ("tfidf_svm", "articles", 4, 1, 1, 1, 1, 1 / 2, 1 / 2, 1 / 2, 1 / 2, 0.0),
        ("tfidf_svm", "claims", 3, 2, 0, 0, 1, 1.0, 1.0, 1.0, 1.0, -1 / 2),
    ],
    scoring.saved_model_type_metrics: [
        ("reliable", 2, 0.5, 0.5),
        ("fake", 2, 0.5, 0.0),
    ],
    lengths.dataset_comparison: [
        ("articles", "all", 4, 0.5, 7.0),
        ("articles", "real", 2, 0.0, 7.0),
        ("articles", "fake", 2, 1.0, 12.5),
        ("claims", "all", 3, 2 / 3, 7.0),
        ("claims", "real", 1, 0.0, 3.0),
        ("claims", "fake", 2, 1.0, 13.0),
    ],
    lengths.fake_rate_by_length: [(7, 2, 1, 1 / 2), (18, 3, 2, 2 / 3)],
    lengths.length_bias_report: [
        ("min", 3, 0, 0, 0.0),
        ("q1", 7, 2, 1, 0.5),
        ("median", 7, 2, 1, 0.5),
        ("q3", 19, 3, 2, 2 / 3),
        ("max", 19, 3, 2, 2 / 3),
    ],
    profiles.domain_distribution: [
        ("a.test", 2, 0.4, 1, 1, 0, 0),
        ("b.test", 2, 0.4, 0, 1, 1, 0),
        ("nan", 1, 0.2, 1, 0, 0, 1),
    ],
    profiles.repeated_articles: [(1, 2, 2, 0.4, "cat dog")],
    features.tfidf_vocabulary: [
        ("cat", 0, 4, 3, log(6 / 4) + 1),
        ("dog", 1, 3, 3, log(6 / 4) + 1),
    ],
    features.tfidf_features: [
        (1, "cat", sqrt(0.5)),
        (1, "dog", sqrt(0.5)),
        (2, "cat", 1.0),
        (3, "cat", sqrt(0.5)),
        (3, "dog", sqrt(0.5)),
        (5, "dog", 1.0),
    ],
}


@pytest.fixture(scope="module")
def worked_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        articles=ARTICLES,
        claims=CLAIMS,
        saved_weights=WEIGHTS,
        classifier_outputs=OUTPUTS + OUTPUTS[:5],
        training_log=[
            {"run_id": 1, "step": step, "loss": loss, "val_f1": f1}
            for step, loss, f1 in STEPS
        ],
    )


@runs(EXPECTED, "worked_data")
def test_plan_matches_hand_computed_result(plan, result):
    assert_same_rows(
        result.rows,
        [dict(zip(result.rows[0], row, strict=True)) for row in EXPECTED[plan]],
    )


@runs(profiles.column_summary, "worked_data")
def test_column_summary_handles_string_numeric_and_all_null_columns(result):
    rows = {
        (row["table_name"], row["column_name"]): list(row.values())[2:]
        for row in result.rows
    }
    assert len(rows) == 30
    assert rows["articles", "content"] == [4, 1, "cat dog", "dog", *[None] * 5]
    assert rows["claims", "false_count"] == [
        3,
        1,
        "2",
        "10",
        5.0,
        pytest.approx(sqrt(19)),
        3,
        3,
        10,
    ]
    assert rows["claims", "pants_fire_count"] == [0, 4, *[None] * 7]
