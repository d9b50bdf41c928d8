"""Small tables full of edge cases. All names, addresses and damaged text are made up for the tests."""

from itertools import cycle

NAN, INF = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " \t\n ",
    "nan",
    "The ties cost 12",
    "The ties cost 12",
    "the ties cost 12 ",
    "Paid 1,000,000 or 3.5. It ended.Next day a report of the reports was reported. ",
    "Mail bob@site.example on 2018-02-10, see https://site.example/a?b=10/02/18 or type <NUM>",
    "Don't stop -- it’s café time, cafe\u0301 TIME; dogs' '’‘ʼ′＇ ''s x'’‘ʼ′＇y maʼam",
    "İstanbul \u212aelvin ΖΑΛΟΣ straße ﬁne 𝐀bc ½ ٤２ 九书 🙂🙂🙂🙂🙂🙂 🙂🙂🙂🙂🙂🙂🙂 snake_case",
    "no\xa0break\x1funit\x85next\u2028line\u3000wide\u200bzero\r\nties\tcost.\tties\x00cost",
    "the of and",
    "a b c a b c a b ties x cost",
    "hoping hopping skies generously " * 700,
    "w" * 5_000 + " " + "@" * 5_000 + " " + "v" * 30 + " " + "u" * 31,
    "ab " * 349 + "extraordinary extraordinary",
]
TYPES = [
    "reliable",
    "fake",
    "satire",
    None,
    "reliable",
    "Reliable",
    "",
    "unknown",
    "hate",
    "nan",
    "fake ",
    "2018-02-10 13:43:39.521661",
    "political",
]
DOMAINS = [
    "a.example",
    None,
    "nan",
    "A.example",
    "a.example",
    "～.example",
    "🙂.example",
]
KEYWORDS = ["['']", None, "nan", "", "['ties', 'cost']"]
TIMES = [
    "2017-03-01 10:00:00.5",
    "2020-02-29 23:59:59",
    "2021-02-29 00:00:00",
    "2030-01-01 24:00:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    " 2031-01-01 00:00:00",
    "2032-01-01T00:00:00",
    "2033-01-01 00:00:00.1234567",
    "2034-01-01 00:00:00\n",
    "2035-13-01 00:00:00",
    "２０３６-01-01 00:00:00",
    "2037-01-01 00:00:60",
    None,
    "",
]

ARTICLES = [
    {
        "row_no": row_no,
        "id": "7",
        "content": content,
        "type": article_type,
        "domain": domain,
        "meta_keywords": keywords,
        "updated_at": updated_at,
        "title": title,
        "authors": title,
        "tags": tags,
    }
    for row_no, content, article_type, domain, keywords, updated_at, title, tags in zip(
        [-(2**63), -1, *range(0, 240, 3), 2**63 - 1],
        cycle(TEXTS),
        cycle(TYPES),
        cycle(DOMAINS),
        cycle(KEYWORDS),
        cycle(TIMES),
        cycle(TEXTS[:14]),
        cycle(TEXTS[:12]),
    )
]

CLAIMS = [
    {
        "claim_no": claim_no,
        "label": label,
        "statement": text,
        "false_count": count,
        "half_true_count": 4,
    }
    for claim_no, label, text, count in zip(
        range(30),
        cycle(["true", "false", None, "mostly-true", "TRUE", "", "pants-fire"]),
        cycle(TEXTS),
        cycle([0, None, -(2**31), 2**31 - 1, 5000, 0, 3, 70_000]),
    )
]

LOGITS = [
    [1.5],
    [-2.0],
    [0.0],
    [1.0, 1.0],
    [0.5, 2.0],
    [3e38, -3e38],
    [900.0],
    [-900.0],
    None,
    [],
    [NAN],
    [INF],
    [1.0, -INF],
    [None],
    [1.0, None],
    [1.0, 2.0, 3.0],
    [-0.0],
]
OUTPUTS = [
    {
        "output_id": (index - 350) * 3**33,
        "model_name": "rare" if index % 50 == 0 else "usual",
        "row_no": row_no,
        "claim_no": index % 31 or None,
        "logits": logits,
    }
    for index, row_no, logits in zip(
        range(700), cycle([0, 0, 3, 6, None, -1, 1, 9]), cycle(LOGITS)
    )
]

STEPS = [
    {"run_id": index % 3, "step": 1 + index**5, "epoch": 1, "loss": loss, "val_f1": f1}
    for index, loss, f1 in zip(
        range(60),
        cycle([None, 0.5, NAN, 0.25, INF, -INF, 2.0]),
        cycle([None, None, NAN, 0.7, INF, 0.9, 0.2, None]),
    )
]

ENCODED = [
    {
        "row_no": 0,
        "attention_mask": [1, 0, 1],
        "token_vectors": [[1, -2, 7], [99, 99, 99], [2, -5, 7]],
    },
    {
        "row_no": 0,
        "attention_mask": [1, 0, 1],
        "token_vectors": [[1, -2, 7], [99, 99, 99], [2, -5, 7]],
    },
    {
        "row_no": 1,
        "attention_mask": [0, 1],
        "token_vectors": [[9, 9, 9], [0.1, 3e38, 7]],
    },
    {"row_no": 3, "attention_mask": [0, 0], "token_vectors": [[1, 1, 1], [1, 1, 1]]},
    {"row_no": 6, "attention_mask": [1, 1], "token_vectors": None},
    {
        "row_no": 9,
        "attention_mask": [1, 1],
        "token_vectors": [[0, 3e38, 7], [0, 3e38, 7]],
    },
]

_LINE = (
    '1.json\ttrue\t "Open quote \t\tann\t\t\t\t+7\t-0\t2147483648\t1.0\t 3\ta speech'
)
CLAIM_FILES = {
    "a_train.tsv": f"{_LINE}\n{_LINE}\r\n\r\n\n2.json\tfalse\n{_LINE}\t\n\t\t\n \n3.json\tin\rside",
    "_b valid.tsv": "4.json\thalf-true\tcafé 🙂\t\t\t\t\t\t٤\t007\t\t\t\t\n",
    "test.tsv.gz": "5.json\n",
    "c:100%+.tsv": "#6.json\n",
    "empty_test.tsv": "",
}

BUNDLES = {
    "desk.txt": "First story.\nThe ties cost 12\n---\n\xa0\x1f\n---Second----third-------"
    + "long " * 40,
    ".hidden [1].txt": "same --- same---",
    "only.txt": "---",
    "empty.txt": "",
}

WEIGHTS = [
    ("bow_logistic", "<intercept>", None, -0.25),
    ("bow_logistic", "tie cost", None, 1.5),
    ("bow_logistic", "num", None, -0.3),
    ("bow_logistic", "b c", None, 0.1),
    ("tfidf_svm", "tie cost", 2.5, 1.0),
    ("tfidf_svm", "num", None, -0.7),
    ("tfidf_svm", "hop", 4.0, 0.3),
    ("tfidf_svm", "b", 3.0, 9.0),
    ("tfidf_svm", "never seen", 3.0, 9.0),
]

TABLES = {
    "articles": ARTICLES,
    "claims": CLAIMS,
    "classifier_outputs": OUTPUTS + OUTPUTS[::7],
    "training_log": STEPS + STEPS[::4],
    "encoder_outputs": ENCODED,
    "claim_files": [
        {"file_name": name, "body": body} for name, body in CLAIM_FILES.items()
    ],
    "article_bundles": [
        {"file_name": name, "body": body} for name, body in BUNDLES.items()
    ],
    "saved_weights": [
        dict(zip(("model_name", "term", "idf", "weight"), row)) for row in WEIGHTS
    ],
    "stop_words": [
        {"word": word, "list_name": name}
        for name, words in {
            "text": "the of and a it don't",
            "terms": "the or was",
        }.items()
        for word in words.split()
    ],
}
