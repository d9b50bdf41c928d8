"""End-to-end tests for the CLI jobs on a small synthetic corpus."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from presslens.llm.__main__ import main
from presslens.llm.quality import RULES
from presslens.llm.queries import RANK_FILE, TOKENIZER_FILE
from presslens.llm.tokenizing import vocabulary_file
from tests.llm.conftest import write_corpus
from tests.llm.support import random_prose
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_packing import document_token_ids

TEXTS = [random_prose(random.Random(seed), 80) for seed in range(4)]
DOCUMENTS = {1: TEXTS[0], 2: TEXTS[0].upper(), 3: f"{TEXTS[1]} {TEXTS[0]}", 4: None}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job with output in ``tmp_path`` and reads back one output table."""

    def run_and_read(job: str, table_name: str, **options: object) -> list[dict]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main(["--show", "0", job, "--output", str(tmp_path), *flags])
        return pq.read_table(tmp_path / table_name).to_pylist()

    return run_and_read


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a function that writes rows to a Parquet table and returns its path."""
    return (
        lambda name, rows: f"{write_corpus(tmp_path_factory.mktemp(name), **{name: rows})}/{name}.parquet"
    )


@pytest.fixture
def documents(stored):
    return lambda texts: stored(
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in dict(texts).items()],
    )


def values_by_doc_id(rows: list[dict], column: str) -> dict:
    return {row["doc_id"]: row[column] for row in rows}


def test_deduplication_jobs_chain_into_sequence_packing(run, documents, tmp_path):
    deduplicated = run(
        "drop-copies", "distinct_documents", documents=documents(DOCUMENTS)
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [1, 3, 4]
    trimmed = run(
        "cut-passages", "trimmed_documents", documents=tmp_path / "distinct_documents"
    )
    assert values_by_doc_id(trimmed, "text") == {1: TEXTS[0], 3: TEXTS[1], 4: None}

    tokenizer_options = {"tokenizer_file": vocabulary_file(TOKENIZER_FILE), "end_id": 1}
    (sequence,) = run(
        "pack-sequences",
        "sequences",
        documents=tmp_path / "trimmed_documents",
        **tokenizer_options,
    )
    ids = np.frombuffer(sequence["ids"], "<u4")[: sequence["n_tokens"]]
    pieces = sorted(
        piece.tolist() for piece in np.split(ids, sequence["piece_offsets"][1:])
    )
    assert pieces == sorted(document_token_ids(row["text"]).tolist() for row in trimmed)


def test_archived_pages_are_read_in_chunks(run, stored, tmp_path):
    pages_path = stored(
        "pages", [{"page_id": n, "html": "<p>same</p>"} for n in (1, 2)]
    )
    assert (
        sum(
            row["n_records"]
            for row in run("archive-pages", "archives", pages=pages_path)
        )
        == 2
    )
    records = run("read-archives", "records", archives=tmp_path / "warc", chunk_bytes=4)
    actual = sorted(
        (row["record_type"], row["payload_bytes"], row["n_chunks"]) for row in records
    )
    assert actual == [("response", 11, 3), ("revisit", 11, 1)]


def test_url_redirecting_to_blocked_target_is_blocked(run, stored):
    verdicts = run(
        "filter-urls",
        "url_verdicts",
        pages=stored(
            "pages",
            [{"page_id": n, "url": f"http://short.example/{n}"} for n in (1, 2)],
        ),
        rules=stored("url_rules", [{"action": "block", "rule": "spam.example/"}]),
        redirects=stored(
            "redirects",
            [{"source": "http://short.example/1", "target": "http://spam.example/x"}],
        ),
    )
    assert {row["page_id"]: row["verdict"] for row in verdicts} == {
        1: "block",
        2: "allow",
    }


def test_quality_job_writes_verdicts_and_rule_report(run, documents, tmp_path):
    verdicts = run(
        "rate-quality", "quality", documents=documents({1: TEXTS[0], 2: "too short"})
    )
    assert values_by_doc_id(verdicts, "kept") == {1: True, 2: False}
    report = pq.read_table(tmp_path / "quality_rules").to_pylist()
    assert sorted(row["rule"] for row in report) == sorted(rule.name for rule in RULES)
    assert all(
        row["bad_weight"] < 0 < row["good_weight"] and 0.5 < row["accuracy"] < 1
        for row in report
    )


def test_models_train_on_one_table_and_score_another(run, stored, documents):
    rng = random.Random(3)
    texts = [
        (
            random_prose(rng, 80)
            if n % 3
            else " rude ".join(random_prose(rng, 20, "qrstuv") for _ in range(4))
        )
        for n in range(152)
    ]
    examples = [
        {"doc_id": n, "text": texts[n], "lang": "aa" if n % 3 else "qq"}
        for n in range(150)
    ]
    input_paths = {
        "examples": stored("documents", examples),
        "documents": documents({1: texts[150], 2: texts[151]}),
    }
    labels_path = stored(
        "labels", [{"doc_id": n, "toxic": int(n % 3 == 0)} for n in range(150)]
    )

    scores = values_by_doc_id(
        run("score-toxicity", "toxicity", labels=labels_path, **input_paths), "score"
    )
    assert scores[1] > 0.5 > scores[2]
    assert values_by_doc_id(
        run("identify-languages", "languages", **input_paths), "lang"
    ) == {1: "qq", 2: "aa"}


def test_overlap_job_measures_containment_in_corpus(run, documents):
    docs_path = documents(DOCUMENTS | {5: TEXTS[2]})
    scores = values_by_doc_id(
        run(
            "measure-overlap",
            "overlap",
            documents=docs_path,
            corpus=documents({9: TEXTS[0]}),
        ),
        "containment",
    )
    assert scores == {1: 1, 2: 1, 3: pytest.approx(0.5, abs=0.2), 4: 0, 5: 0}


def test_encode_job_output_matches_tiktoken(run, documents):
    rows = run(
        "encode-texts",
        "token_ids",
        documents=documents(DOCUMENTS),
        rank_file=vocabulary_file(RANK_FILE),
    )
    assert values_by_doc_id(rows, "ids") == {
        doc_id: tiktoken_encoding().encode_ordinary(text or "")
        for doc_id, text in DOCUMENTS.items()
    }
