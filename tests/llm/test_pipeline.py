"""Tests for the corpus pipeline on synthetic documents with injected data quality issues."""

import random

import numpy as np
import pytest

import corpus_pipeline
from presslens.llm.tables import SCHEMAS, read_table
from presslens.sources.storage import Workspace
from tests.llm.conftest import write_corpus
from tests.llm.support import random_prose, table, sorted_tuples
from tests.llm.test_packing import assert_contiguous, document_token_ids
from tests.support import collect_rows, runs


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(21)
    texts = {doc_id: random_prose(rng, 80) for doc_id in range(200)}
    toxic = {
        doc_id: " rude ".join(random_prose(rng, 20) for _ in range(4))
        for doc_id in range(200, 260)
    }
    non_alphabetic = {300: "12 34", 301: None}
    duplicates = {400: texts[0], 401: texts[1].upper()}
    overlapping = {
        500: f"own start\n{texts[2]}\n{random_prose(rng, 300)}",
        501: f"{texts[3]} {texts[4]}",
    }
    texts |= toxic | non_alphabetic | duplicates | overlapping
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "aa", "source": "s"}
            for doc_id, text in texts.items()
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
            for doc_id in range(20, 250)
        ],
    )

    docs_df, workspace, remaining_ids = (
        read_table(spark, data_dir, "documents"),
        Workspace(spark, str(tmp_path / "out")),
        set(texts),
    )
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, non_alphabetic, duplicates, [501]]
    ):
        input_df, docs_df = docs_df, workspace.write(
            name, stage(spark, docs_df.selectExpr("*", "1 AS row"), data_dir)
        )
        remaining_ids -= set(removed_ids)
        assert docs_df.dtypes == input_df.dtypes and sorted(
            row.doc_id for row in docs_df.collect()
        ) == sorted(remaining_ids)
    trimmed = docs_df.filter("doc_id = 500").first()
    assert trimmed.text == overlapping[500].replace(
        texts[2] + "\n", ""
    ) and trimmed.n_chars == len(trimmed.text)

    pieces = collect_rows(corpus_pipeline.pack(spark, docs_df, data_dir))
    assert {piece["doc_id"] for piece in pieces} == remaining_ids
    (packed_ids,) = (piece["ids"] for piece in pieces if piece["doc_id"] == 500)
    assert np.array_equal(
        np.frombuffer(packed_ids, "<u4"), document_token_ids(trimmed.text)
    )


def test_stages_handle_null_ids_duplicate_rows_and_column_name_collisions(
    spark, empty_corpus
):
    text = random_prose(random.Random(22), 60)
    valid_row = (1, text, "aa", "s", len(text))
    null_id_row = (None, text, None, None, len(text))
    all_null_row = (None,) * 5
    docs_df = table(
        spark, [valid_row, valid_row, null_id_row, all_null_row], SCHEMAS["documents"]
    )
    expected = [
        [valid_row, valid_row, null_id_row, all_null_row],
        [valid_row, valid_row, null_id_row],
        [valid_row, null_id_row, all_null_row],
        [valid_row, valid_row, null_id_row, all_null_row],
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        assert sorted_tuples(
            stage(spark, docs_df, empty_corpus).collect()
        ) == sorted_tuples(rows)
    assert corpus_pipeline.pack(spark, docs_df, empty_corpus).count() == 4


def test_restart_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    text = random_prose(random.Random(23), 60)
    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "out")
    documents = [
        {"doc_id": doc_id, "text": content, "lang": "aa"}
        for doc_id, content in enumerate([text, text, "12"])
    ]
    data_dir = write_corpus(tmp_path, documents=documents)

    def fail(*args):
        raise OSError("made up for the test")

    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError):
        corpus_pipeline.prepare_corpus(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert sorted_tuples(
        corpus_pipeline.prepare_corpus(spark, data_dir, output_dir).collect()
    ) == [
        (0, "input", 3, 2 * len(text) + 2),
        (1, "toxicity", 3, 2 * len(text) + 2),
        (2, "language_id", 2, 2 * len(text)),
        (3, "simhash_near_dedup", 1, len(text)),
        (4, "substring_dedup", 1, len(text)),
    ]
    assert Workspace(spark, output_dir).read("sequences").first().n_tokens == len(
        document_token_ids(text)
    )


@runs(corpus_pipeline.run, "odd_corpus", "empty_corpus")
def test_pipeline_handles_edge_case_and_empty_tables(result, data):
    assert bool(assert_contiguous(result.rows, 2048)) == (data == "odd_corpus")
