"""Tests for queries on typical, edge-case and empty tables, against SQL, other libraries and held-out labels."""

import base64
import hashlib
import zlib
from collections import Counter
from statistics import fmean

from presslens.llm import queries, queries_sql
from tests.llm.support import run_sql
from tests.llm.test_bpe import tiktoken_encoding
from tests.llm.test_packing import assert_contiguous, document_token_ids
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import assert_same_rows, runs

DATA_FIXTURES = ("small_data", "odd_corpus", "empty_corpus")


def documents(result) -> dict[int, dict]:
    rows = run_sql("FROM documents LEFT JOIN labels USING (doc_id)", result.data_dir)
    return {row["doc_id"]: row for row in rows}


def assert_matches(result, expected: list[dict]) -> None:
    columns = list(expected[0]) if expected else []
    assert_same_rows(
        [{name: row[name] for name in columns} for row in result.rows], expected
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@runs(queries.quality_verdicts, *DATA_FIXTURES)
def test_quality_counts(result):
    assert_matches(result, run_sql(queries_sql.QUALITY_COUNTS_SQL, result.data_dir))
    assert all(
        row["kept"] == (row["quality"] >= 0.5 and not row["base_failed"])
        for row in result.rows
    )


@runs(queries.quality_verdicts, "medium_data")
def test_quality_verdicts_match_held_out_labels(result):
    labels = {doc_id: row["quality"] for doc_id, row in documents(result).items()}
    eval_rows = [
        row
        for row in result.rows
        if labels[row["doc_id"]] is not None and not row["base_failed"]
    ]
    assert fmean(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.98


@runs(queries.archived_pages, *DATA_FIXTURES)
def test_archived_pages(result):
    expected, first_id_by_payload = [], {}
    for page in run_sql("FROM pages ORDER BY page_id", result.data_dir):
        payload = (page["html"] or "").encode()
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": (
                    "revisit" if payload in first_id_by_payload else "response"
                ),
                "refers_to": first_id_by_payload.get(payload),
                "error": None,
            }
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_matches(result, expected)


@runs(queries.packed_pieces, *DATA_FIXTURES)
def test_packed_pieces(result):
    token_ids_by_doc = {
        doc_id: document_token_ids(row["text"])
        for doc_id, row in documents(result).items()
    }
    packed_counts = Counter()
    for row in sorted(result.rows, key=lambda row: row["start"]):
        token_ids = token_ids_by_doc[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            packed_counts[row["doc_id"]],
            len(token_ids),
        )
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] : row["start"] + row["length"]]
        )
        packed_counts[row["doc_id"]] += row["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        assert_contiguous(result.rows, 2048) <= 1.01 * packed_counts.total() / 2048 + 1
    )


@runs(queries.toxicity_scores, "medium_data", "odd_corpus", "empty_corpus")
def test_toxicity_scores(result, data):
    docs = documents(result)
    assert sorted(row["doc_id"] for row in result.rows) == sorted(docs)
    for row in result.rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    if data == "medium_data":
        confusion_matrix = Counter(
            (docs[row["doc_id"]]["toxic"], row["predicted"])
            for row in result.rows
            if row["held_out"]
        )
        assert (
            confusion_matrix[1, 1] > confusion_matrix[1, 0]
            and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
        )


@runs(queries.document_languages, *DATA_FIXTURES)
def test_document_languages(result, data):
    docs = documents(result)
    assert sorted(row["doc_id"] for row in result.rows) == sorted(docs)
    for row in result.rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, docs[row["doc_id"]]["text"] or "")
        )
        assert 0 <= row["score"] <= 1
    if data == "small_data":
        assert (
            fmean(
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in result.rows
                if row["held_out"]
            )
            > 0.95
        )


@runs(queries.passage_removals, *DATA_FIXTURES)
def test_passage_removals(result):
    assert_same_rows(
        result.rows, run_sql(queries_sql.PASSAGE_REMOVALS_SQL, result.data_dir)
    )


@runs(queries.url_verdicts, *DATA_FIXTURES)
def test_url_verdicts(result):
    assert_matches(result, run_sql(queries_sql.URL_RULE_VERDICTS_SQL, result.data_dir))


@runs(queries.near_copies, *DATA_FIXTURES)
def test_near_duplicate_clusters(result):
    clusters = reference_duplicate_groups(
        [(doc_id, row["text"]) for doc_id, row in documents(result).items()]
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in clusters
    ]
    assert_same_rows(result.rows, expected)


@runs(queries.token_round_trips, *DATA_FIXTURES)
def test_token_round_trips(result):
    expected = []
    for doc_id, row in documents(result).items():
        ids = tiktoken_encoding().encode_ordinary(row["text"] or "")
        digests = {
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(row["text"] or ""),
        }
        expected.append({"doc_id": doc_id, "n_tokens": len(ids), **digests})
    assert_same_rows(result.rows, expected)
