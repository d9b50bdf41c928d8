"""Writing and reading archives. All pages and files, the damaged ones too, are made up for the tests."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from presslens.llm import warc
from presslens.operators import distribution
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, table, sorted_tuples
from tests.support import collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_id: str, payload: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{extra_headers}Content-Length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "é" * 1_500,
    ]
    archive_dir = str(tmp_path / "with blank")
    pages_df = table(
        spark, [(n, "u", text) for n, text in enumerate(texts)], PAGES_SCHEMA
    )
    archives_df = warc.write_archives(pages_df, archive_dir, chunk_bytes=700)
    assert sum(row.n_records for row in archives_df.collect()) == len(texts)

    payloads = defaultdict(bytes)
    chunks_df = warc.read_chunks(spark, archive_dir, chunk_bytes=1_000).withColumn(
        "page_id", warc.parse_page_id("record_id")
    )
    for chunk in sorted(collect_rows(chunks_df), key=lambda chunk: chunk["chunk_no"]):
        assert (
            len(payloads[chunk["page_id"]]) == 1_000 * chunk["chunk_no"]
            and len(chunk["data"]) <= 1_000
        )
        payloads[chunk["page_id"]] = prefix = payloads[chunk["page_id"]] + chunk["data"]
        assert (chunk["bytes_so_far"], chunk["digest_so_far"], chunk["error"]) == (
            len(prefix),
            digest(prefix),
            None,
        )
        assert chunk["is_last"] == (prefix == texts[chunk["page_id"]].encode())
    assert payloads == {n: text.encode() for n, text in enumerate(texts)}


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages_df = table(
        spark, [(1, "http://a.test/", "hi"), (2, None, "hi")], PAGES_SCHEMA
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path), date=datetime(2020, 1, 2, tzinfo=UTC))
    (archive,) = tmp_path.iterdir()
    decompressor = zlib.decompressobj(31)
    members = sorted(
        [
            decompressor.decompress(archive.read_bytes()).decode(),
            gzip.decompress(decompressor.unused_data).decode(),
        ]
    )
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert members[0] == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:presslens:page:1>\r\n"
        "WARC-Date: 2020-01-02T00:00:00Z\r\nWARC-Target-URI: http://a.test/\r\n"
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}\r\nContent-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(http_header) + 2}\r\n\r\n{http_header}hi\r\n\r\n"
    )
    assert "WARC-Refers-To: <urn:presslens:page:1>\r\n" in members[1] and members[
        1
    ].endswith(f"{http_header}\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_revisit_records_handle_skewed_payloads_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", 10)
    pages = [(n, "u", "a hot page") for n in (*range(5, 200), 5, 6, None)] + [
        (1, "u", "ab"),
        (2, "u", "ab"),
    ]
    warc.write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    index_df = warc.build_record_index(warc.read_chunks(spark, str(tmp_path)))
    actual = index_df.select(
        warc.parse_page_id("record_id"),
        warc.parse_page_id("refers_to"),
        "payload_bytes",
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (n, 5 if (n or 0) > 5 else None, len(html)) for n, _, html in pages
    )


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    valid_record = make_warc_record("good", b"payload")
    long_record = make_warc_record(
        "long", random_prose(random.Random(11), 500).encode()
    )
    files = {
        "plain.warc": valid_record
        + make_warc_record(
            "wrong", b"payload", f"WARC-Payload-Digest: sha1:{digest(b'other')}\r\n"
        )
        + valid_record,
        "cut.warc": valid_record + long_record[:-100],
        "cut.warc.gz": gzip.compress(valid_record) + gzip.compress(long_record)[:-100],
        "junk.warc": valid_record + b"not a record\n" + valid_record,
        "unsized.warc": b"WARC/1.0\r\n\r\n",
        "fake.warc.gz": b"not gzip",
        "empty.warc": b"",
        "notes.txt": b"not an archive",
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(body)
    rows = collect_rows(warc.read_chunks(spark, str(tmp_path)))
    assert [row["record_id"] for row in rows if not row["error"]] == ["good"] * 5
    assert sorted(
        row["archive"].rpartition("/")[2] for row in rows if row["error"]
    ) == sorted(list(files)[:6])


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record("huge", bytes(64 << 20)), 1)
    )
    tracemalloc.start()
    n_chunks = sum(
        1
        for _ in warc._read_archive_chunks(
            (tmp_path / "huge.warc.gz").as_uri(), 1 << 18
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_chunks == 256 and peak_bytes < 4 << 20
