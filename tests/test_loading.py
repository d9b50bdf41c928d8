"""Reading delivered files. All file contents here, the broken ones too, are made up for the tests."""

import gzip
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presslens.functions.labels import ARTICLE_LABELS
from presslens.jobs.ingest import (
    ingest_articles,
    ingest_claims,
    quarantined,
    store_article_records,
    with_row_numbers,
)
from presslens.plans import loading
from presslens.sources.article_csv import filter_accepted_articles, read_article_records
from presslens.sources.bundles import read_bundles
from presslens.sources.claim_tsv import read_claim_lines
from presslens.sources.storage import Workspace
from presslens.sources.tables import ARTICLE_FIELDS
from tests.support import assert_same_rows, collect_rows, write_tables

HEADER = "," + ",".join(ARTICLE_FIELDS) + "\n"
FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"?)?([^,\n]*)(,|\n|\Z)')


def reference_records(body: bytes) -> list[list[str]]:
    """Parse CSV bytes field by field and return the records after the header."""
    text = body.decode(errors="replace")
    position = 0
    records = []
    while position < len(text):
        if text[position] == "\n":
            position += 1
            continue
        fields, delimiter = [], ","
        while delimiter == ",":
            match = FIELD_PATTERN.match(text, position)
            fields.append((match[1] or "").replace('""', '"') + match[2])
            position, delimiter = match.end(), match[3]
        records.append(fields)
    return records[1:]


def expected_articles(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_name": name}
        | {k: v or None for k, v in zip(ARTICLE_FIELDS, fields[1:] + [""] * 16)}
        for name, body in files.items()
        for fields in reference_records(body)
        if len(fields) <= 17
    ]


def random_csv_bytes(rng: random.Random) -> bytes:
    fragments = [
        b"a",
        b"reliable",
        b"nan",
        b" ",
        b"\t",
        b",",
        b"\n",
        b"\r",
        b"\r\n",
        b'"',
        b'""',
        b"\\",
        b"#",
        b"\x00",
        "é🙂".encode(),
        "\ufffd".encode(),
        "\ufeff".encode(),
        b"\xff",
        b"\xe2\x80",
        b"\xf0\x9f",
        b"\xc0\xaf",
    ]

    def generate_field() -> bytes:
        value = b"".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 5])))
        needs_quotes = value.startswith(b'"') or b"," in value or b"\n" in value
        return (
            b'"' + value.replace(b'"', b'""') + b'"'
            if needs_quotes or rng.random() < 0.3
            else value
        )

    def generate_record() -> bytes:
        return b",".join(
            generate_field() for _ in range(rng.choice([1, 2, 16, 17, 17, 17, 18, 25]))
        )

    records = (
        generate_record() + b"\n" * rng.choice([1, 1, 1, 3])
        for _ in range(rng.randrange(8))
    )
    body = rng.choice([b"", b"", b"\n\n"]) + HEADER.encode() + b"".join(records)
    return body[: rng.randrange(len(body))] if rng.random() < 0.5 else body


def malformed_csv_files() -> dict[str, bytes]:
    rng = random.Random(5)
    large_field = b'"' + b'a ""long"", text\n' * 150_000 + b'"'
    return {f"fuzz_{file_no}.csv": random_csv_bytes(rng) for file_no in range(300)} | {
        "empty.csv": b"",
        "header.csv": HEADER.encode(),
        "_odd name:100%+[é].csv.gz": b"only,three,columns\n1,2,3,fake\n",
        "huge.csv": HEADER.encode()
        + b"1,2,3,4,5,"
        + large_field
        + b"\n"
        + b"," * 17
        + b"\xff,"
        + large_field
        + b"\n",
        "commas.csv": HEADER.encode()
        + b"," * 100_000
        + b"\n1,2\n"
        + b'"",' * 300_000
        + b"\n3,4\n",
        "cut_in_last_field.csv": HEADER.encode() + b"x," * 16 + b'"',
        "cut_after_break.csv": "\ufeff".encode() + HEADER.encode() + b'1,"open\n\n',
        "after_quote.csv": HEADER.encode() + b'1,"a"b"c,"",\xed\xa0\x80\n',
    }


@pytest.fixture(scope="module", params=["delivered", "hostile", "none"])
def delivery(
    request, spark, medium_data, tmp_path_factory
) -> tuple[str, dict[str, bytes]]:
    if request.param == "delivered":
        rows = pq.read_table(f"{medium_data}/article_files.parquet").to_pylist()
        return medium_data, {row["file_name"]: row["body"] for row in rows}
    files = malformed_csv_files() if request.param == "hostile" else {}
    rows = [{"file_name": name, "body": body} for name, body in files.items()]
    return write_tables(tmp_path_factory.mktemp("delivery"), article_files=rows), files


def test_ingest_preserves_all_accepted_records(spark, delivery):
    data_dir, files = delivery
    assert_same_rows(
        collect_rows(loading.ingest_article_csv(spark, data_dir)),
        expected_articles(files),
    )


def test_scan_filters_to_labelled_article_types(spark, delivery):
    data_dir, files = delivery
    expected = [
        {
            "file_name": row["file_name"],
            "isfake": int(row["type"] != "reliable"),
            "content": row["content"],
        }
        for row in expected_articles(files)
        if row["type"] in ARTICLE_LABELS.real + ARTICLE_LABELS.fake
    ]
    assert_same_rows(collect_rows(loading.scan_labelled_csv(spark, data_dir)), expected)


def test_audit_reports_counts_for_every_file(spark, delivery):
    data_dir, files = delivery

    def build_audit_row(name: str, body: bytes) -> dict:
        records = reference_records(body)
        return {
            "file_name": name,
            "n_bytes": len(body),
            "n_records": len(records),
            "n_complete": sum(len(fields) == 17 for fields in records),
            "n_short": sum(len(fields) < 17 for fields in records),
            "n_rejected": sum(len(fields) > 17 for fields in records),
            "n_damaged": sum("\ufffd" in "".join(fields) for fields in records),
        }

    expected = [build_audit_row(name, body) for name, body in files.items()]
    assert_same_rows(collect_rows(loading.csv_load_audit(spark, data_dir)), expected)


@pytest.mark.parametrize("bytes_per_task", ["150b", "1k"])
def test_csv_parsing_is_independent_of_input_splits(
    spark, tmp_path, settings, bytes_per_task
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": bytes_per_task,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(6)
    long_text = b'"' + b'a ""long"", text\n\n' * 100
    files = {f"{file_no}.csv": random_csv_bytes(rng) for file_no in range(12)}
    files["long.csv"] = HEADER.encode() + b"1," + long_text + b'",x\n2,' + long_text
    files["long_line.csv"] = HEADER.encode() + b'1,"a\n' + b"b" * 1_500 + b"\nc"
    for name, body in files.items():
        (tmp_path / name).write_bytes(body)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(files["long.csv"]))
    records_df = filter_accepted_articles(read_article_records(spark, str(tmp_path)))
    assert_same_rows(
        collect_rows(records_df),
        expected_articles(files | {"packed.csv.gz": files["long.csv"]}),
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    (tmp_path / "all.csv").write_text(HEADER + '0,"two\nlines"\n' * 7_000)
    partition_counts = (
        read_article_records(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 7_000
        and max(n for _, n in partition_counts) < 1_000
    )


def test_rejected_records_are_quarantined_and_rerun_overwrites_table(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not ours")
    malformed_record = '1,"two\nlines"' + "," * 99_999
    (input_dir / "a.csv").write_text(f"{HEADER}0,first\n{malformed_record}\n")
    assert [
        row.id
        for row in ingest_articles(spark, str(input_dir), str(output_dir)).collect()
    ] == ["first"]
    stored_df = spark.read.parquet(str(output_dir / "article_records"))
    assert collect_rows(quarantined(stored_df)) == [
        {"file_name": "a.csv", "raw_record": malformed_record}
    ]

    (input_dir / "a.csv").write_text(f"{HEADER}0,second\n0,second\n")
    rerun_df = ingest_articles(spark, str(input_dir), str(output_dir))
    assert Counter(row.id for row in rerun_df.collect()) == {"second": 2}
    assert quarantined(
        spark.read.parquet(str(output_dir / "article_records"))
    ).isEmpty()
    assert (output_dir / "notes.txt").exists()


@pytest.mark.parametrize("bytes_per_task", ["1k", "1g"])
def test_row_numbers_follow_file_order_regardless_of_partitioning(
    spark, tmp_path, settings, bytes_per_task
):
    settings({"spark.sql.files.maxPartitionBytes": bytes_per_task})
    (tmp_path / "in").mkdir()
    for file_no in range(1, 8):
        (tmp_path / "in" / f"{file_no}.csv").write_text(HEADER + "0,copy\n" * file_no)
    numbered_df = with_row_numbers(
        store_article_records(str(tmp_path / "in"), Workspace(spark, str(tmp_path)))
    )
    expected = [
        (f"{file}.csv", (file << 32) + record)
        for file in range(1, 8)
        for record in range(file)
    ]
    assert sorted(numbered_df.select("file_name", "row_no").collect()) == expected


@pytest.mark.parametrize("bytes_per_task", ["5b", "1m"])
def test_claim_lines_preserve_bom_and_trailing_carriage_return(
    spark, tmp_path, settings, bytes_per_task
):
    settings({"spark.sql.files.maxPartitionBytes": bytes_per_task})
    cases = {
        "a\r\na\r": ["a", "a\r"],
        "\ufeffb\r\nb\r\n": ["\ufeffb", "b"],
        "\ufeff\n\ufeffc\rc\n\r": ["\ufeff", "\ufeffc\rc", "\r"],
    }
    for file_no, body in enumerate(cases):
        (tmp_path / f"{file_no}.tsv").write_bytes(body.encode())
    actual = [row.id for row in read_claim_lines(spark, str(tmp_path)).collect()]
    assert sorted(actual) == sorted(line for lines in cases.values() for line in lines)


@pytest.mark.parametrize("max_whole_bytes", [100, 10_000])
def test_bundles_split_identically_in_whole_file_and_line_modes(
    spark, tmp_path, settings, max_whole_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": "200b"})
    rng, expected = random.Random(7), []
    for file_no in range(12):
        fragments = rng.choices(
            ["é", "word", " ", "\n", "\r\n", "-", "---"], k=30 * file_no
        )
        body = "\ufeff" * (file_no % 2) + "".join(fragments)
        (tmp_path / f"{file_no}.txt").write_bytes(body.encode())
        articles = filter(None, map(str.strip, body.split("---")))
        expected += [
            (f"{file_no}.txt", *numbered_article)
            for numbered_article in enumerate(articles, start=1)
        ]
    assert sorted(
        read_bundles(spark, str(tmp_path), max_whole_bytes).collect()
    ) == sorted(expected)


def test_rejected_claim_lines_are_quarantined(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    malformed_record = "2.json" + "\t" * 14
    (input_dir / "x_valid.tsv").write_text(f"1.json\ttrue\n{malformed_record}\n")
    claims_df = ingest_claims(spark, str(input_dir), str(tmp_path / "out"))
    assert [(row.id, row.origin) for row in claims_df.collect()] == [
        ("1.json", "valid")
    ]
    stored_df = spark.read.parquet(str(tmp_path / "out" / "claim_records"))
    assert collect_rows(quarantined(stored_df)) == [
        {"file_name": "x_valid.tsv", "raw_record": malformed_record}
    ]
