"""Read and write WARC archives (ISO 28500) as a DataFrame of chunks.

A record of any size is represented as consecutive rows with its ``record_id`` and a ``chunk_no``. Reads and
writes are both streamed, so no more than a few chunks of a file are in memory at a time.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslens.operators.distribution import (
    broadcast_if_small,
    shuffle_partitions,
    with_group_minimum,
)
from presslens.sources.storage import materialize, qualified_uri

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "declared_digest string, declared_bytes bigint, "
    "chunk_no bigint, is_last boolean, data binary, bytes_so_far bigint, digest_so_far string, error string"
)

PAGE_URN = "urn:presslens:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAX_HEADER_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets the
    response record and the others get revisit records. Each task writes one archive with a gzip member per
    record. It writes to a temporary file and renames it on completion, so task retries are safe.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Duplicate rows produce duplicate
    records. A row with a null ``page_id`` is always a response. Empty input produces an empty directory.
    """
    spark = pages.sparkSession
    uri = _to_arrow_uri(qualified_uri(spark, output_dir))
    file_system, root = FileSystem.from_uri(uri)
    if file_system.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    file_system.create_dir(root)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    # Compare digests so that finding duplicates does not shuffle the payloads.
    digests = records.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialize(digests.select("page_id", "sha1"))
    with_first_id = with_group_minimum(
        digests, "sha1", "page_id", "first_id", shuffle_partitions(spark)
    )
    revisits = broadcast_if_small(
        with_first_id.where(F.col("page_id") > F.col("first_id")).distinct()
    )
    chunks = _serialize_record_chunks(
        records.join(revisits, ["page_id", "sha1"], "left"),
        date or datetime.now(UTC),
        chunk_bytes,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        file_name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            n_records = _compress_records(chain([first_batch], batches), file)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"archive": [file_name], "n_records": [n_records]})

    return materialize(
        chunks.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all record payloads from a directory's ``.warc`` and ``.warc.gz`` files, at most one chunk per row.

    Payloads exclude the HTTP header. ``digest_so_far`` is the running base32 SHA-1 through the end of the
    chunk, so on the ``is_last`` row it covers the full payload. An empty payload produces one empty chunk.

    Corrupt data never fails the job. A payload that does not match its declared digest has an ``error`` on its
    last row. A truncated or malformed file is read up to that point and ends with an ``error``-only row.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_archive_chunks(uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark only lists the files and assigns them to partitions by size; it does not read their contents.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build one row per record from its last chunk, without a shuffle. Revisits describe the referenced payload."""
    is_revisit = F.col("record_type") == "revisit"
    return chunks.where("is_last").select(
        "record_id",
        "record_type",
        "target_uri",
        "refers_to",
        F.when(is_revisit, F.col("declared_bytes"))
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.col("declared_digest"))
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        "error",
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by :func:`write_archives`. Null for any other id."""
    return F.regexp_extract(record_id, rf"^{PAGE_URN}(-?\d+)$", 1).try_cast("bigint")


def _serialize_record_chunks(
    records: DataFrame, date: datetime, chunk_bytes: int
) -> DataFrame:
    """Serialize each record into ordered chunks, with the header in the first and the terminator in the last."""
    is_revisit = F.col("first_id").isNotNull()
    payload_bytes = F.length("payload")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    id_suffix = F.coalesce(
        F.col("page_id").cast("string"),
        F.concat(F.lit("x"), F.md5(F.concat_ws(" ", "url", "sha1"))),
    )
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(f"<{PAGE_URN}"), id_suffix, F.lit(">")),
        "WARC-Date": F.lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit(f"<{PAGE_URN}"), "first_id", F.lit(">")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    serialized = records.select(
        F.concat(_build_header("WARC/1.1", warc_fields), http_header).alias("head"),
        body.alias("body"),
    )

    last_chunk_no = F.greatest(
        F.ceil(F.length("body") / chunk_bytes).cast("int") - 1, F.lit(0)
    )
    chunks = F.transform(
        F.sequence(F.lit(0), last_chunk_no),
        lambda chunk_no: F.struct(
            F.concat(
                F.when(chunk_no == 0, F.col("head")).otherwise(F.lit(b"")),
                F.substring("body", chunk_no * chunk_bytes + 1, chunk_bytes),
                F.when(chunk_no == last_chunk_no, F.lit(b"\r\n\r\n")).otherwise(
                    F.lit(b"")
                ),
            ).alias("data"),
            (chunk_no == last_chunk_no).alias("is_last"),
        ),
    )
    return serialized.select(F.inline(chunks))


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 characters."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _compress_records(batches: Iterator[pa.RecordBatch], file: BinaryIO) -> int:
    compressor, n_records = None, 0
    for batch in batches:
        for data, is_last in zip(batch["data"], batch["is_last"].to_pylist()):
            compressor = compressor or zlib.compressobj(level=4, wbits=31)
            file.write(compressor.compress(data.as_buffer()))
            if is_last:
                file.write(compressor.flush())
                compressor, n_records = None, n_records + 1
    return n_records


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(_to_arrow_uri(uri))
    with file_system.open_input_stream(path, compression=None) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if uri.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        row | {"archive": uri}
                        for row in _read_payload_chunks(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError("a record does not begin with WARC/")
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"archive": uri, "is_last": True, "data": b"", "error": str(error)}


def _read_payload_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of one record. The stream must be positioned just after its version line."""
    warc_fields, _ = _read_header(stream, MAX_HEADER_BYTES)
    remaining = _parse_content_length(warc_fields)
    http_fields = {}
    if remaining is None:
        raise ValueError("a record has no Content-Length")
    if warc_fields.get("content-type", "").lower().startswith("application/http"):
        http_fields, header_bytes = _read_header(
            stream, min(remaining, MAX_HEADER_BYTES)
        )
        remaining -= header_bytes
    digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", warc_fields.get("warc-payload-digest", "").upper()
    )
    record = {
        "record_id": warc_fields.get("warc-record-id"),
        "record_type": warc_fields.get("warc-type"),
        "target_uri": warc_fields.get("warc-target-uri"),
        "date": warc_fields.get("warc-date"),
        "refers_to": warc_fields.get("warc-refers-to"),
        "declared_digest": digest_match and digest_match[1],
        "declared_bytes": _parse_content_length(http_fields),
    }

    hasher, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise EOFError("the archive ends inside a record")
        hasher.update(data)
        remaining = remaining - len(data)
        bytes_read = bytes_read + len(data)
        digest = base64.b32encode(hasher.digest()).decode()
        row = record | {"chunk_no": chunk_no, "is_last": not remaining, "data": data}
        row |= {"bytes_so_far": bytes_read, "digest_so_far": digest}
        if (
            not remaining
            and digest_match
            and digest_match[1] != digest
            and record["record_type"] != "revisit"
        ):
            row["error"] = "the payload does not match its digest"
        yield row
        if not remaining:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse a header block up to the first blank line, returning its fields and the number of bytes read.

    Field names are lowercased, and enclosing angle brackets are stripped from values.
    """
    lines, bytes_read = [], 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        lines.append(line)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", b"".join(lines).decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.lower(): value.strip().removeprefix("<").removesuffix(">")
        for name, _, value in fields
    }, bytes_read


def _parse_content_length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _to_arrow_uri(uri: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", uri)
