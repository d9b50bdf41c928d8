"""Helpers for source file directories and archive tables that store files as (file_name, body) rows."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.sources.storage import qualified_uri

# Spark skips files whose name starts with "_" or ".", cannot open some other names, and infers the
# compression codec from the extension. Unpacking percent-encodes such names and wraps them in this marker.
ESCAPE_MARK = "~"
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w .-]*\.(csv|tsv|txt)")


def unpack_archive(archive: DataFrame, output_dir: str) -> str:
    """Extract archived files into ``output_dir`` on the executors and return that directory.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    uri = re.sub(r"^s3[an]:", "s3:", qualified_uri(archive.sparkSession, output_dir))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(body.as_buffer())
                file_system.move(temp_path, f"{root}/{_escape_file_name(name)}")
            yield batch.select(["file_name"])

    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    files = archive.select("file_name", F.col("body").cast("binary"))
    files.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    return output_dir


def original_file_name(file_uri: Column | str = "_metadata.file_path") -> Column:
    """Return the original, unescaped name of ``file_uri``, which defaults to the row's source file."""
    basename = F.substring_index(file_uri, "/", -1)
    name = F.url_decode(F.replace(basename, F.lit("+"), F.lit("%2B")))
    escaped = F.regexp_extract(name, f"^{ESCAPE_MARK}(.+){ESCAPE_MARK}$", 1)
    return F.coalesce(F.try_url_decode(F.nullif(escaped, F.lit(""))), name)


def _escape_file_name(name: str) -> str:
    return (
        name
        if _SAFE_NAME_PATTERN.fullmatch(name)
        else ESCAPE_MARK + quote(name, safe="") + ESCAPE_MARK
    )
