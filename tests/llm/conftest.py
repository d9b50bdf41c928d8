from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslens.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS

# Synthetic URLs that cover edge cases of the URL rules.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "HTTP://WWW.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://a.example.org/en/15?next=http://b.com/de/",
    "http://É.com/de/\r\nWARC-Type: forged",
    "http://com?/de/",
    "x://a.com/fr/#" + "y" * 5_000,
]


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    texts = list(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:-1], start=-3))
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            {"doc_id": n, "text": text, "lang": ["en", "de", None][n % 3]}
            for n, text in texts
        ],
        labels=[{"doc_id": n, "toxic": [0, 1, None, 0][n % 4]} for n in range(40)],
        pages=[
            {"page_id": n, "url": EDGE_CASE_URLS[n % len(EDGE_CASE_URLS)], "html": text}
            for n, text in texts
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
