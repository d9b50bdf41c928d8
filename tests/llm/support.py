"""Shared data and helpers for the training-data operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two WORDS",
    "no\u00a0break\u2003space \x1c \x85 and\x00nul",
    "ÉCOLE école İstanbul ΟΔΟΣ 🙂🙂 漢字かな e\u0301",
    "123 456 #*$%&|<> ...",
    "same line\nsame line\n \n \nsame line\r\nother",
    "echo " * 3_000,
    "x" * 20_000,
    " ".join(f"w{index % 7_001}" for index in range(70_000)),
]

# Column names that the operators create, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "row words hashes fingerprint component_id node count score lines votes quality kept runs cut removed "
    "kept_text n_removed n_words toxic digest size payload sha1 first_id host path rule address targets ids "
    "start length place found _salt"
).split()


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def random_prose(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words."""
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns whose names collide with the operators' own."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_schema = pa.schema(
        (name, arrow_types[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )
    extra_columns = {
        name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3, df.columns[0]).withColumns(extra_columns)


def sorted_tuples(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
