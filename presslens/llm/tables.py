"""Schemas and readers for the web corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators.distribution import spread
from presslens.sources.tables import Tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "redirects": "source string, target string",
    "url_rules": "action string, rule string",
}

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def read_stored(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of ``table_name``. Missing columns are null."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_stored(spark, table_name, Tables(spark, data_dir).path(table_name))


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Repartition documents across all cores and use small Arrow batches for expensive per-text processing.

    A task uses several times its batch size in off-heap memory, which is hundreds of MB at Spark's default.
    This function therefore lowers the batch size for the whole session, unless it is already set explicitly.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return spread(docs, "doc_id")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_texts(read_table(spark, data_dir, "documents"))


def fold_id(n_folds: int) -> Column:
    """Return a document's zero-based fold, using the CRC-32 of ``doc_id`` so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
