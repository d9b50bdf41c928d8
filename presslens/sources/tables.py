"""Schemas and readers for the input tables."""

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslens.operators.distribution import collect_small, spread
from presslens.sources.deliveries import unpack_archive
from presslens.sources.storage import Workspace

ARTICLE_FIELDS = (
    "id",
    "domain",
    "type",
    "url",
    "content",
    "scraped_at",
    "inserted_at",
    "updated_at",
    "title",
    "authors",
    "keywords",
    "meta_keywords",
    "meta_description",
    "tags",
    "summary",
    "source",
)
CLAIM_COUNTS = (
    "barely_true_count",
    "false_count",
    "half_true_count",
    "mostly_true_count",
    "pants_fire_count",
)
CLAIM_FIELDS = (
    "id",
    "label",
    "statement",
    "subjects",
    "speaker",
    "job",
    "state",
    "party",
    *CLAIM_COUNTS,
    "context",
)

SCHEMAS = {
    "articles": "row_no bigint, "
    + ", ".join(f"{field} string" for field in ARTICLE_FIELDS),
    "claims": "claim_no bigint, "
    + ", ".join(
        f"{field} {'int' if field in CLAIM_COUNTS else 'string'}"
        for field in CLAIM_FIELDS
    ),
    "article_files": "file_name string, body binary",
    "article_bundles": "file_name string, body string",
    "claim_files": "file_name string, body string",
    "encoder_outputs": "row_no bigint, attention_mask array<int>, token_vectors array<array<float>>",
    "classifier_outputs": "output_id bigint, model_name string, row_no bigint, claim_no bigint, "
    "logits array<float>, scored_at timestamp",
    "training_log": "run_id bigint, step int, epoch int, loss double, val_f1 double, "
    "logged_at timestamp",
    "stop_words": "word string, list_name string",
    "word_pieces": "piece_id bigint, piece string",
    "saved_weights": "model_name string, field string, term string, idf double, weight double",
}

# Columns that downstream jobs read from intermediate tables.
STAGE_SCHEMAS = {
    "split": "row_no bigint, split string, isfake int",
    "texts": "row_no bigint, split string, isfake int, content string, meta_text string",
    "vocabulary": "term string, term_index int",
    "features": StructType()
    .add("row_no", "long")
    .add("split", "string")
    .add("isfake", "integer")
    .add("vector", VectorUDT()),
}


def read_stage(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(STAGE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Read the Parquet data at ``paths`` with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def read_stop_words(
    spark: SparkSession, path: str, list_name: str = "text"
) -> frozenset[str]:
    """Load a stop word list: ``text`` for preprocessing or ``terms`` for feature extraction."""
    words_df = read_table(spark, "stop_words", path).filter(
        F.col("list_name") == list_name
    )
    return frozenset(
        collect_small(words_df.select("word"), "the stop list", stored=True)[
            "word"
        ].to_pylist()
    )


def read_word_pieces(spark: SparkSession, path: str) -> dict[str, int]:
    """Load an encoder's subword vocabulary as a mapping from word piece to ID."""
    table = collect_small(
        read_table(spark, "word_pieces", path), "the sub-word vocabulary", stored=True
    )
    return dict(zip(table["piece"].to_pylist(), table["piece_id"].to_pylist()))


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table partitioned across all cores for expensive per-row work, even if it is one small file."""
        df = self.read(name)
        return spread(df, df.columns[0])

    def unpack(self, name: str, workspace: Workspace) -> str:
        """Extract an archive table into a directory of the same name in ``workspace``."""
        return unpack_archive(self.read(name), workspace.path(name))

    def stop_words(self, list_name: str = "text") -> frozenset[str]:
        return read_stop_words(self.spark, self.path("stop_words"), list_name)

    def word_pieces(self) -> dict[str, int]:
        return read_word_pieces(self.spark, self.path("word_pieces"))
