"""Plans for ingesting raw CSV and TSV files. Archived files are first extracted to a shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.jobs.ingest import ingest_articles, ingest_claims
from presslens.operators.labelling import labelled_articles
from presslens.sources.article_csv import (
    filter_accepted_articles,
    audit_files,
    read_article_records,
)
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables


def ingest_article_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the article CSV files into a table, dropping records with extra fields."""
    workspace = Workspace.fresh(spark, "ingest_articles")
    return ingest_articles(
        spark,
        Tables(spark, data_dir).unpack("article_files", workspace),
        workspace.root,
    )


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels and text directly from the CSV files for articles whose type is listed as real or fake."""
    input_dir = Tables(spark, data_dir).unpack(
        "article_files", Workspace.fresh(spark, "scan_articles")
    )
    articles_df = filter_accepted_articles(read_article_records(spark, input_dir))
    return labelled_articles(articles_df, strict=True).select(
        "file_name", "isfake", "content"
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per CSV file that are complete or have missing fields, extra fields or invalid characters."""
    tables = Tables(spark, data_dir)
    input_dir = tables.unpack("article_files", Workspace.fresh(spark, "audit_articles"))
    file_size = F.octet_length("body").cast("bigint").alias("n_bytes")
    manifest_df = tables.read("article_files").select("file_name", file_size)
    return audit_files(manifest_df, read_article_records(spark, input_dir))


def ingest_claim_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all claim TSV files into one table, tagging each row with its file's train/valid/test split."""
    workspace = Workspace.fresh(spark, "ingest_claims")
    return ingest_claims(
        spark, Tables(spark, data_dir).unpack("claim_files", workspace), workspace.root
    )
