"""Jobs that ingest source files into tables. Malformed records are quarantined, never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.operators.distribution import lookup_join, spread
from presslens.operators.ordering import with_global_row_number
from presslens.sources.article_csv import REJECTED, read_article_records
from presslens.sources.claim_tsv import read_claim_lines
from presslens.sources.storage import Workspace

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def ingest_articles(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Ingest a directory of article CSV files and return the accepted records as stored.

    Writes two partitions to ``output``/article_records: outcome=accepted, and outcome=quarantined for
    records with too many fields, including their file name and raw text. A rerun overwrites the table.
    """
    return store_article_records(csv_folder, Workspace(spark, output)).drop("record_no")


def ingest_claims(spark: SparkSession, tsv_folder: str, output: str) -> DataFrame:
    """Ingest a directory of claim TSV files and return the accepted records as stored.

    Writes two partitions to ``output``/claim_records: outcome=accepted, and outcome=quarantined for
    records with too many fields, including their file name and raw text. A rerun overwrites the table.
    """
    return store_claim_records(tsv_folder, Workspace(spark, output))


def store_article_records(csv_folder: str, workspace: Workspace) -> DataFrame:
    """Like :func:`ingest_articles`, but keep ``record_no``, each record's position in its file."""
    records = read_article_records(workspace.spark, csv_folder)
    flagged_df = records.withColumn("rejected", F.col("status") == REJECTED).drop(
        "status", "damaged"
    )
    return _store_records(flagged_df, workspace, "article_records")


def store_claim_records(tsv_folder: str, workspace: Workspace) -> DataFrame:
    return _store_records(
        read_claim_lines(workspace.spark, tsv_folder), workspace, "claim_records"
    )


def with_row_numbers(stored_articles: DataFrame) -> DataFrame:
    """Replace ``record_no`` with a unique, deterministic ``row_no`` that is independent of how the files were read.

    The key combines the file name's rank with the record's position in the file, so only the distinct
    file names need sorting.
    """
    file_ranks = with_global_row_number(
        stored_articles.select("file_name").distinct(), [F.asc("file_name")]
    )
    joined_df = lookup_join(
        spread(stored_articles, "file_name", "record_no"),
        file_ranks,
        ["file_name"],
        ["record_no"],
    )
    return joined_df.withColumn(
        "row_no", F.shiftleft("place", 32) + F.col("record_no") - 1
    ).drop("record_no", "place")


def quarantined(records: DataFrame) -> DataFrame:
    """Return (file_name, raw_record) for the quarantined rows of the article or claim records table."""
    return records.filter(F.col("outcome") == QUARANTINED).select(
        "file_name", "raw_record"
    )


def _store_records(
    records: DataFrame, workspace: Workspace, table_name: str
) -> DataFrame:
    """Write accepted and quarantined records in one commit, so the files are parsed only once."""
    classified_df = records.withColumns(
        {
            "raw_record": F.when(F.col("rejected"), F.col("raw_record")),
            "outcome": F.when(F.col("rejected"), QUARANTINED).otherwise(ACCEPTED),
        }
    )
    stored_df = workspace.write(
        table_name, classified_df.drop("rejected"), partition_by=["outcome"]
    )
    return stored_df.filter(F.col("outcome") == ACCEPTED).drop("outcome", "raw_record")
