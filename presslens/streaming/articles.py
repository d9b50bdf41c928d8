"""Streaming jobs for article feeds.

Each call processes the files added since the last call with the same ``output`` and returns the
cumulative result. No watermark is set, so late articles are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.jobs.scoring import score_articles, load_model
from presslens.jobs.token_table import COUNTS_SCHEMA
from presslens.operators.distribution import spread
from presslens.operators.frequencies import count_tokens
from presslens.operators.preprocessing import TEXT_FIELDS, preprocess_articles
from presslens.sources.storage import Workspace
from presslens.sources.tables import read_stop_words
from presslens.streaming.feeds import (
    FILES_PER_BATCH,
    BatchTable,
    MergedTable,
    run_available_now,
    read_table_stream,
)

VERDICT_SCHEMA = "row_no bigint, domain string, score double, verdict string"


def preprocess_feed(
    spark: SparkSession,
    feed: str,
    stop_words: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and stem new articles and append them to ``output``/corpus."""
    workspace = Workspace(spark, output)
    stop_word_set = read_stop_words(spark, stop_words)
    articles = read_table_stream(spark, "articles", feed, files_per_batch)
    corpus = BatchTable(
        workspace.child("corpus"),
        preprocess_articles(articles, stop_word_set).schema.toDDL(),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        corpus.write(
            preprocess_articles(spread(batch_df, "row_no"), stop_word_set), batch_id
        )

    run_available_now(articles.writeStream.foreachBatch(write_batch), workspace)
    return corpus.read()


def score_feed(
    spark: SparkSession,
    feed: str,
    stop_words: str,
    weights: str,
    output: str,
    model: str = "tfidf_svm",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new articles with a saved model and append the predictions to ``output``/verdicts."""
    workspace = Workspace(spark, output)
    stop_word_set = read_stop_words(spark, stop_words)
    saved_model = load_model(spark, weights, model)
    predictions = BatchTable(workspace.child("verdicts"), VERDICT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.write(
            score_articles(spread(batch_df, "row_no"), stop_word_set, saved_model),
            batch_id,
        )

    run_available_now(
        read_table_stream(
            spark, "articles", feed, files_per_batch
        ).writeStream.foreachBatch(write_batch),
        workspace,
    )
    return predictions.read()


def count_feed_tokens(
    spark: SparkSession, feed: str, output: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain running counts of the raw tokens in an article feed.

    The totals are held in Spark's state store. Each micro-batch writes only the updated totals to
    ``output``/totals, and a full snapshot is periodically written to ``output``/totals_snapshots.
    """
    workspace = Workspace(spark, output)
    counts = count_tokens(
        read_table_stream(spark, "articles", feed, files_per_batch), TEXT_FIELDS
    )
    run_available_now(
        counts.writeStream.outputMode("update").foreachBatch(
            _token_totals_table(workspace).write
        ),
        workspace,
    )
    return read_stream_token_counts(spark, output)


def read_stream_token_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts from :func:`count_feed_tokens` as of its last completed micro-batch."""
    return _token_totals_table(Workspace(spark, output)).read()


def _token_totals_table(workspace: Workspace) -> MergedTable:
    # Counts only increase, so a token's latest total is its maximum.
    latest_total = F.max("n_occurrences").alias("n_occurrences")
    return MergedTable(
        workspace.child("totals"),
        COUNTS_SCHEMA,
        lambda df: df.groupBy("token").agg(latest_total),
    )
