"""Plans that run the incremental jobs by replaying a full table in batches."""

from pyspark.sql import DataFrame, SparkSession

from presslens.jobs.token_table import apply_load, read_current_counts
from presslens.sources.storage import Workspace
from presslens.sources.tables import Tables, read_table
from presslens.streaming.articles import count_feed_tokens, preprocess_feed, score_feed
from presslens.streaming.feeds import REPLAY_BATCHES, Replay
from presslens.streaming.metrics import monitor_outputs


def stream_preprocess_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the preprocessed corpus from the article stream in micro-batches."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "preprocess_feed")
    replay = Replay.of(tables, "articles", workspace)
    return preprocess_feed(
        spark,
        replay.folder,
        tables.path("stop_words"),
        workspace.root,
        replay.files_per_batch,
    )


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw tokens in the article stream and return the final totals."""
    workspace = Workspace.fresh(spark, "count_feed_tokens")
    replay = Replay.of(Tables(spark, data_dir), "articles", workspace)
    return count_feed_tokens(
        spark, replay.folder, workspace.root, replay.files_per_batch
    )


def stream_score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the article stream with the saved SVM model."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "score_feed")
    replay = Replay.of(tables, "articles", workspace)
    stop_words_path = tables.path("stop_words")
    weights_path = tables.path("saved_weights")
    return score_feed(
        spark,
        replay.folder,
        stop_words_path,
        weights_path,
        workspace.root,
        files_per_batch=replay.files_per_batch,
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the neural classifier outputs and return the final cumulative accuracy and F1."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "monitor_outputs")
    replay = Replay.of(tables, "classifier_outputs", workspace)
    articles_path = tables.path("articles")
    claims_path = tables.path("claims")
    return monitor_outputs(
        spark,
        replay.folder,
        articles_path,
        claims_path,
        workspace.root,
        replay.files_per_batch,
    )


def merge_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge preprocessed token counts from three incremental article loads and return the stored totals."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "merge_load")
    files = Replay.of(tables, "articles", workspace).files
    stop_words = tables.stop_words()
    counts_workspace = workspace.child("token_counts")
    for batch_index in range(REPLAY_BATCHES):
        batch_df = read_table(spark, "articles", *files[batch_index::REPLAY_BATCHES])
        apply_load(counts_workspace, f"load{batch_index}", batch_df, stop_words)
    return read_current_counts(counts_workspace)
