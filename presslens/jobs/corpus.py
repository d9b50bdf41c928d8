"""Jobs that build the preprocessed corpus and derive training and test sets from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.text import remove_newlines_and_tabs
from presslens.operators.distribution import is_small, small_batches, spread
from presslens.operators.labelling import labelled_articles
from presslens.operators.preprocessing import (
    preprocess_articles,
    build_split_corpus,
    with_metadata_text,
)
from presslens.operators.sampling import (
    TRAIN,
    balanced_sample_mask,
    in_split,
    with_split,
)
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import BAG_OF_WORDS, TermSpec, fit_vocabulary
from presslens.sources.storage import Workspace
from presslens.sources.tables import read_stage, read_stop_words, read_table


def build_corpus(
    spark: SparkSession,
    articles: str,
    stop_words: str,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean and stem articles, write them to ``output``/corpus as parquet or csv, and return the stored rows.

    The table is committed as a whole, so a rerun, even after an interruption, overwrites it without duplicates.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"the file format must be parquet or csv, not {file_format!r}")
    workspace = Workspace(spark, output)
    write = workspace.write_csv if file_format == "csv" else workspace.write
    raw_df = spread(read_table(spark, "articles", articles), "row_no")
    return write(
        "corpus", preprocess_articles(raw_df, read_stop_words(spark, stop_words))
    )


def build_split(spark: SparkSession, articles: str, output: str) -> DataFrame:
    """Split the labelled articles of a raw or preprocessed table 80/10/10, stratified by class.

    Writes (row_no, split, isfake) to ``output``/split, and returns the stored rows.
    """
    split_df = with_split(labelled_articles(read_table(spark, "articles", articles)))
    return Workspace(spark, output).write(
        "split", split_df.select("row_no", "split", "isfake")
    )


def build_texts_from_articles(
    articles: str,
    stop_words: str,
    workspace: Workspace,
    fields: Sequence[str] = ("content",),
) -> DataFrame:
    """Preprocess and split raw articles once, materializing the ``texts`` table: (row_no, split, isfake, ``fields``).

    The table is partitioned by split, so downstream steps read only the rows and columns they need.
    """
    raw_df = read_table(workspace.spark, "articles", articles)
    return _store_texts(
        build_split_corpus(raw_df, read_stop_words(workspace.spark, stop_words)),
        workspace,
        fields,
    )


def build_texts_from_stages(
    corpus: str, split: str, workspace: Workspace, fields: Sequence[str] = ("content",)
) -> DataFrame:
    """Like :func:`build_texts_from_articles`, but reuse a stored corpus and split instead of recomputing them."""
    split_df = read_stage(workspace.spark, "split", split)
    # Avoid a sort-merge join, which would sort and spill the full texts just to add two small columns.
    split_df = split_df.hint("broadcast" if is_small(split_df) else "shuffle_hash")
    processed_df = spread(read_table(workspace.spark, "articles", corpus), "row_no")
    return _store_texts(processed_df.join(split_df, "row_no"), workspace, fields)


def save_vocabulary(
    texts: DataFrame, spec: TermSpec, workspace: Workspace
) -> DataFrame:
    """Fit a vocabulary, write it to the ``vocabulary`` table and return the stored rows."""
    return workspace.write("vocabulary", fit_vocabulary(texts, spec))


def export_features(
    spark: SparkSession, articles: str, stop_words: str, output: str
) -> DataFrame:
    """Export each article's text, label and bag-of-words vector, so training can start from stored features.

    Writes the ``vocabulary`` fitted on the train split and ``features``, partitioned by split.
    Returns the stored features.
    """
    workspace = Workspace(spark, output)
    return _store_features(
        build_texts_from_articles(articles, stop_words, workspace), workspace
    )


def export_corpus_features(
    spark: SparkSession, corpus: str, split: str, output: str
) -> DataFrame:
    """Like export-features, but from a stored corpus and split."""
    workspace = Workspace(spark, output)
    return _store_features(build_texts_from_stages(corpus, split, workspace), workspace)


def encoder_sets(articles: DataFrame) -> DataFrame:
    """Return (row_no, isfake, text, split, used) for labelled articles with non-null content.

    ``text`` is a single line. ``used`` is false for train rows excluded by undersampling to balance the classes.
    """
    split_df = with_split(labelled_articles(articles).dropna(subset="content"))
    is_used = ~in_split(TRAIN) | balanced_sample_mask(
        split_df, F.when(in_split(TRAIN), F.col("isfake"))
    )
    return spread(split_df, "row_no").select(
        "row_no",
        "isfake",
        remove_newlines_and_tabs("content").alias("text"),
        "split",
        is_used.alias("used"),
    )


def export_encoder_sets(spark: SparkSession, articles: str, output: str) -> DataFrame:
    """Export single-line texts for a neural classifier, with a class-balanced train split.

    Writes the rows flagged ``used`` to ``output``/encoder_sets, partitioned by split, and returns all rows.
    """
    texts = encoder_sets(read_table(spark, "articles", articles))
    Workspace(spark, output).write(
        "encoder_sets", texts.filter("used").drop("used"), ["split"]
    )
    return texts


def export_test_set(
    test: DataFrame, subset_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write a subset of ``test`` to ``test_set`` as CSV, report the fraction retained, and return the stored rows."""
    stored_df = workspace.write_csv("test_set", subset_df.select("isfake", "content"))
    n_test = test.select(F.count("*")).scalar()
    counts_df = stored_df.select(F.count("*").alias("n_kept")).withColumn(
        "n_test", n_test
    )
    workspace.report(
        "test_set_share",
        counts_df.withColumn("share_kept", F.try_divide("n_kept", "n_test")),
    )
    return stored_df


def _store_texts(
    corpus: DataFrame, workspace: Workspace, fields: Sequence[str]
) -> DataFrame:
    with small_batches(workspace.spark):
        return workspace.write(
            "texts",
            with_metadata_text(corpus).select("row_no", "split", "isfake", *fields),
            ["split"],
        )


def _store_features(texts: DataFrame, workspace: Workspace) -> DataFrame:
    vocabulary = save_vocabulary(texts.filter(in_split(TRAIN)), BAG_OF_WORDS, workspace)
    vectors = texts.withColumn(
        "vector", Vectorizer.of(BAG_OF_WORDS, vocabulary).vector()
    )
    return workspace.write("features", vectors, partition_by=["split"])
