"""Plans for labelling, splitting and sampling articles, and for measuring data leakage between splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.labels import ARTICLE_LABELS, class_name
from presslens.functions.text import opening
from presslens.jobs.corpus import (
    export_encoder_sets,
    export_test_set,
    build_texts_from_articles,
)
from presslens.operators.duplicates import overlap_rates, with_seen
from presslens.operators.labelling import labelled_articles
from presslens.operators.ordering import top_k_by_key
from presslens.operators.preprocessing import build_split_corpus
from presslens.operators.sampling import (
    SAMPLE_SHARE,
    TEST,
    TRAIN,
    balanced_sample_mask,
    exact_sample_mask,
    in_split,
    with_split,
)
from presslens.sources.storage import Workspace, materialize
from presslens.sources.tables import Tables

WORKING_SET_END = 20_000
PROBE_SET_END = 25_000
EXAMPLE_TITLE = "village elects a teapot as mayor"


def label_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each labelled article to real or fake. ``listed`` flags the rows retained in strict mode."""
    return _load_labelled_articles(spark, data_dir).select(
        "row_no",
        "type",
        "isfake",
        class_name(F.col("isfake")).alias("label"),
        ARTICLE_LABELS.is_listed(F.col("type")).alias("listed"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 80/10/10 split, stratified by class, that all models share."""
    assignments = with_split(_load_labelled_articles(spark, data_dir)).select(
        "row_no", "isfake", "split"
    )
    return Workspace.fresh(spark, "stratified_split").write("splits", assignments)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled articles 80/10/10 without stratification."""
    return with_split(
        _load_labelled_articles(spark, data_dir), stratify_by=None
    ).select("row_no", "type", "split")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each class in each stratified split."""
    split_counts = (
        with_split(_load_labelled_articles(spark, data_dir))
        .groupBy("split")
        .agg(F.count("*").alias("size"), F.sum("isfake").alias("n_fake"))
    )
    class_counts = F.stack(
        F.lit(2),
        F.lit("real"),
        F.col("size") - F.col("n_fake"),
        F.lit("fake"),
        "n_fake",
    )
    return (
        split_counts.select("split", "size", class_counts.alias("label", "n_articles"))
        .filter(F.col("n_articles") > 0)
        .withColumn("pct", F.round(100 * F.col("n_articles") / F.col("size"), 1))
        .drop("size")
    )


def sample_train_articles(
    spark: SparkSession, data_dir: str, share: float = SAMPLE_SHARE
) -> DataFrame:
    """Flag a reproducible sample of the train split to reduce the cost of fitting a vocabulary."""
    articles = with_split(_load_labelled_articles(spark, data_dir))
    is_sampled = exact_sample_mask(articles, share, among=in_split(TRAIN))
    return articles.select("row_no", "split", is_sampled.alias("sampled"))


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the articles to keep when undersampling the majority class to the minority class size."""
    articles = _load_labelled_articles(spark, data_dir)
    return articles.select(
        "row_no",
        "isfake",
        balanced_sample_mask(articles, F.col("isfake")).alias("kept"),
    )


def positional_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the first labelled articles into consecutive working and probe sets, and append one fake example."""
    titles = _load_labelled_articles(spark, data_dir).select(
        "row_no", "isfake", "title"
    )
    slices = top_k_by_key(titles, "row_no", PROBE_SET_END).select(
        (F.col("place") - 1).cast("bigint").alias("place"),
        F.when(F.col("place") <= WORKING_SET_END, "working")
        .otherwise("probe")
        .alias("portion"),
        *titles.columns,
    )
    example_row = (PROBE_SET_END, "example", None, 1, EXAMPLE_TITLE)
    return slices.union(
        spark.range(1, numPartitions=1).select(*map(F.lit, example_row))
    )


def encoder_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export single-line texts for a neural classifier, split 80/10/10 with a class-balanced train set."""
    workspace = Workspace.fresh(spark, "export_encoder_sets")
    return export_encoder_sets(
        spark, Tables(spark, data_dir).path("articles"), workspace.root
    )


def duplicate_free_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled articles with their text prefix; ``kept`` flags test rows whose prefix is not in train."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, "export_test_set")
    corpus = build_texts_from_articles(
        tables.path("articles"), tables.path("stop_words"), workspace
    )
    test_set = materialize(
        with_seen(corpus).withColumn("kept", ~F.col("seen")).drop("seen")
    )
    export_test_set(test_set, test_set.filter("kept"), workspace)
    flagged = (
        corpus.filter(~in_split(TEST))
        .withColumn("kept", F.lit(False))
        .unionByName(test_set)
    )
    return flagged.select(
        "row_no", "split", "isfake", opening("content").alias("opening"), "kept"
    )


def split_overlap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each split pair, compute the fraction of the later split with no text prefix match in the earlier one."""
    tables = Tables(spark, data_dir)
    return overlap_rates(
        build_split_corpus(tables.read("articles"), tables.stop_words())
    )


def _load_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_articles(Tables(spark, data_dir).read("articles"))
