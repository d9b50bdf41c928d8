"""Plans for text encoder inputs, pooled embeddings, nearest-neighbour search and oversampling."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.functions.text import MISSING
from presslens.jobs.training import store_embeddings
from presslens.operators.distribution import broadcast_if_small
from presslens.operators.embeddings import (
    explode_vectors,
    pooled_embeddings,
    standard_deviations,
    with_encoder_inputs,
)
from presslens.operators.labelling import labelled_articles
from presslens.operators.neighbour_descent import approximate_neighbours
from presslens.operators.neighbours import exact_neighbours
from presslens.operators.oversampling import Minority, synthetic_minority
from presslens.sources.storage import Workspace, materialize
from presslens.sources.tables import Tables

NEIGHBOUR_COLUMNS = ("row_no", "place", "neighbour_row_no", "distance")


def subword_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw article body as 128 subword IDs and an attention mask."""
    tables = Tables(spark, data_dir)
    text = F.coalesce("content", F.lit(MISSING))
    encoded_df = with_encoder_inputs(
        tables.spread("articles"), text, tables.word_pieces()
    )
    return encoded_df.select("row_no", "input_ids", "attention_mask")


def pool_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write article embeddings (mean and max pooling, concatenated) and return them in long format."""
    workspace = Workspace.fresh(spark, "store_embeddings")
    embeddings_df = store_embeddings(
        spark, Tables(spark, data_dir).path("encoder_outputs"), workspace.root
    )
    return explode_vectors(embeddings_df, "row_no", "embedding")


def scale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each embedding dimension by its standard deviation, without mean centring."""
    values_df = pool_token_vectors(spark, data_dir)
    with_std_df = values_df.join(
        broadcast_if_small(standard_deviations(values_df)), "dim"
    )
    return with_std_df.select(
        "row_no", "dim", "std", (F.col("val") / F.col("std")).alias("scaled")
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class article by embedding distance."""
    minority = Minority.of(_load_labelled_embeddings(spark, data_dir))
    return exact_neighbours(minority.points).toDF(*NEIGHBOUR_COLUMNS)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`minority_neighbours` using approximate nearest-neighbour search."""
    minority = Minority.of(_load_labelled_embeddings(spark, data_dir))
    return approximate_neighbours(minority.points).toDF(*NEIGHBOUR_COLUMNS)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class embeddings by interpolating between neighbours (SMOTE)."""
    synthetic_df = synthetic_minority(_load_labelled_embeddings(spark, data_dir))
    return synthetic_df.withColumn(
        "vector", vector_to_array("vector")
    ).withColumnsRenamed({"id": "base_row_no", "neighbour_id": "neighbour_row_no"})


def _load_labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    embeddings_df = pooled_embeddings(tables.spread("encoder_outputs"))
    labelled_df = labelled_articles(tables.read("articles")).join(
        embeddings_df, "row_no"
    )
    vector = array_to_vector("embedding").alias("vector")
    return materialize(
        labelled_df.select(F.col("row_no").alias("id"), "isfake", vector)
    )
