"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.operators.distribution import shuffle_partitions, with_group_minimum
from presslens.sources.storage import materialize

MIN_EDGES_PER_SALT = 64


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node.

    The smallest node of each component has no output row. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. The iteration count is logarithmic in the longest path, and each iteration is
    materialized to shared storage. Edges are salted across tasks to handle skew from high-degree nodes.
    """
    src, dst = (F.col(name) for name in raw_edges.columns)
    ordered = raw_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(ordered.distinct())
    n_edges = n_changed = edges.count()
    while n_changed:
        n_salts = min(
            shuffle_partitions(raw_edges.sparkSession),
            1 + n_edges // MIN_EDGES_PER_SALT,
        )
        star_edges = _small_star(_large_star(edges, n_salts), n_salts)
        edges = materialize(
            star_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        n_edges, n_changed = edges.agg(F.count("*"), F.count_if("moved")).first()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame, n_salts: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    forward_edges = edges.select(
        F.col("high").alias("node"), F.col("low").alias("neighbour")
    )
    adjacency = with_group_minimum(
        forward_edges.union(edges.select("low", "high")),
        "node",
        "neighbour",
        "least",
        n_salts,
    )
    return adjacency.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"),
        F.least("node", "least").alias("low"),
        (F.col("least") < F.col("node")).alias("moved"),
    )


def _small_star(edges: DataFrame, n_salts: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and connect its other smaller neighbours to that minimum."""
    is_min_neighbour = F.col("low") == F.col("least")
    return with_group_minimum(edges, "high", "low", "least", n_salts).select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
