"""Near-duplicate clustering using 64-bit SimHash fingerprints and their deletion variants.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at
most one bit. Masking each bit of that segment in turn generates its variants, at least one of which they share.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.llm.batches import map_blocks, offsets
from presslens.llm.components import connected_components
from presslens.llm.joins import sparse_lookup
from presslens.llm.words import ascii_lower, shingles, words
from presslens.operators.distribution import (
    broadcast_if_small,
    lookup_join,
    salted_lookup,
    shuffle_partitions,
    with_group_minimum,
)
from presslens.sources.storage import materialize

BITS = 64
MAX_DISTANCE = 4


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of the XXH64 shingle hashes of ``text``.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Texts are never truncated, and a
    text shorter than a shingle forms a single shingle. Tied bits are 0. Null texts and texts without words give 0.
    """
    hashes = shingles(
        F.col("words"),
        shingle_words,
        lambda *word_cols: F.xxhash64(F.concat_ws(" ", *word_cols)),
    )
    return docs.select("doc_id", words(ascii_lower("text")).alias("words")).select(
        "doc_id",
        map_blocks(lambda: _majority_bits, hashes, "bigint", 1 << 15).alias(
            "fingerprint"
        ),
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` of ``text`` and ``component_id``, its cluster's smallest id.

    Fingerprints within Hamming distance ``max_distance`` are linked. They are deduplicated before the search,
    and all texts without words have fingerprint 0. Duplicate rows are preserved, and a shared ``doc_id`` does
    not link different texts. Rows with a null ``doc_id`` create no links and get a null ``component_id``.
    Empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    has_id = F.col("doc_id").isNotNull()
    min_ids_df = materialize(
        fingerprints_df.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    nodes_df = min_ids_df.withColumn("node", F.col("fingerprint"))
    members_df = nodes_df.join(
        connected_components(find_near_duplicate_edges(nodes_df, max_distance)),
        "node",
        "left",
    ).select("fingerprint", "first", F.coalesce("component", "node").alias("component"))
    clusters_df = with_group_minimum(
        members_df, "component", "first", "class", shuffle_partitions(docs.sparkSession)
    )
    return salted_lookup(
        fingerprints_df,
        clusters_df.select("fingerprint", "class"),
        ["fingerprint"],
        ["doc_id"],
    ).select(
        "doc_id", "fingerprint", F.when(has_id, F.col("class")).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Ties on that id are broken deterministically. Rows with a null ``doc_id`` are always kept, and texts
    without words form one cluster. Empty input returns no rows.
    """
    doc_key = F.when(
        F.col("doc_id").isNotNull(),
        F.struct("doc_id", F.xxhash64("text").alias("digest")),
    )
    keyed_df = docs.select(doc_key.alias("doc_id"), F.struct("*").alias("row"))
    clusters_df = cluster_near_duplicates(
        keyed_df.select("doc_id", "row.text"), shingle_words, max_distance
    )
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    key_stats_df = (
        clusters_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_first, F.count("*").alias("n_rows"))
    )
    duplicates_df = materialize(
        key_stats_df.filter(~F.col("is_first") | (F.col("n_rows") > 1)).drop("n_rows")
    )

    # Most rows are their cluster's representative and occur only once, so avoid shuffling them.
    unique_df = sparse_lookup(keyed_df, duplicates_df, ["doc_id"]).filter(
        F.col("is_first").isNull()
    )
    tied_df = keyed_df.join(
        broadcast_if_small(duplicates_df.filter("is_first")), "doc_id", "left_semi"
    )
    deduped_df = tied_df.groupBy("doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_df.select("row.*").union(deduped_df.select("row.*"))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket: int = 32
) -> DataFrame:
    """Return ``node`` edges with the same connectivity as all near-duplicate pairs of distinct fingerprints.

    Candidate pairs come from a self-join on the variant and are verified by Hamming distance. Buckets larger
    than ``max_bucket`` are connected through midpoints instead, to avoid a quadratic number of comparisons.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    join_keys = ["blank", "variant"]
    masks = F.posexplode(
        _bigint_array_literal(_variant_masks(max_distance // 2 + 1))
    ).alias("blank", "mask")
    # Repartition explicitly: Spark sizes partitions for the input rows, before each explodes into 64 variants.
    fingerprints_df = fingerprints_df.repartition(
        shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
    )
    variants_df = fingerprints_df.select("node", "fingerprint", masks).select(
        "node",
        "fingerprint",
        "blank",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("variant"),
    )
    bucket_sizes_df = variants_df.groupBy(*join_keys).count().filter(F.col("count") > 1)
    candidates_df = materialize(
        lookup_join(variants_df, bucket_sizes_df, join_keys, ["fingerprint"]).filter(
            F.col("count").isNotNull()
        )
    )

    is_oversized = F.col("count") > max_bucket
    left_df = candidates_df.filter(~is_oversized).drop("count")
    right_df = left_df.withColumnsRenamed(
        {"node": "other", "fingerprint": "other_fingerprint"}
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint")))
    verified_df = left_df.join(right_df, join_keys).filter(
        (F.col("node") < F.col("other")) & (distance <= max_distance)
    )
    oversized_df = (
        candidates_df.filter(is_oversized).select("node", "fingerprint").distinct()
    )
    return verified_df.select("node", "other").union(
        _find_edges_via_midpoints(oversized_df, max_distance)
    )


def _find_edges_via_midpoints(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Link near duplicates through a midpoint, the value both reach by flipping half of their differing bits.

    Each midpoint's hub is the smallest node within ``max_distance // 2`` flips. All fingerprints at that
    midpoint are within ``max_distance`` of the hub, so linking only to the hub preserves connectivity.
    The number of flip masks bounds the number of distinct fingerprints per midpoint.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(BITS), n_bits)
    ]
    exploded_df = fingerprints_df.withColumn(
        "flip", F.explode(_bigint_array_literal(flip_masks))
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= max_distance // 2, F.col("node"))).over(
        midpoint_window
    )
    return exploded_df.select("node", hub.alias("other")).filter(
        F.col("node") != F.col("other")
    )


def _variant_masks(n_segments: int) -> list[int]:
    """Return one mask per bit, selecting all other bits in the same segment."""
    segment_ids = [bit * n_segments // BITS for bit in range(BITS)]
    return [
        sum(
            1 << bit
            for bit in range(BITS)
            if segment_ids[bit] == segment_ids[masked_bit] and bit != masked_bit
        )
        for masked_bit in range(BITS)
    ]


def _bigint_array_literal(unsigned: list[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{value}L' for value in np.array(unsigned, np.uint64).view(np.int64))})"
    )


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    values = hashes.flatten().to_numpy()
    bounds = offsets(hashes)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    starts = bounds[nonempty_rows]
    sizes = np.diff(bounds)[nonempty_rows]
    fingerprints = np.zeros(len(hashes), np.int64)
    for bit in range(BITS):
        votes = np.add.reduceat(values >> bit & 1, starts)
        fingerprints[nonempty_rows] |= (2 * votes > sizes).astype(np.int64) << bit
    return pa.array(fingerprints)
