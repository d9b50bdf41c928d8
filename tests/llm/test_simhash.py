"""Tests for SimHash clustering and connected components against a brute-force all-pairs reference."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from presslens.llm.components import connected_components
from presslens.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_words,
    random_prose,
    table,
    sorted_tuples,
)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in reference_words(text)]
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    component_ids = reference_components(
        fingerprints, near_duplicate_pairs(fingerprints, 2)
    )
    return [
        (doc_id, reference_fingerprint(text), component_ids.get(doc_id))
        for doc_id, text in rows
    ]


def to_signed_fingerprints(fingerprints: dict[int, int]) -> list[tuple[int, int]]:
    return [(node, bits - (bits >> 63 << 64)) for node, bits in fingerprints.items()]


def test_clusters_match_reference_for_near_duplicates_and_edge_cases(spark):
    rng = random.Random(3)
    original = random_prose(rng, 900)
    texts = (
        EDGE_CASE_TEXTS
        + [f"{original} {random_prose(rng, rng.randrange(12))}" for _ in range(150)]
        + ["one"] * 80
    )
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in cluster_near_duplicates(
            table(spark, rows)
        ).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_duplicate_groups(rows))
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) - 20


@pytest.mark.parametrize(
    ("distance", "max_bucket"),
    [(0, 32), (1, 1), (2, 1), (2, 6), (2, 10_000), (3, 40), (4, 60)],
)
def test_edges_preserve_connectivity_in_sparse_and_oversized_buckets(
    spark, distance, max_bucket
):
    rng, values = random.Random(distance), set()
    for size in (2, 3, 5, 20, 20, 20, 250):
        variants = [rng.getrandbits(64)]
        while len(variants) < size:
            flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
            variants.append(
                rng.choice(variants[:8]) ^ sum(1 << bit for bit in flipped_bits)
            )
        values.update(variants)
    fingerprints = dict(enumerate(values))
    edges = find_near_duplicate_edges(
        table(
            spark,
            to_signed_fingerprints(fingerprints),
            "node bigint, fingerprint bigint",
        ),
        distance,
        max_bucket,
    ).collect()
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in edges
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_duplicate_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_with_lowest_id_per_cluster(spark):
    rows = [
        (5, "a b c d"),
        (2, "A b  c D"),
        (2, "A b  c D"),
        (7, "other"),
        (8, None),
        (9, ""),
        (None, "other"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples([rows[1], *rows[3:5], rows[6]])


def test_duplicate_id_does_not_merge_or_drop_distinct_texts(spark):
    rng = random.Random(9)
    text = random_prose(rng, 400)
    second_text = random_prose(rng, 60)
    third_text = random_prose(rng, 60)
    variants_df = table(
        spark, enumerate([text] + [f"{text} {random_prose(rng, 1)}" for _ in range(30)])
    )
    fingerprints = dict(
        compute_fingerprints(variants_df.selectExpr("text AS doc_id", "text")).collect()
    )
    near_duplicate = min(
        variant
        for variant, value in fingerprints.items()
        if ((value ^ fingerprints[text]) % 2**64).bit_count() in (1, 2)
    )
    rows = [
        (1, text),
        (2, near_duplicate),
        (2, second_text),
        (2, third_text),
        (3, second_text),
    ]

    clusters_df = cluster_near_duplicates(table(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted_tuples(clusters_df.collect()) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (2, 2),
        (3, 2),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows)).select("doc_id", "text")
    assert sorted_tuples(deduplicated_df.collect()) == sorted_tuples(
        [rows[0], *rows[2:4]]
    )


def test_deduplicates_rows_with_non_orderable_columns(spark):
    docs_df = table(
        spark,
        [(1, "a", "y"), (1, "a", "x")],
        "doc_id bigint, text string, source string",
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("doc_id", "text", "map('source', source) AS meta")
    )
    assert sorted_tuples(deduplicated_df.collect()) == [(1, "a", {"source": "x"})]


@pytest.mark.parametrize(("n_steps", "n_leaves"), [(20, 20), (120, 600)])
def test_connected_components_on_path_and_star_graphs(spark, n_steps, n_leaves):
    path = random.Random(4).sample(range(n_steps), n_steps)
    edges = [
        *zip(path, path[1:]),
        *((9_999, 1_000 + leaf) for leaf in range(n_leaves)),
        (500, 501),
        (501, 500),
    ]
    degenerate_edges = [(7_000, 7_000), (None, 3), (4, None)]
    components_df = connected_components(
        spark.createDataFrame(edges + degenerate_edges, "a bigint, b bigint")
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted_tuples(components_df.collect()) == sorted_tuples(
        item for item in expected.items() if item[0] != item[1]
    )
