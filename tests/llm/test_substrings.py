"""Tests for substring deduplication against an in-memory index of all sliding windows."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from presslens.llm import substrings
from presslens.llm.batches import (
    lengths_to_offsets,
    encode_byte_planes,
    decode_byte_planes,
)
from presslens.llm.substrings import remove_repeated_passages, rolling_hashes
from presslens.operators import distribution
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_words,
    random_prose,
    table,
    sorted_tuples,
)


def reference_removals(rows: list[tuple], window_size: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window |= dict.fromkeys(
            sliding_windows(reference_words(text)), doc_id
        )
    results = []
    for doc_id, text in rows:
        words = reference_words(text)
        removal_mask = [False] * len(words)
        for i, key in enumerate(sliding_windows(words)):
            if doc_id is not None and min_id_by_window[key] < doc_id:
                removal_mask[i : i + window_size] = [True] * window_size
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                kept_words,
                [(run[0], run[-1] + 1) for run in removed_runs],
                sum(removal_mask),
            )
        )
    return results


def collect_removals(spark, rows: list[tuple], window_size: int) -> list[tuple]:
    results = remove_repeated_passages(table(spark, rows), window_size).collect()
    return [
        (
            r.row.doc_id,
            reference_words(r.kept_text),
            list(map(tuple, r.removed)),
            r.n_removed,
        )
        for r in results
    ]


@pytest.mark.parametrize(
    ("window", "block_words", "small_rows"),
    [(1, 50, 99), (6, 50, 1), (6, 100_000, 1_000)],
)
def test_dense_duplicates_match_reference_across_partitioning_settings(
    spark, monkeypatch, window, block_words, small_rows
):
    monkeypatch.setattr(substrings, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", small_rows)
    rng = random.Random(window)
    rows = [
        (
            rng.getrandbits(64) - 2**63,
            " ".join(rng.choices("aaabc", k=rng.randrange(60))),
        )
        for _ in range(60)
    ]
    assert sorted_tuples(collect_removals(spark, rows, window)) == sorted_tuples(
        reference_removals(rows, window)
    )


def test_handles_frequent_passage_and_edge_case_rows(spark):
    rng = random.Random(5)
    passage = random_prose(rng, 50)
    short_passage = random_prose(rng, 49)
    texts = [
        f"{random_prose(rng, 20)}\n{[passage, short_passage, ''][n % 3]}\t{random_prose(rng, 20)}"
        for n in range(300)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        (0, texts[0]),
        (3, texts[3]),
        (None, passage),
    ]
    assert sorted_tuples(collect_removals(spark, rows, 50)) == sorted_tuples(
        reference_removals(rows, 50)
    )
    assert collect_removals(spark, [], 50) == []


@pytest.mark.parametrize(("block_words", "small_rows"), [(50, 1), (100_000, 1_000)])
def test_distinct_texts_with_same_id_are_processed_independently(
    spark, monkeypatch, block_words, small_rows
):
    monkeypatch.setattr(substrings, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(distribution, "MAX_SMALL_ROWS", small_rows)
    rng = random.Random(7)
    rows = [
        (40 if n % 3 == 0 else n, " ".join(rng.choices("abcd", k=rng.randrange(40))))
        for n in range(90)
    ]
    rows += [(40, None), (40, ""), rows[3], (1, rows[2][1])]
    assert sorted_tuples(collect_removals(spark, rows, 6)) == sorted_tuples(
        reference_removals(rows, 6)
    )


def test_matches_windows_against_original_text_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d e"),
        (3, "x\n\ny c d  e z\tw"),
        (4, " untouched \n"),
    ]
    kept_texts = dict(
        remove_repeated_passages(table(spark, rows), 3)
        .select("row.doc_id", "kept_text")
        .collect()
    )
    assert kept_texts == {1: "a b c", 2: "d e", 3: "x\n\ny z\tw", 4: " untouched \n"}


def test_window_keys_are_deduplicated_within_block():
    hashes = pa.array([[7] * 500] * 200, pa.list_(pa.int64()))
    key_batch, _ = substrings._partition_windows(
        np.arange(200), np.zeros(200, np.int64), hashes, 50, 16
    )
    assert len(key_batch["keys"].flatten()) == 1


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1))
def test_byte_plane_encoding_round_trips(rows):
    planes = encode_byte_planes(
        np.array(sum(rows, []), np.int64), lengths_to_offsets(list(map(len, rows)))
    )
    assert [
        decode_byte_planes(planes[i : i + 1], np.int64).tolist()
        for i in range(len(rows))
    ] == rows
    assert decode_byte_planes(planes, np.int64).tolist() == sum(rows, [])


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(6).integers(0, 2**63, 30)
    base = substrings.KEY_BASE
    expected = [
        sum(int(v) * base ** (3 - n) for n, v in enumerate(values[i : i + 4])) % 2**64
        for i in range(27)
    ]
    assert rolling_hashes(values, 4, base).view(np.uint64).tolist() == expected
