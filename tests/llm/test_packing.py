"""Tests for best-fit decreasing against a linear-search reference, and for sequence packing round trips."""

import functools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presslens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from presslens.llm.queries import TOKENIZER_FILE
from presslens.llm.tokenizing import load_encoder_factory, vocabulary_file
from presslens.sources.storage import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, table
from tests.support import physical_plan, collect_rows


@functools.cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(TOKENIZER_FILE))


def document_token_ids(text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_contiguous(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def pack():
    return functools.partial(
        pack_documents,
        encoder=load_encoder_factory(vocabulary_file(TOKENIZER_FILE)),
        end_id=1,
    )


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=80))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(
        capacity - sum(lengths[item] for item in bin_items) for bin_items in bins
    ) == sorted(free_capacities)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )


def test_documents_round_trip_through_packed_sequences(spark, pack):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS
            + [random_prose(rng, rng.randrange(60)) for _ in range(3_000)]
        )
    )
    pieces_df = materialize(
        pack(table(spark, texts.items()), capacity=100, pool_tokens=30_000)
    )
    pieces = collect_rows(pieces_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(pieces_df, pad_id=7, capacity=100))
    }

    restored = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        sequence = sequences[piece["sequence_id"]]
        assert (
            piece["start"] % 100 == 0 and piece["offset"] in sequence["piece_offsets"]
        )
        restored[piece["doc_id"]] += sequence["ids"][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
    assert restored == {
        doc_id: document_token_ids(text).tobytes() for doc_id, text in texts.items()
    }
    assert assert_contiguous(pieces, 100) * 100 <= 1.02 * sum(
        piece["length"] for piece in pieces
    )
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 100 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
            == [7] * padding
        )


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark, pack):
    pieces = collect_rows(pack(table(spark, [(1, "a"), (1, "a"), (None, None)])))
    assert [(p["doc_id"], p["offset"], p["length"]) for p in pieces] == [
        (1, 0, 2),
        (1, 2, 2),
        (None, 4, 1),
    ]
    assert collect_rows(pack(table(spark, []))) == []


def test_packing_does_not_shuffle(spark, pack, small_data):
    assert "Exchange" not in physical_plan(
        pack(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
