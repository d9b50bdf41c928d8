"""Tests for byte-level BPE: parity with tiktoken and tokenizers, and encode/decode round trips."""

import base64
import functools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presslens.llm import tokenizing
from presslens.llm.bpe import SPLIT_PATTERN, BytePairCodec
from presslens.llm.key_index import KeyIndex
from presslens.llm.queries import RANK_FILE, TOKENIZER_FILE
from presslens.llm.tokenizing import load_encoder_factory, vocabulary_file
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import evaluate_column_function, physical_plan


@functools.cache
def tiktoken_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def edge_case_texts() -> list[str]:
    rng = random.Random(1)
    fragments = [
        *"ab Z9.'\n\t\r",
        "  ",
        "'s",
        "'ll",
        "the",
        "é",
        "漢",
        "🙂",
        "’",
        "<|endoftext|>",
    ]
    fragments += [
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2028",
        "\u205f",
        "\u3000",
    ]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)
    ]
    return mixed_texts + [
        "".join(rng.choices("aab=", k=n)).replace("=", "e")
        for n in (*range(70), 511, 512, 513, 3_000)
    ]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    codec = BytePairCodec.load(vocabulary_file(name))
    texts = EDGE_CASE_TEXTS + edge_case_texts()
    assert evaluate_column_function(spark, codec.encode, texts) == [
        tiktoken_encoding(name).encode_ordinary(t or "") for t in texts
    ]
    assert evaluate_column_function(
        spark, lambda text: codec.decode(codec.encode(text)), texts
    ) == [(t or "").encode() for t in texts]


@pytest.fixture(scope="module")
def tiny_codec() -> BytePairCodec:
    return BytePairCodec(
        {bytes([byte]): byte for byte in range(256)}
        | {b"aa": 256, b"ab": 257, b"xyz": 259}
    )


def test_tied_pairs_merge_leftmost_first_and_exact_tokens_skip_merging(
    spark, tiny_codec
):
    ids = evaluate_column_function(
        spark, tiny_codec.encode, ["aaa", "aab", "aaab", "xyz"]
    )
    assert ids == [[256, 97], [256, 98], [256, 257], [259]]


def test_unknown_ids_decode_to_null(spark, tiny_codec):
    ids_df = spark.createDataFrame(
        zip([[256], [], None, [258], [97, None], [-1], [999]]), "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tiny_codec.decode("ids")).collect()] == [
        b"aa",
        b"",
        b"",
    ] + [None] * 4


def test_encode_handles_duplicate_rows_and_empty_input(spark, tiny_codec):
    docs_df = table(spark, [(1, "ab"), (1, "ab"), (None, "ab")])
    assert [row[0] for row in docs_df.select(tiny_codec.encode("text")).collect()] == [
        [257]
    ] * 3
    assert table(spark, []).select(tiny_codec.encode("text")).collect() == []


def test_texts_are_encoded_once_without_shuffle(spark, tiny_codec):
    encoded_df = (
        spark.range(3)
        .selectExpr("string(id) AS text")
        .select(tiny_codec.encode("text").alias("ids"))
    )
    plan = physical_plan(encoded_df.withColumn("decoded", tiny_codec.decode("ids")))
    assert plan.count("run(") == 2 and "Exchange" not in plan


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_with_word_cache_matches_tokenizers_library(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    texts = edge_case_texts()
    tokenizer.encode_special_tokens = True
    encode = load_encoder_factory(vocabulary_file(name))()
    ids = [
        row
        for start in range(0, len(texts), 500)
        for row in encode(pa.array(texts)[start : start + 500]).to_pylist()
    ]
    assert ids == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), unique=True),
    st.lists(st.integers(-3, 3)),
)
def test_key_index_matches_dict_lookup(keys, probe_keys):
    index_by_key = {key: index for index, key in enumerate(keys)}
    actual = KeyIndex(np.array(keys, np.int64)).find(
        np.array(probe_keys + keys, np.int64)
    )
    assert actual.tolist() == [index_by_key.get(key, -1) for key in probe_keys + keys]
