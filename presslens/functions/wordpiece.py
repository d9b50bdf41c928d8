"""Subword tokenization for BERT-style encoders (WordPiece, Wu et al. 2016)."""

import functools
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"
CONTINUATION = "##"
MAX_WORD_LENGTH = 100
MAX_CACHED_CHUNKS = 500_000

_CHUNK = re.compile(r"[^ \t\n\r]+")
_IDEOGRAPHS = ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")


def encode_wordpieces(
    text: Column | str, vocab: Mapping[str, int], max_tokens: int | None = None
) -> Column:
    """Encode text as WordPiece token ids, truncated to ``max_tokens`` if set. Null yields an empty array."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @functools.lru_cache(MAX_CACHED_CHUNKS)
        def encode_chunk(chunk: str) -> list[int]:
            return [
                token_id
                for word in _basic_tokenize(chunk)
                for token_id in _encode_word(word, vocab)
            ]

        def encode_text(value: str | None) -> list[int]:
            chunks = map(re.Match.group, _CHUNK.finditer(value or ""))
            return list(
                islice(chain.from_iterable(map(encode_chunk, chunks)), max_tokens)
            )

        for texts in batches:
            yield pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.int64()))

    return F.arrow_udf(encode, ArrayType(LongType()))(text)


def _basic_tokenize(chunk: str) -> list[str]:
    """Lowercase, strip control characters and accents, and split off punctuation and CJK ideographs."""
    if chunk.isascii() and chunk.isalnum():
        return [chunk.lower()]
    visible = (
        c
        for c in chunk
        if c != "\ufffd" and unicodedata.category(c) not in ("Cc", "Cf")
    )
    decomposed = unicodedata.normalize("NFD", "".join(visible).lower())
    unaccented = (c for c in decomposed if unicodedata.category(c) != "Mn")
    return "".join(
        f" {c} " if _is_standalone_token(c) else c for c in unaccented
    ).split()


def _is_standalone_token(character: str) -> bool:
    if character.isascii():
        return character in string.punctuation
    is_ideograph = unicodedata.name(character, "").startswith(_IDEOGRAPHS)
    return is_ideograph or unicodedata.category(character).startswith("P")


def _encode_word(word: str, vocab: Mapping[str, int]) -> list[int]:
    """Encode a word by greedy longest match. If any part has no match, the whole word maps to ``[UNK]``."""
    if len(word) > MAX_WORD_LENGTH:
        return [vocab[UNKNOWN]]
    ids = []
    while word:
        prefix = CONTINUATION if ids else ""
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocab), None
        )
        if length is None:
            return [vocab[UNKNOWN]]
        ids.append(vocab[prefix + word[:length]])
        word = word[length:]
    return ids
