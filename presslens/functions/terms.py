"""Tokenization and extraction of the terms used as model features: unigrams and bigrams."""

import functools
import sys
import unicodedata
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from presslens.functions.batches import iter_chunks, texts_in_parts

TOKEN_CHARACTER = r"[\p{L}\p{N}_]"
PAIR_SEPARATOR = " "
# Approximate size of a token plus its separating space in cleaned prose.
BYTES_PER_TOKEN = 7

# Translation table that maps ASCII token delimiters to spaces and leaves other bytes unchanged.
_TOKEN_BYTES = bytes(
    n if n > 127 or chr(n).isalnum() or chr(n) == "_" else ord(" ") for n in range(256)
)


def tokens(
    text: Column | str,
    min_length: int = 1,
    strip_accents: bool = False,
    stop_words: Collection[str] = (),
) -> Column:
    """Lowercase and tokenize text into runs of letters, numbers and underscores. Null yields an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    pattern = F.lit(f"{TOKEN_CHARACTER}{{{min_length},}}")
    token_array = F.regexp_extract_all(
        fold_accents(lowercased) if strip_accents else lowercased, pattern, 0
    )
    return (
        F.filter(token_array, lambda token: ~token.isin(*sorted(stop_words)))
        if stop_words
        else token_array
    )


def split_tokens(texts: pa.Array, min_length: int = 1) -> pa.Array:
    """Tokenize an Arrow batch like :func:`tokens`. Only non-ASCII texts need a regex pass."""
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    lowercased = pa.array(
        [text.lower().encode().translate(_TOKEN_BYTES) for text in strings], pa.string()
    )
    is_non_ascii = pc.invert(pc.string_is_ascii(lowercased))
    cleaned_non_ascii = pc.replace_substring_regex(
        lowercased.filter(is_non_ascii), f"[^ {TOKEN_CHARACTER[1:]}", " "
    )
    token_lists = pc.split_pattern(
        pc.replace_with_mask(lowercased, is_non_ascii, cleaned_non_ascii), " "
    )
    valid_indices = np.flatnonzero(
        pc.utf8_length(token_lists.values).to_numpy() >= min_length
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(valid_indices, token_lists.offsets).astype(np.int32),
        token_lists.values.take(valid_indices),
    )


def iter_token_chunks(
    batch: pa.Array, min_length: int, tokens_per_chunk: int
) -> Iterator[pa.Array]:
    """Yield token lists in chunks of about ``tokens_per_chunk`` tokens. Accepts texts or pre-tokenized lists."""
    if pa.types.is_nested(batch.type):
        return iter_chunks(batch, pc.list_value_length(batch), tokens_per_chunk)
    chunks = iter_chunks(
        batch, pc.binary_length(batch), tokens_per_chunk * BYTES_PER_TOKEN
    )
    return (split_tokens(texts, min_length) for texts in chunks)


def bigram_at(token_array: Column, position: Column) -> Column:
    """Return the bigram starting at ``position``, or null for the last token."""
    first = F.get(token_array, position)
    second = F.get(token_array, position + 1)
    return F.concat(first, F.lit(PAIR_SEPARATOR), second)


def terms(token_array: Column) -> Column:
    """Return all unigrams followed by all bigrams."""
    n_bigrams = F.greatest(F.size(token_array) - 1, F.lit(0))
    left_tokens = F.slice(token_array, 1, n_bigrams)
    right_tokens = F.slice(token_array, 2, n_bigrams)
    return F.concat(
        token_array,
        F.zip_with(
            left_tokens, right_tokens, lambda a, b: F.concat_ws(PAIR_SEPARATOR, a, b)
        ),
    )


def fold_accents(text: Column | str) -> Column:
    """Apply NFKD normalization and strip combining marks, so "café" becomes "cafe"."""
    marks_pattern = _combining_marks_pattern()

    def fold_chunk(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), marks_pattern, ""
        )

    def fold(texts: pa.Array) -> pa.Array:
        return texts_in_parts(fold_chunk, texts)

    return F.arrow_udf(fold, StringType())(text)


@functools.cache
def _combining_marks_pattern() -> str:
    return (
        "["
        + "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode))))
        + "]"
    )
