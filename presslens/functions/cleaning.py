"""Cleaning, stop-word removal and stemming of free text.

The regexes run on Arrow batches instead of through ``regexp_replace``. Arrow matches in linear
time, whereas the JVM backtracks: on these patterns it is about ten times slower for ordinary prose
and quadratic in word length, so a single scraped blob can stall a task.
"""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from presslens.functions.batches import texts_in_parts
from presslens.functions.porter2 import stem

EMAIL, DATE, URL, NUMBER = PLACEHOLDERS = ("<EMAIL>", "<DATE>", "<URL>", "<NUM>")

# (pattern, replacement) pairs, applied in order to lowercased text.
CLEANING_RULES = (
    (r'[^ \n,"]+@[^ \n,"]+\.[^ \n,"]+', f" {EMAIL} "),
    (r"[0-9]{2,4}[-/][0-9]{2,4}[-/][0-9]{2,4}", f" {DATE} "),
    (r'(?:http)?s?(?://)?[^ \n,"]+\.[a-z]{2,}[^ \n,"]+', f" {URL} "),
    (r"[0-9]+[,.]?[0-9]*", f" {NUMBER} "),
    (r"[^a-zA-Z\-<>'’‘ʼ′＇ ]", " "),
    ("'’‘ʼ′＇", ""),
)
COLLAPSE_BLANKS = (" {2,}", " ")

# Stem cache limit per text column and task; fits about 200,000 typical words and their stems.
MAX_REMEMBERED_BYTES = 5 << 20


def clean_text(text: Column | str) -> Column:
    """Lowercase text, replace emails, dates, URLs and numbers with placeholders, and strip other symbols.

    Tokens in the result are separated by single spaces. Nulls are preserved.
    """
    return clean_text_udf(text)


def stem_token(token: Column | str) -> Column:
    """Stem a single cleaned token. Intended for tables of distinct tokens."""
    return F.arrow_udf(_stem_tokens, StringType())(token)


def preprocess_text(text: Column | str, stop_words: Collection[str]) -> Column:
    """Clean text, remove stop words and stem the remaining tokens in one pass. Nulls are preserved.

    Each task caches the stems of distinct tokens, which gives the benefit of a stem lookup table
    without a token-level shuffle of the corpus.
    """
    excluded_tokens = frozenset(stop_words) | {""}
    # Stems are cached with a leading space and excluded tokens as "", so they can simply be concatenated.
    # Arrow arrays store the words in a sixth of the memory a dict would need.
    cached_tokens = cached_stems = pa.array([], pa.string())

    def stem_with_leading_space(token: str) -> str:
        return " " + stem(token) if token not in excluded_tokens else ""

    def stem_with_cache(vocabulary: pa.Array) -> pa.Array:
        nonlocal cached_tokens, cached_stems
        matches, cache_indices = pc.index_in(cached_tokens, vocabulary).fill_null(
            -1
        ).to_numpy(), np.full(len(vocabulary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_tokens = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_tokens) + np.arange(
            len(new_tokens)
        )
        cached_tokens = pa.concat_arrays([cached_tokens, new_tokens])
        cached_stems = pa.concat_arrays(
            [cached_stems, _map_strings(stem_with_leading_space, new_tokens)]
        )
        stems = cached_stems.take(cache_indices)
        if cached_tokens.nbytes + cached_stems.nbytes > MAX_REMEMBERED_BYTES:
            cached_tokens = cached_stems = pa.array([], pa.string())
        return stems

    def preprocess_chunk(texts: pa.Array) -> pa.Array:
        token_lists = pc.split_pattern(_apply_rules(texts.fill_null("")), " ")
        tokens = token_lists.flatten().dictionary_encode()
        stems = stem_with_cache(tokens.dictionary.cast(pa.string()))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(token_lists.offsets, stems.take(tokens.indices)),
            "",
        )
        return pc.if_else(
            texts.is_valid(), pc.utf8_replace_slice(joined, 0, 1, ""), None
        )

    def preprocess(texts: pa.Array) -> pa.Array:
        return texts_in_parts(preprocess_chunk, texts)

    return F.arrow_udf(preprocess, StringType())(text)


def _apply_rules(texts: pa.Array) -> pa.Array:
    # U+0130 is the only letter that lowercases to two characters, but Arrow's case mapping is one-to-one.
    texts = pc.utf8_lower(pc.replace_substring(texts, "İ", "i\u0307"))
    for pattern, replacement in CLEANING_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _clean(texts: pa.Array) -> pa.Array:
    return pc.ascii_trim(
        pc.replace_substring_regex(_apply_rules(texts), *COLLAPSE_BLANKS), " "
    )


def _stem_tokens(tokens: pa.Array) -> pa.Array:
    return _map_strings(lambda token: token and stem(token), tokens)


def _map_strings(function: Callable[[str], str], strings: pa.Array) -> pa.Array:
    return pa.array(
        list(map(function, strings.to_numpy(zero_copy_only=False))), pa.string()
    )


clean_text_udf = F.arrow_udf(_clean, StringType())
