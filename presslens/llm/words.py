"""Text tokenization and shingling using built-in column expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize text into words without normalizing them. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_hashes(text: Column | str, pattern: str = WORD) -> Column:
    """Return the XXH64 hash of each word."""
    return F.transform(words(text, pattern), lambda word: F.xxhash64(word))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def shingles(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements in an array.

    ``items`` should be a named column or a value bound with :func:`bind`. An array shorter than ``width``
    yields one null-padded shingle, and an empty array yields none.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(items) - width, F.lit(0)))
    combined = F.transform(
        starts,
        lambda start: combine(
            *(F.get(items, start + offset) for offset in range(width))
        ),
    )
    return F.when(F.size(items) > 0, combined).otherwise(F.array())
