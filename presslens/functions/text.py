"""Text column helpers for word splitting, excerpts and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "nan"
EMPTY_KEYWORD_LIST = "['']"

# Word delimiters: Unicode whitespace and the four separator control characters U+001C to U+001F.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]+"

OPENING_LENGTH = 100
SNIPPET_LENGTH = 80


def words(text: Column | str) -> Column:
    """Split raw text on whitespace into non-empty words."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def cleaned_words(text: Column | str) -> Column:
    """Split cleaned, space-delimited text into words. Faster than :func:`words`."""
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column | str) -> Column:
    return F.array_size(words(text)).cast("bigint")


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of the literal ``substring``."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("bigint")


def trim_space(text: Column | str) -> Column:
    """Trim whitespace from both ends. The lookbehind keeps matching linear on long internal whitespace runs."""
    return F.regexp_replace(
        text, rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+\z", ""
    )


def remove_newlines_and_tabs(text: Column | str) -> Column:
    """Remove line feeds, carriage returns and tabs."""
    return F.regexp_replace(text, r"[\n\r\t]", "")


def opening(text: Column | str) -> Column:
    """Return the text prefix. Articles with the same prefix are treated as duplicates."""
    return F.substring(text, 1, OPENING_LENGTH)


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the full text."""
    return F.unhex(F.sha2(text, 256))


def snippet(text: Column | str) -> Column:
    """Return a single-line preview of the text for display."""
    return F.concat(
        F.translate(F.substring(text, 1, SNIPPET_LENGTH), "\n", " "), F.lit("...")
    )


def has_keywords(keywords: Column) -> Column:
    """Check that a keyword list is not null, the missing-value marker or the empty-list marker."""
    return keywords.isNotNull() & ~keywords.isin(MISSING, EMPTY_KEYWORD_LIST)
