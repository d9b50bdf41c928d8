"""The LIX readability index: words per sentence plus the percentage of long words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from presslens.functions.text import count_occurrences

LONG_WORD_LENGTH = 7
SENTENCE_END = ". "


def long_word_count(word_array: Column | str) -> Column:
    long_words = F.filter(word_array, lambda word: F.length(word) >= LONG_WORD_LENGTH)
    return F.array_size(long_words).cast("bigint")


def sentence_end_count(text: Column | str) -> Column:
    """Count the sentence boundaries within a text."""
    return count_occurrences(text, SENTENCE_END)


def lix(n_words: Column, n_long_words: Column, n_sentence_ends: Column) -> Column:
    """Compute LIX with add-one smoothing of the word and sentence counts, so empty text scores 1."""
    return (n_words + 1) / (n_sentence_ends + 1) + 100 * n_long_words / (n_words + 1)
