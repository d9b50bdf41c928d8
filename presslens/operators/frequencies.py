"""Token frequency tables: (token, n_occurrences).

Counts are aggregated map-side before the shuffle, so frequent tokens do not cause skew. Stop word
removal and stemming run on the aggregated counts, once per distinct token, rather than on the texts.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.cleaning import clean_text, stem_token
from presslens.functions.text import cleaned_words, words
from presslens.operators.ordering import top_k_with_rank

Splitter = Callable[[Column], Column]


def cleaned_tokens(raw_text: Column) -> Column:
    return cleaned_words(clean_text(raw_text))


def explode_tokens(
    df: DataFrame, fields: Sequence[str], tokenize: Splitter = words
) -> DataFrame:
    """Return one row per ``token`` occurrence across the given text fields."""
    return df.select(F.explode(tokenize(F.concat_ws(" ", *fields))).alias("token"))


def count_tokens(
    df: DataFrame, fields: Sequence[str], tokenize: Splitter = words
) -> DataFrame:
    """Count token occurrences across the given text fields. Also supports streaming DataFrames."""
    occurrences = explode_tokens(df, fields, tokenize)
    return occurrences.groupBy("token").agg(F.count("*").alias("n_occurrences"))


def merge_token_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts for each token."""
    return counts.groupBy("token").agg(F.sum("n_occurrences").alias("n_occurrences"))


def drop_stop_word_counts(counts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    return counts.filter(~F.col("token").isin(*sorted(stop_words)))


def stemmed(counts: DataFrame) -> DataFrame:
    """Aggregate token counts by stem. Apostrophe-only tokens may have an empty stem, which is dropped."""
    stems = F.array_remove(F.array(stem_token("token")), "")
    return merge_token_counts(
        counts.select(F.explode(stems).alias("token"), "n_occurrences")
    )


def count_processed_tokens(
    df: DataFrame, fields: Sequence[str], stop_words: Collection[str]
) -> DataFrame:
    """Count the tokens in raw text fields, applying cleaning, stop word removal and stemming."""
    return stemmed(
        drop_stop_word_counts(count_tokens(df, fields, cleaned_tokens), stop_words)
    )


def top_k_tokens(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent tokens with their rank (``place``). Ties are broken by code point order."""
    top = top_k_with_rank(counts, [F.desc("n_occurrences"), F.asc("token")], k)
    return top.select("place", *counts.columns)
