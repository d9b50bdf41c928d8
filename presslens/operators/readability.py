"""Readability scores for individual articles and groups of articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.readability import lix, long_word_count, sentence_end_count
from presslens.functions.text import words

LIX_COUNTS = ("n_words", "n_long", "n_stops")


def with_readability(df: DataFrame, text_col: str = "content") -> DataFrame:
    """Add the three LIX input counts, ``lix`` and ``log_lix``. All are null when the text is null."""
    counts = {
        "n_words": F.array_size("_words").cast("bigint"),
        "n_long": long_word_count("_words"),
        "n_stops": sentence_end_count(text_col),
    }
    # Using explode ensures the text is tokenized once, even if a downstream filter references the metrics.
    tokenized_df = df.withColumn("_words", F.explode(F.array(words(text_col))))
    scored_df = _with_lix(tokenized_df.withColumns(counts).drop("_words"))
    return scored_df.withColumn("log_lix", F.log1p("lix"))


def pooled_readability(
    counts: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Sum ``n_articles`` and the LIX counts per group, then score each group as a single text."""
    sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_articles", *LIX_COUNTS)
    )
    return _with_lix(counts.groupBy(*group_cols).agg(*sums))


def _with_lix(counts: DataFrame) -> DataFrame:
    return counts.withColumn("lix", lix(*map(F.col, LIX_COUNTS)))
