"""Spark SQL functions for text cleaning, readability and labelling."""

from pyspark.sql import SparkSession

from presslens.functions.cleaning import clean_text_udf
from presslens.functions.labels import ARTICLE_LABELS
from presslens.functions.readability import LONG_WORD_LENGTH, SENTENCE_END
from presslens.functions.text import WORD


def register_sql_functions(spark: SparkSession) -> None:
    """Register these session-scoped SQL functions. Each takes one string and returns null for null input.

    ``clean_text``     the cleaned text
    ``lix``            the LIX readability score
    ``isfake``         0 or 1 for an article type, null if the type is unlabelled
    ``strict_isfake``  like ``isfake``, but null for any unlisted type
    """
    spark.udf.register("clean_text", clean_text_udf)
    real, fake, unknown = (
        ", ".join(f"'{rating}'" for rating in ratings)
        for ratings in (
            ARTICLE_LABELS.real,
            ARTICLE_LABELS.fake,
            ARTICLE_LABELS.unknown,
        )
    )
    definitions = {
        "lix_of_words(words ARRAY<STRING>, sentences DOUBLE) RETURNS DOUBLE": f"""
            (array_size(words) + 1) / sentences
            + 100D * array_size(filter(words, word -> length(word) >= {LONG_WORD_LENGTH}))
                / (array_size(words) + 1)""",
        "lix(text STRING) RETURNS DOUBLE": f"""
            lix_of_words(
                regexp_extract_all(text, r'{WORD}', 0),
                1 + (octet_length(text) - octet_length(replace(text, '{SENTENCE_END}')))
                    / {len(SENTENCE_END)})""",
        "isfake(rating STRING) RETURNS INT": f"""
            CASE WHEN rating IN ({real}) THEN 0 WHEN rating NOT IN ({unknown}) THEN 1 END""",
        "strict_isfake(rating STRING) RETURNS INT": f"""
            CASE WHEN rating IN ({real}) THEN 0 WHEN rating IN ({fake}) THEN 1 END""",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
