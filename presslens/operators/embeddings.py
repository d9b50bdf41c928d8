"""Input preparation and output pooling for a neural text encoder."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.wordpiece import END, PAD, START, encode_wordpieces

SEQUENCE_LENGTH = 128


def with_encoder_inputs(
    df: DataFrame, text: Column, vocab: Mapping[str, int], length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, padded or truncated to the encoder's fixed sequence length."""

    def special_token_id(token: str) -> Column:
        return F.lit(vocab[token]).cast("bigint")

    ids = F.concat(
        F.array(special_token_id(START)),
        encode_wordpieces(text, vocab, length - 2),
        F.array(special_token_id(END)),
    )
    n_tokens = F.size("_ids")
    n_padding = length - F.size("_ids")
    inputs = {
        "input_ids": F.concat("_ids", F.array_repeat(special_token_id(PAD), n_padding)),
        "attention_mask": F.concat(
            F.array_repeat(F.lit(1), n_tokens), F.array_repeat(F.lit(0), n_padding)
        ),
    }
    return df.withColumn("_ids", ids).withColumns(inputs).drop("_ids")


def pooled_embeddings(encoder_outputs: DataFrame) -> DataFrame:
    """Return (row_no, embedding), concatenating each article's mean-pooled and max-pooled token vectors.

    Padding is excluded. Pooling runs before deduplication, so only the smaller pooled vectors are shuffled.
    """
    mask = F.col("attention_mask")
    tokens = F.filter("token_vectors", lambda _, position: F.get(mask, position) == 1)
    encoded = encoder_outputs.filter(
        F.col("token_vectors").isNotNull() & F.array_contains(mask, 1)
    )

    def reduce_tokens(combine: Callable[[Column, Column], Column]) -> Column:
        tail = F.slice("tokens", 2, F.size("tokens"))
        return F.aggregate(
            tail, F.get("tokens", 0), lambda a, b: F.zip_with(a, b, combine)
        )

    mean = F.transform(
        reduce_tokens(lambda a, b: a + b), lambda total: total / F.size("tokens")
    )
    maximum = reduce_tokens(lambda a, b: F.greatest(a, b))
    return (
        encoded.select("row_no", tokens.cast("array<array<double>>").alias("tokens"))
        .select("row_no", F.concat(mean, maximum).alias("embedding"))
        .dropDuplicates(["row_no"])
    )


def explode_vectors(
    df: DataFrame, key: str, array_col: Column | str, index_col: str = "dim"
) -> DataFrame:
    """Explode vectors into long format: (``key``, ``index_col``, val)."""
    return df.select(key, F.posexplode(array_col).alias(index_col, "val"))


def standard_deviations(values: DataFrame) -> DataFrame:
    """Return (dim, std) for :func:`explode_vectors` output: the population standard deviation, or 1 if constant."""
    std = F.when(F.min("val") == F.max("val"), 1.0).otherwise(F.stddev_pop("val"))
    return values.groupBy("dim").agg(std.alias("std"))
