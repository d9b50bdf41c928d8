"""Plans for token frequencies and vocabulary statistics across preprocessing stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslens.functions.cleaning import PLACEHOLDERS, stem_token
from presslens.functions.text import count_occurrences, words
from presslens.operators.frequencies import (
    cleaned_tokens,
    count_processed_tokens,
    count_tokens,
    top_k_tokens,
    stemmed,
    explode_tokens,
    drop_stop_word_counts,
)
from presslens.operators.preprocessing import (
    TEXT_FIELDS,
    fill_missing,
    preprocess_articles,
)
from presslens.operators.reshaping import build_value_grid, union_with_source, union_all
from presslens.operators.sketches import (
    estimate_distinct_count,
    build_distinct_sketches,
    frequent_items,
)
from presslens.sources.storage import materialize
from presslens.sources.tables import Tables

MAX_TOKEN_LENGTH = 30
ZIPF_RANKS = 10_000
TOP_WORDS = 100
LOOKUP_TOKENS = (*PLACEHOLDERS, "report")
DOMINANT_SHARE = 0.001
DOMINANT_ERROR = 0.00006


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and frequency of each cleaned token, excluding stop words."""
    tables = Tables(spark, data_dir)
    cleaned_counts = count_tokens(
        fill_missing(tables.spread("articles")), TEXT_FIELDS, cleaned_tokens
    )
    filtered_counts = drop_stop_word_counts(cleaned_counts, tables.stop_words())
    return filtered_counts.select(
        "token", stem_token("token").alias("stem"), "n_occurrences"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token in the preprocessed corpus, dropping those longer than ``MAX_TOKEN_LENGTH`` as noise."""
    counts = _processed_token_counts(Tables(spark, data_dir))
    return counts.filter(F.length("token") <= MAX_TOKEN_LENGTH)


def vocabulary_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary size at each stage and its relative reduction from the previous stage."""
    tables = Tables(spark, data_dir)
    articles = fill_missing(tables.spread("articles"))
    stages = {
        "raw": count_tokens(articles, TEXT_FIELDS),
        **_token_counts_by_stage(articles, TEXT_FIELDS, tables),
    }
    sizes = union_all(
        counts.select(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("vocabulary_size"),
        )
        for stage_no, (stage, counts) in enumerate(stages.items())
    )
    previous_size = F.lag("vocabulary_size").over(Window.orderBy("stage_no"))
    return sizes.withColumn(
        "reduction", 1 - F.try_divide("vocabulary_size", previous_size)
    )


def zipf_rank_frequency(
    spark: SparkSession, data_dir: str, k: int = ZIPF_RANKS
) -> DataFrame:
    """Return the rank and frequency of the top ``k`` tokens before and after preprocessing."""
    tables = Tables(spark, data_dir)
    raw_counts = count_tokens(tables.spread("articles"), TEXT_FIELDS)
    return union_with_source(
        "stage",
        {
            "raw": top_k_tokens(raw_counts, k),
            "processed": top_k_tokens(_processed_token_counts(tables), k),
        },
    )


def top_content_words(
    spark: SparkSession, data_dir: str, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top ``k`` words in article bodies after each of cleaning, stop word removal and stemming."""
    tables = Tables(spark, data_dir)
    articles = tables.spread("articles").dropna(subset="content")

    def top_k_with_share(counts: DataFrame) -> DataFrame:
        total = counts.select(F.sum("n_occurrences")).scalar()
        return top_k_tokens(counts, k).withColumn(
            "share", F.col("n_occurrences") / total
        )

    stages = _token_counts_by_stage(articles, ["content"], tables)
    return union_with_source(
        "stage", {stage: top_k_with_share(counts) for stage, counts in stages.items()}
    )


def token_lookup(
    spark: SparkSession, data_dir: str, wanted: Sequence[str] = LOOKUP_TOKENS
) -> DataFrame:
    """Return the occurrence count and document frequency of each ``wanted`` token per preprocessed text column."""
    tables = Tables(spark, data_dir)
    processed = preprocess_articles(tables.spread("articles"), tables.stop_words())
    texts = processed.unpivot([], list(TEXT_FIELDS), "field", "text")
    # Pad each token with its own leading and trailing space so it can be matched without tokenizing.
    padded = F.concat(
        F.lit(" "), F.replace("text", F.lit(" "), F.lit("  ")), F.lit(" ")
    )
    count_structs = F.array(
        *(
            F.struct(
                F.lit(t).alias("token"), count_occurrences("text", f" {t} ").alias("n")
            )
            for t in wanted
        )
    )
    counts = texts.withColumn("text", padded).select("field", F.inline(count_structs))
    zero_counts = build_value_grid(
        spark, {"field": TEXT_FIELDS, "token": wanted, "n": [0]}
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("field", "token")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.count_if(F.col("n") > 0).alias("n_articles"),
        )
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raw and cleaned tokens, per text column and overall."""
    articles = fill_missing(Tables(spark, data_dir).spread("articles"))
    texts = articles.unpivot([], list(TEXT_FIELDS), "field", "text")
    stages = {"raw": words("text"), "cleaned": cleaned_tokens(F.col("text"))}
    tokens = union_with_source(
        "stage",
        {
            stage: texts.select("field", F.explode(token_array).alias("token"))
            for stage, token_array in stages.items()
        },
    )
    all_groups = build_value_grid(spark, {"stage": list(stages), "field": TEXT_FIELDS})
    return (
        build_distinct_sketches(tokens, ["stage", "field"], "token")
        .unionByName(all_groups, allowMissingColumns=True)
        .withColumn("field", F.explode(F.array("field", F.lit("all"))))
        .groupBy("stage", "field")
        .agg(estimate_distinct_count().alias("estimate"))
    )


def top_tokens_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which raw tokens make up at least 0.1% of the corpus, using bounded memory."""
    tokens = explode_tokens(Tables(spark, data_dir).spread("articles"), TEXT_FIELDS)
    return frequent_items(tokens, "token", DOMINANT_SHARE, DOMINANT_ERROR)


def _processed_token_counts(tables: Tables) -> DataFrame:
    articles = fill_missing(tables.spread("articles"))
    return count_processed_tokens(articles, TEXT_FIELDS, tables.stop_words())


def _token_counts_by_stage(
    articles: DataFrame, fields: Sequence[str], tables: Tables
) -> dict[str, DataFrame]:
    """Return token counts after each preprocessing stage, scanning the texts only once."""
    cleaned_counts = materialize(count_tokens(articles, fields, cleaned_tokens))
    filtered_counts = drop_stop_word_counts(cleaned_counts, tables.stop_words())
    return {
        "cleaned": cleaned_counts,
        "no_stop_words": filtered_counts,
        "stemmed": materialize(stemmed(filtered_counts)),
    }
