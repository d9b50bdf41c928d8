"""Term counting and vocabulary selection for text features."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslens.functions.batches import spool_batches, release_memory
from presslens.functions.term_counts import term_counts
from presslens.functions.terms import bigram_at, iter_token_chunks, tokens
from presslens.operators.ordering import top_k_rows
from presslens.sources.storage import materialize

COUNT_COLUMNS = ("n_occurrences", "n_articles")
TOKENS_PER_COUNT_BATCH = 1 << 19


@dataclass(frozen=True)
class TermSpec:
    """Feature extraction settings for one text field.

    The ``size`` most frequent terms within the document frequency bounds are kept. Feature values
    are raw counts or, with ``tfidf``, (1 + ln count) * idf, L2-normalized per text.
    A ``cleaned`` field has no letters that Spark and Arrow could treat differently, so either can tokenize it.
    """

    field: str = "content"
    size: int = 10_000
    min_token_length: int = 1
    fold_accents: bool = False
    stop_words: frozenset[str] = frozenset()
    min_articles: int = 1
    max_article_share: Fraction = Fraction(1)
    tfidf: bool = False
    cleaned: bool = False

    @property
    def counts_articles(self) -> bool:
        return self.tfidf or self.min_articles > 1 or self.max_article_share < 1

    def tokens(self) -> Column:
        return tokens(
            self.field, self.min_token_length, self.fold_accents, self.stop_words
        )

    def token_source(self) -> Column:
        """Return the input for :func:`iter_token_chunks`: text if the worker can tokenize it, otherwise tokens."""
        return (
            F.col(self.field)
            if self.cleaned and not (self.fold_accents or self.stop_words)
            else self.tokens()
        )


BAG_OF_WORDS = TermSpec(cleaned=True)
METADATA_WORDS = TermSpec(field="meta_text", size=2_000)
TFIDF = TermSpec(
    size=100_000,
    min_token_length=2,
    min_articles=3,
    max_article_share=Fraction(95, 100),
    tfidf=True,
    cleaned=True,
)


def accent_folded_count_spec(stop_words: frozenset[str]) -> TermSpec:
    """Return a term count spec with accent folding and stop word removal."""
    return TermSpec(fold_accents=True, stop_words=stop_words)


def accent_folded_tfidf_spec(stop_words: frozenset[str]) -> TermSpec:
    """Return a TF-IDF spec with the same tokenization as :func:`accent_folded_count_spec`."""
    return TermSpec(
        fold_accents=True, stop_words=stop_words, min_articles=3, tfidf=True
    )


def explode_terms(texts: DataFrame, spec: TermSpec, *keep_cols: str) -> DataFrame:
    """Return one row per ``term`` occurrence, retaining ``keep_cols``."""
    exploded_df = texts.select(*keep_cols, spec.tokens().alias("tokens")).select(
        "*", F.posexplode_outer("tokens").alias("position", "token")
    )
    ngrams = F.array("token", bigram_at(F.col("tokens"), F.col("position")))
    return exploded_df.select(*keep_cols, F.explode(ngrams).alias("term")).dropna(
        subset="term"
    )


def count_terms(texts: DataFrame, spec: TermSpec) -> DataFrame:
    """Return (term, n_occurrences) for every term."""
    return (
        explode_terms(texts, spec)
        .groupBy("term")
        .agg(F.count("*").alias("n_occurrences"))
    )


def count_terms_and_articles(texts: DataFrame, spec: TermSpec) -> DataFrame:
    """Return (term, n_occurrences, n_articles) for every term.

    Both counts are combined map-side; a distinct count of articles would shuffle every (article, term) pair.
    """
    return _count_terms_for_specs(texts, [replace(spec, cleaned=False)]).toDF(
        "term", *COUNT_COLUMNS
    )


def select_vocabulary(
    counts: DataFrame, spec: TermSpec, n_texts: int | None = None
) -> DataFrame:
    """Select the top terms and return their counts, ``term_index`` and, for TF-IDF specs, ``idf``.

    Code point order is used both to break ties at the size limit and to assign indices.
    """
    if spec.counts_articles:
        max_articles = int(n_texts * spec.max_article_share)
        counts = counts.filter(
            F.col("n_articles").between(spec.min_articles, max_articles)
        )
    top_terms = top_k_rows(counts, [F.desc("n_occurrences"), F.asc("term")], spec.size)
    index = F.row_number().over(Window.orderBy("term")) - 1
    vocabulary = top_terms.select(
        "term", index.alias("term_index"), *counts.columns[1:]
    )
    if spec.tfidf:
        return vocabulary.withColumn(
            "idf", F.ln((1 + n_texts) / (1 + F.col("n_articles"))) + 1
        )
    return vocabulary


def fit_vocabulary(texts: DataFrame, spec: TermSpec) -> DataFrame:
    """Count the terms in ``texts`` and select the vocabulary."""
    if spec.counts_articles:
        return select_vocabulary(
            count_terms_and_articles(texts, spec), spec, texts.count()
        )
    return select_vocabulary(count_terms(texts, spec), spec)


def fit_vocabularies(
    texts: DataFrame, specs: Iterable[TermSpec]
) -> dict[TermSpec, DataFrame]:
    """Fit a vocabulary for each spec, as in :func:`fit_vocabulary`.

    Specs with the same tokenization, apart from minimum token length, share one counting pass.
    """
    spec_groups, vocabularies = defaultdict(list), {}
    for spec in dict.fromkeys(specs):
        spec_groups[spec.field, spec.fold_accents, spec.stop_words].append(spec)
    for spec_group in spec_groups.values():
        if len(spec_group) == 1:
            vocabularies[spec_group[0]] = fit_vocabulary(texts, spec_group[0])
            continue
        counts = materialize(
            _count_terms_for_specs(texts, spec_group), free_shuffles=True
        )
        n_texts = texts.count()
        for spec_index, spec in enumerate(spec_group):
            count_cols = COUNT_COLUMNS if spec.counts_articles else COUNT_COLUMNS[:1]
            spec_counts = counts.select(
                "term",
                *(F.col(f"{name}_{spec_index}").alias(name) for name in count_cols),
            )
            vocabularies[spec] = select_vocabulary(
                spec_counts.filter(F.col("n_occurrences") > 0), spec, n_texts
            )
    return vocabularies


def _count_terms_for_specs(texts: DataFrame, specs: Sequence[TermSpec]) -> DataFrame:
    """Return ``term`` and the ``COUNT_COLUMNS`` for each spec, suffixed with the spec's index.

    The specs must use the same tokenization, apart from minimum token length.
    """
    min_lengths = [spec.min_token_length for spec in specs]
    count_cols = [
        f"{name}_{spec_index}"
        for spec_index in range(len(specs))
        for name in COUNT_COLUMNS
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spool_batches(batches):
            for chunk in iter_token_chunks(
                batch["source"], min(min_lengths), TOKENS_PER_COUNT_BATCH
            ):
                yield pa.record_batch(
                    term_counts(chunk, min_lengths), ["term", *count_cols]
                )
        release_memory()

    sources = texts.select(
        min(specs, key=lambda spec: spec.min_token_length)
        .token_source()
        .alias("source")
    )
    partial_counts = sources.mapInArrow(
        count_partition,
        "term string, " + ", ".join(f"{name} bigint" for name in count_cols),
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
