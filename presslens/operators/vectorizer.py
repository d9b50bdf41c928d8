"""Text vectorization using a fitted vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.functions.batches import release_memory
from presslens.functions.terms import PAIR_SEPARATOR, iter_token_chunks
from presslens.functions.vectors import SparseRows
from presslens.operators.distribution import collect_small
from presslens.operators.vocabulary import TermSpec, fit_vocabulary

TOKENS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Vectorizer:
    """Converts texts to sparse vectors within each partition, without a shuffle.

    The vocabulary, whose size is bounded by the spec, is shipped to the executors instead.
    """

    spec: TermSpec
    terms: pa.Array
    idf: np.ndarray | None

    @classmethod
    def fit(cls, spec: TermSpec, texts: DataFrame) -> "Vectorizer":
        """Fit a vocabulary on ``texts`` and return its vectorizer."""
        return cls.of(spec, fit_vocabulary(texts, spec))

    @classmethod
    def of(cls, spec: TermSpec, vocabulary: DataFrame) -> "Vectorizer":
        """Create a vectorizer from a fitted or reloaded vocabulary."""
        return cls.of_table(
            spec, collect_small(vocabulary, "the vocabulary").sort_by("term_index")
        )

    @classmethod
    def of_table(cls, spec: TermSpec, table: pa.Table) -> "Vectorizer":
        """Create a vectorizer with one feature per row of ``table``. A null idf defaults to 1."""
        idf = table["idf"].fill_null(1.0).to_numpy() if spec.tfidf else None
        return cls(spec, table["term"].combine_chunks(), idf)

    @property
    def width(self) -> int:
        return len(self.terms)

    def vector(self) -> Column:
        """Return the ML feature vector for each row's text. Out-of-vocabulary terms are ignored."""
        term_codes = _TermCodes.of(self.terms)
        idf = self.idf
        min_length = self.spec.min_token_length

        def vectorize_chunk(token_lists: pa.Array) -> pa.Array:
            counts = term_codes.count(token_lists)
            return (
                counts if idf is None else _normalized_tfidf(counts, idf)
            ).to_arrow()

        def vectorize(source: pa.Array) -> pa.Array:
            vectors = pa.concat_arrays(
                list(
                    map(
                        vectorize_chunk,
                        iter_token_chunks(source, min_length, TOKENS_PER_BATCH),
                    )
                )
            )
            release_memory()
            return vectors

        return F.arrow_udf(vectorize, VectorUDT())(self.spec.token_source())

    def entries(self, texts: DataFrame, key: str) -> DataFrame:
        """Return the vectors in long format: (key, term, term_index) plus ``weight`` or ``n_occurrences``."""
        vectors = texts.select(key, F.unwrap_udt(self.vector()).alias("vector"))
        entries = vectors.select(
            key,
            F.inline(F.arrays_zip("vector.indices", "vector.values")).alias(
                "term_index", "weight"
            ),
        )
        term_lookup = pa.table(
            {"term_index": np.arange(self.width, dtype=np.int32), "term": self.terms}
        )
        value_col = (
            "weight"
            if self.spec.tfidf
            else F.col("weight").cast("bigint").alias("n_occurrences")
        )
        # Safe to broadcast: the vocabulary size was checked when it was collected.
        joined_df = entries.join(
            F.broadcast(texts.sparkSession.createDataFrame(term_lookup)), "term_index"
        )
        return joined_df.select(key, "term", "term_index", value_col)


@dataclass(frozen=True)
class _TermCodes:
    """An integer-encoded vocabulary for looking up bigrams without building their strings.

    Each code combines the 1-based indices of a term's two tokens in ``words``. Unigrams use 0 as the second index.
    """

    words: pa.Array
    codes: pa.Array

    @classmethod
    def of(cls, terms: pa.Array) -> "_TermCodes":
        term_tokens = pc.split_pattern(
            terms.fill_null(""), PAIR_SEPARATOR, max_splits=1
        )
        words = term_tokens.flatten().dictionary_encode()
        offsets = term_tokens.offsets.to_numpy()
        word_ids = words.indices.to_numpy().astype(np.int64) + 1
        second_ids = np.where(np.diff(offsets) == 2, word_ids[offsets[1:] - 1], 0)
        return cls(
            words.dictionary,
            pa.array(word_ids[offsets[:-1]] * (len(words.dictionary) + 1) + second_ids),
        )

    def count(self, token_lists: pa.Array) -> SparseRows:
        word_ids = (
            pc.index_in(token_lists.flatten(), self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        rows = np.arange(len(token_lists)).repeat(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        unigram_codes = word_ids * (len(self.words) + 1)
        is_bigram = (rows[:-1] == rows[1:]) & (word_ids[1:] > 0)
        codes = np.concatenate(
            [unigram_codes, (unigram_codes[:-1] + word_ids[1:])[is_bigram]]
        )
        columns = pc.index_in(codes, self.codes).fill_null(-1).to_numpy()
        rows = np.concatenate([rows, rows[1:][is_bigram]])
        in_vocab = columns >= 0
        return SparseRows.from_entries(
            rows[in_vocab], columns[in_vocab], None, len(token_lists), len(self.codes)
        )


def _normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.values)) * idf[counts.indices]
    l2_norms = np.sqrt(counts.row_sums(weights**2))[counts.entry_rows()]
    return SparseRows(counts.offsets, counts.indices, weights / l2_norms, counts.width)
