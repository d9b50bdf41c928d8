"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Each model backs off from bigrams to its own continuation counts, and then to counts shared by both classes.
An n-gram keeps per-class counts only if the difference between classes is statistically significant. All other
counts are pooled, so a rare word that appears in only one class by chance does not affect the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm.batches import (
    map_blocks,
    lists_from_offsets,
    offsets,
    offsets_to_row_indices,
    make_struct_array,
)
from presslens.llm.key_index import GOLDEN_RATIO_64, KeyIndex
from presslens.llm.words import word_hashes
from presslens.operators.distribution import broadcast_if_small
from presslens.sources.storage import materialize

# Tokens are subwords of up to five characters, so that inflections of the same stem share counts.
TOKEN = r"[\p{L}\p{M}\p{N}]{1,5}"
THRESHOLD = 0.3
MAX_BYTES_PER_CLASS = 48 << 20

DISCOUNT = 0.75
# An n-gram is distinctive if it occurs at least this often and its likelihood-ratio statistic (G-test)
# is significant at p = 0.0001.
MIN_DISTINCTIVE_COUNT = 3
MIN_EVIDENCE = 15.13
# Non-distinctive n-grams below this count are pruned, and their entire count goes to the backoff level.
MIN_COUNT = 10

# One in this many training texts is held out to calibrate log-likelihood ratios into probabilities.
CALIBRATION_FOLDS = 6

_CLASSES = ("ordinary", "toxic")
_PAIR, _CONTEXT, _WORD = range(3)
# Fraction of the shared rare-word probability mass assigned to an out-of-vocabulary word.
_UNKNOWN_WORD_PROBABILITY = 1e-6
# Log-likelihood ratios (nats per token) are compressed beyond this, so that outliers cannot dominate the fit.
_LINEAR_RANGE = 0.05
# Prior slope and intercept, which dominate when there is little calibration data.
_PRIOR_CURVE = (4.0, -3.0)
_BLOCK_WORDS = 1 << 17
_BIGRAMS_SCHEMA = "array<struct<before: bigint, word: bigint>>"


class ClassModels:
    """The two per-class language models. In every array, row 0 is the ordinary class and row 1 the toxic class."""

    def __init__(self, counts: pa.Table, continuation_totals: np.ndarray):
        bigrams, contexts, words = (
            counts.filter(pc.field("level") == level)
            for level in (_PAIR, _CONTEXT, _WORD)
        )
        vocabulary = np.union1d(contexts["word"].to_numpy(), words["word"].to_numpy())
        self._words = KeyIndex(vocabulary)
        self._pairs = KeyIndex(
            _bigram_keys(bigrams["before"].to_numpy(), bigrams["word"].to_numpy())
        )

        def align_to_vocabulary(table: pa.Table, measure: str) -> np.ndarray:
            values = np.zeros((2, len(vocabulary) + 1))
            values[:, self._words.find(table["word"].to_numpy())] = _stack_by_class(
                table, measure
            )
            return values

        self._pair_counts = np.pad(_stack_by_class(bigrams, "kept"), ((0, 0), (0, 1)))
        context_totals = align_to_vocabulary(contexts, "count")
        self._context_sizes = np.where(context_totals > 0, context_totals, 1)
        self._backoff = 1 - align_to_vocabulary(contexts, "kept") / self._context_sizes

        # The mass discounted from both classes' continuation counts forms the shared distribution.
        retained = align_to_vocabulary(words, "kept")
        backoff_mass = continuation_totals - retained.sum(axis=1)
        shared = (align_to_vocabulary(words, "count") - retained).sum(
            axis=0
        ) / backoff_mass.sum()
        shared[shared == 0] = (
            max(1 - shared.sum(), _UNKNOWN_WORD_PROBABILITY) * _UNKNOWN_WORD_PROBABILITY
        )
        self._word_probabilities = (
            retained + backoff_mass[:, None] * shared
        ) / continuation_totals[:, None]

    @classmethod
    def fit(cls, texts: DataFrame) -> "ClassModels | None":
        """Fit both models on ``words``, labelled by ``toxic``. Return None if either class has no tokens.

        Bigrams are deduplicated within each text, so repeating a phrase adds no weight.
        """
        bigrams = map_blocks(
            lambda: _distinct_bigrams, F.col("words"), _BIGRAMS_SCHEMA, _BLOCK_WORDS
        )
        occurrences = texts.select("toxic", bigrams.alias("pairs")).select(
            "toxic", F.inline("pairs")
        )
        count_exprs = [
            F.count_if(F.col("toxic") == label).alias(name)
            for label, name in enumerate(_CLASSES)
        ]
        class_totals = np.array(occurrences.agg(*count_exprs).first())
        if not class_totals.all():
            return None

        bigram_counts = occurrences.groupBy("before", "word").agg(*count_exprs)
        level_counts = materialize(
            _counts_by_level(
                bigram_counts, (class_totals / class_totals.sum()).tolist()
            )
        )
        word_counts = level_counts.filter(F.col("level") == _WORD)
        continuation_totals = word_counts.agg(
            *(F.sum(f"count_{name}") for name in _CLASSES)
        ).first()
        # Safe to collect: the sample size is capped, and each row aggregates several of its tokens.
        return cls(
            level_counts.filter(_has_kept_count()).toArrow(),
            np.array(continuation_totals),
        )

    def probabilities(self, prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | previous word) for each class, given two aligned arrays of word hashes."""
        context_idx = self._words.find(prev_words)
        pair_idx = self._pairs.find(_bigram_keys(prev_words, words))
        lower_order = self._backoff.take(
            context_idx, axis=1
        ) * self._word_probabilities.take(self._words.find(words), axis=1)
        return (
            self._pair_counts.take(pair_idx, axis=1)
            / self._context_sizes.take(context_idx, axis=1)
            + lower_order
        )

    def log_ratio(self, words: Column) -> Column:
        """Return the mean log-likelihood ratio (toxic over ordinary) per token, or null if there are no tokens."""

        def compute_log_ratios(texts: pa.ListArray) -> pa.Array:
            p_ordinary, p_toxic = self.probabilities(*_pairs(texts))
            lengths = np.diff(offsets(texts))
            sums = np.bincount(
                offsets_to_row_indices(offsets(texts)),
                np.log(p_toxic / p_ordinary),
                len(texts),
            )
            return pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)

        return map_blocks(lambda: compute_log_ratios, words, "double", _BLOCK_WORDS)


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels | None
    slope: float = _PRIOR_CURVE[0]
    intercept: float = _PRIOR_CURVE[1]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
    ) -> "ToxicityModel":
        """Fit the model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        A class with more than ``max_bytes_per_class`` of text is downsampled by document to roughly that size.
        This bounds the model, which every task holds in memory. Texts are deduplicated, and treated as toxic
        if any duplicate is labelled toxic. Null texts, ids and labels are ignored.
        """
        texts = materialize(_sample_training_texts(docs, labels, max_bytes_per_class))
        models = ClassModels.fit(texts.filter(~F.col("calibrates")))
        if models is None:
            return cls(None)
        log_ratios = texts.filter("calibrates").select(
            "toxic", models.log_ratio(F.col("words")).alias("ratio")
        )
        histogram = (
            log_ratios.groupBy("toxic", F.round(_asinh_scale("ratio"), 2).alias("x"))
            .count()
            .dropna()
        )
        return cls(models, *_fit_logistic_curve(histogram.toArrow()))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, computed per row without truncation or a shuffle.

        Identical texts get the same score. Null texts and texts without tokens score 0. Every text scores 0 if
        either class had no training data, for example when the input tables were empty.
        """
        if self.models is None:
            return F.lit(0.0)
        log_odds = (
            self.slope * _asinh_scale(self.models.log_ratio(_tokens(text)))
            + self.intercept
        )
        return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def _tokens(text: Column | str) -> Column:
    return word_hashes(F.lower(text), TOKEN)


def _asinh_scale(log_ratio: Column | str) -> Column:
    return F.asinh(F.try_divide(log_ratio, F.lit(_LINEAR_RANGE)))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample on ids and digests, then join back to fetch only the sampled texts."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").dropna()
    text_sizes = texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    labelled = text_sizes.join(
        labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1)), "doc_id"
    )
    deduplicated = materialize(
        labelled.groupBy("digest", "size").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )

    bytes_by_class = dict(deduplicated.groupBy("toxic").sum("size").collect())
    ordinary_rate, toxic_rate = (
        max_bytes / (bytes_by_class.get(label) or 1) for label in (0, 1)
    )
    uniform_hash = F.shiftrightunsigned("digest", 11) / (1 << 53)
    sampled_keys = deduplicated.filter(
        uniform_hash < F.when(F.col("toxic") == 1, toxic_rate).otherwise(ordinary_rate)
    )
    sample = texts.join(
        broadcast_if_small(sampled_keys), ["doc_id", "digest"]
    ).distinct()
    is_calibration = F.col("digest") % CALIBRATION_FOLDS == 0
    return sample.select(
        "toxic", is_calibration.alias("calibrates"), _tokens("text").alias("words")
    )


def _counts_by_level(bigram_counts: DataFrame, class_shares: list[float]) -> DataFrame:
    """Aggregate smoothed counts at three levels: unpruned bigrams, all contexts and all continuation words."""
    smoothed = _smoothed_counts(class_shares)
    # Each bigram adds one to its second word's continuation count, split in proportion to its per-class counts.
    class_fractions = [
        (F.col(name) / sum(map(F.col, _CLASSES))).alias(name) for name in _CLASSES
    ]

    def build_entry(level: int, word_col: str) -> Column:
        prev_word = F.col("before") if level == _PAIR else F.lit(0).cast("bigint")
        key_cols = (
            F.lit(level).alias("level"),
            prev_word.alias("before"),
            F.col(word_col).alias("word"),
        )
        return F.struct(*key_cols, *class_fractions, *smoothed)

    entries = F.array(
        build_entry(_PAIR, "word"),
        build_entry(_CONTEXT, "before"),
        build_entry(_WORD, "word"),
    )
    is_word = F.col("level") == _WORD
    return (
        bigram_counts.withColumns(smoothed)
        .select(F.inline(entries))
        .filter(_has_kept_count() | (F.col("level") != _PAIR))
        .groupBy("level", "before", "word")
        .agg(*(F.sum(name).alias(name) for name in (*_CLASSES, *smoothed)))
        .withColumns(
            {
                name: F.when(is_word, value).otherwise(F.col(name))
                for name, value in smoothed.items()
            }
        )
        .drop(*_CLASSES)
    )


def _has_kept_count() -> Column:
    return F.col("kept_ordinary") + F.col("kept_toxic") > 0


def _smoothed_counts(class_shares: list[float]) -> dict[str, Column]:
    """Build per-class n-gram columns: ``count`` (pooled unless distinctive) and ``kept`` (after discounting)."""
    total = F.rint(sum(map(F.col, _CLASSES)))
    g_terms = (
        F.col(name) * F.log(F.try_divide(name, total * share))
        for name, share in zip(_CLASSES, class_shares)
    )
    is_distinctive = (total >= MIN_DISTINCTIVE_COUNT) & (
        2 * sum(map(F.zeroifnull, g_terms)) >= MIN_EVIDENCE
    )
    columns = {}
    for name, share in zip(_CLASSES, class_shares):
        columns[f"count_{name}"] = F.when(is_distinctive, F.col(name)).otherwise(
            total * share
        )
        columns[f"kept_{name}"] = (
            F.when(is_distinctive, F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)))
            .when(total >= MIN_COUNT, (total - DISCOUNT) * share)
            .otherwise(0.0)
        )
    return columns


def _stack_by_class(table: pa.Table, measure: str) -> np.ndarray:
    return np.array([table[f"{measure}_{name}"].to_numpy() for name in _CLASSES], float)


def _pairs(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return bigrams as aligned arrays of previous and current words, using 0 as the start-of-text marker."""
    words = texts.flatten().to_numpy()
    row_offsets = offsets(texts)
    prev_words = np.append(0, words)
    prev_words[row_offsets] = 0
    return prev_words[:-1], words


def _bigram_keys(prev_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return prev_words.view(np.uint64) * GOLDEN_RATIO_64 + words.view(np.uint64)


def _distinct_bigrams(texts: pa.ListArray) -> pa.ListArray:
    (prev_words, words), row_offsets = _pairs(texts), offsets(texts)
    first_indices = np.sort(
        np.unique(
            _bigram_keys(
                _bigram_keys(prev_words, words), offsets_to_row_indices(row_offsets)
            ),
            return_index=True,
        )[1]
    )
    bigrams = make_struct_array(
        before=prev_words[first_indices], word=words[first_indices]
    )
    return lists_from_offsets(bigrams, np.searchsorted(first_indices, row_offsets))


def _fit_logistic_curve(
    histogram: pa.Table, prior_weight: float = 0.02
) -> tuple[float, float]:
    """Fit a logistic regression of ``toxic`` on ``x`` with clipped Newton steps, returning (slope, intercept)."""
    x, labels, counts = (histogram[name].to_numpy() for name in ("x", "toxic", "count"))
    design = np.column_stack([x, np.ones(len(x))])
    coefficients = np.array(_PRIOR_CURVE)
    for _ in range(100):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (counts * (predicted - labels)) + prior_weight * (
            coefficients - _PRIOR_CURVE
        )
        hessian = (
            design.T * counts * predicted * (1 - predicted)
        ) @ design + prior_weight * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    # Keep the slope positive so the score increases with the ratio, even with scarce or noisy calibration data.
    return max(float(coefficients[0]), 0.1), float(coefficients[1])
