"""Quality filtering by weak supervision.

Heuristic rules label a document good or bad, or abstain. Rule accuracies are estimated from their agreement,
without ground truth, by expectation-maximisation (Dawid and Skene, 1979). Each document is scored by its
posterior probability of being good given all votes, so a single incorrect vote does not reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm.batches import (
    map_blocks,
    lengths_to_offsets,
    distinct,
    offsets,
    offsets_to_row_indices,
    make_struct_array,
)
from presslens.llm.words import WORD, words
from presslens.operators.distribution import collect_small
from presslens.sources.storage import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1


@dataclass(frozen=True)
class Rule:
    """Labelling function defined by two SQL predicates over :func:`text_signals`. Abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.92 * word_chars", "n_letters < 0.88 * word_chars"),
    Rule("capitals", "n_capitals < 0.05 * n_letters", "n_capitals > 0.2 * n_letters"),
    Rule(
        "word_length",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 8 * n_words",
    ),
    Rule(
        "sentences",
        "n_words BETWEEN 5 * n_sentences AND 25 * n_sentences",
        "n_words > 50 * n_sentences",
    ),
    Rule("repeated_lines", "n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.25 * n_words",
    ),
    Rule("stutter", "n_stutters < 0.03 * n_words", "n_stutters > 0.1 * n_words"),
    Rule("dominant_word", "n_top_word < 0.12 * n_words", "n_top_word > 0.2 * n_words"),
    Rule(
        "variety",
        "n_distinct_words > pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.8)",
    ),
)

# Hard filter: matching documents are rejected regardless of votes and excluded from model fitting.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_WORD_SIGNALS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, n_stutters bigint, n_distinct_words bigint, "
    "n_top_word bigint"
)
_BLOCK_WORDS = 1 << 16

# Prior pseudo-counts of bad, abstain and good votes (columns) for bad and good documents (rows).
# They prevent label switching and overconfident estimates on small datasets.
_PRIOR_VOTES = np.array([[5.0, 2.0, 3.0], [0.5, 2.0, 7.5]])
_PRIOR_DOCUMENTS = np.array([1.0, 4.0])


@dataclass(frozen=True)
class LabelModel:
    """For class c (0 = bad, 1 = good), ``class_shares[c]`` is P(c) and ``vote_rates[rule, c, vote + 1]`` is P(vote | c)."""

    class_shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 1000
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote ``patterns`` weighted by ``counts``."""
        one_hot = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
        model = cls._estimate(one_hot, np.zeros((len(counts), 2)))
        for _ in range(max_iter):
            log_odds = model.prior_log_odds + np.einsum(
                "prv,rv->p", one_hot, model.vote_weights
            )
            p_good = (1 + np.tanh(log_odds / 2)) / 2
            model, prev_model = (
                cls._estimate(
                    one_hot, counts[:, None] * np.column_stack([1 - p_good, p_good])
                ),
                model,
            )
            if np.abs(model.vote_rates - prev_model.vote_rates).max() < 1e-9:
                break
        return model

    @classmethod
    def _estimate(
        cls, one_hot: np.ndarray, expected_counts: np.ndarray
    ) -> "LabelModel":
        class_counts = expected_counts.sum(axis=0) + _PRIOR_DOCUMENTS
        votes = np.einsum("prv,pc->rcv", one_hot, expected_counts) + _PRIOR_VOTES
        # Tie each rule's abstain rate across both classes. Otherwise, a clean corpus would be split
        # by where the rules abstain, and those documents would be labelled bad.
        p_abstain = (votes[:, :, ABSTAIN + 1].sum(axis=1) / votes.sum(axis=(1, 2)))[
            :, None
        ]
        votes[:, :, ABSTAIN + 1] = (
            votes[:, :, [BAD + 1, GOOD + 1]].sum(axis=2) * p_abstain / (1 - p_abstain)
        )
        return cls(
            class_counts / class_counts.sum(), votes / votes.sum(axis=2, keepdims=True)
        )

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.class_shares[1] / self.class_shares[0]))

    @property
    def vote_weights(self) -> np.ndarray:
        """Contribution to the log-odds of the good class, per rule and vote."""
        return np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.vote_rates * self.class_shares[:, None]
        return (joint[:, 0, BAD + 1] + joint[:, 1, GOOD + 1]) / (
            1 - joint[:, :, ABSTAIN + 1].sum(axis=1)
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        weights = (
            F.get(F.lit(row), votes[rule] + 1)
            for rule, row in enumerate(self.vote_weights.tolist())
        )
        return 1 / (1 + F.exp(-sum(weights, F.lit(self.prior_log_odds))))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return :func:`text_signals` with ``votes``, ``quality``, ``base_failed`` and ``kept``, plus the fitted model.

    Texts of any length are read once and never shuffled, since fitting needs only the global count of each vote
    pattern. Null and empty texts fail the base filter, and the ``min_probability`` threshold is inclusive.
    Duplicate rows and rows with a null ``doc_id`` are counted normally. Empty input produces no rows.
    """
    signals = materialize(text_signals(docs))
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = signals.withColumns(
        {"votes": votes, "base_failed": F.expr(BASE_FAILURE_CONDITION)}
    )
    pattern_counts = collect_small(
        votes_df.filter(~F.col("base_failed")).groupBy("votes").count(),
        "the table of vote patterns",
    )
    patterns = np.array(pattern_counts["votes"].to_pylist(), int).reshape(
        -1, len(rules)
    )
    order = np.lexsort(patterns.T)
    model = LabelModel.fit(patterns[order], pattern_counts["count"].to_numpy()[order])

    scored_df = votes_df.withColumn("quality", model.probability(F.col("votes")))
    return (
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        ),
        model,
    )


def text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and quality signals computed over the full ``text``. All counts are 0 for null text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a repeated trigram, ``n_stutters`` counts words equal to the previous word, and
    ``n_top_word`` counts occurrences of the most frequent word.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    word_signals = map_blocks(
        lambda: _word_signals, words(text), _WORD_SIGNALS_SCHEMA, _BLOCK_WORDS
    )
    counts = {
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_sentences": F.regexp_count(text, F.lit(r"[.!?](?!\S)|[。！？।؟]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    return docs.select(
        "doc_id", "text", lines.alias("lines"), word_signals.alias("by_word")
    ).select(
        "doc_id",
        "by_word.*",
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _word_signals(texts: pa.ListArray) -> pa.StructArray:
    tokens, bounds = texts.flatten(), offsets(texts)
    rows = offsets_to_row_indices(bounds)

    def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return distinct(left.astype(np.int64) << 32 | right)[1]

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    # Word IDs are scoped to a single text, so a trigram that spans two texts never repeats.
    word_ids = factorize_pairs(rows, distinct(tokens)[1])
    trigram_ids = factorize_pairs(
        factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True

    word_counts = np.bincount(word_ids)
    row_by_word_id = np.zeros(len(word_counts), int)
    max_word_counts = np.zeros(len(texts), int)
    row_by_word_id[word_ids] = rows
    np.maximum.at(max_word_counts, row_by_word_id, word_counts)
    return make_struct_array(
        n_words=np.diff(bounds),
        word_chars=np.diff(
            lengths_to_offsets(pc.utf8_length(tokens).to_numpy())[bounds]
        ),
        n_repeat_words=count_per_text(rows[in_repeated_trigram]),
        n_stutters=count_per_text(rows[1:][word_ids[1:] == word_ids[:-1]]),
        n_distinct_words=count_per_text(row_by_word_id),
        n_top_word=max_word_counts,
    )
