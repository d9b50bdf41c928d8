"""Language identification for documents and for spans within mixed-language documents.

A word's script determines its candidate languages, which are scored using character n-grams. The Viterbi
algorithm then labels all words in a text jointly, applying a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslens.llm.batches import (
    iter_block_slices,
    map_blocks,
    lengths_to_offsets,
    lists_from_offsets,
    offsets_to_row_indices,
    run_start_mask,
    make_struct_array,
)
from presslens.llm.key_index import GOLDEN_RATIO_64
from presslens.llm.scripts import N_SCRIPTS, WordSegmenter, Words
from presslens.llm.words import text_or_empty
from presslens.operators.task_sums import sum_over_partitions

UNDETERMINED = "und"
RESULT_SCHEMA = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"

MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
# A language is a candidate for any script that exceeds this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# Cap each word's contribution (in nats) so that a single name or code cannot force a language switch.
MAX_WORD_EVIDENCE = 5.0
SWITCH_PENALTY = 12.0

_N_FEATURES = 1 << FEATURE_BITS
_UNSEEN_SHARE = 0.01
_IMPOSSIBLE_SCORE = -1e4
_BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams, and the scripts each language uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray
    cut_words: WordSegmenter

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the full ``text`` of each row with a non-null ``lang``. The model uses 0.5 MB per language.

        Duplicate rows are all counted, and null texts add no counts. Empty input produces a model with no languages.
        """
        labelled = docs.filter(F.col("lang").isNotNull()).select(
            "lang", text_or_empty("text").alias("text")
        )
        languages = sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        segmenter = WordSegmenter()

        def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros((len(languages), _N_FEATURES + N_SCRIPTS))
            for batch in batches:
                for language in batch["lang"].unique().to_pylist():
                    texts = batch["text"].filter(pc.equal(batch["lang"], language))
                    for block in iter_block_slices(texts, _BLOCK_BYTES):
                        counts[languages.index(language)] += _count(
                            segmenter(texts[block])
                        )
            return counts

        counts = sum_over_partitions(labelled, count_features).reshape(
            -1, _N_FEATURES + N_SCRIPTS
        )
        ngram_counts, letter_counts = np.hsplit(counts, [_N_FEATURES])
        frequencies = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        weights = np.log(
            (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _N_FEATURES
        ).astype(np.float32)
        uses_script = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )
        return cls(tuple(languages), weights, uses_script, segmenter)

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return ``lang``, ``score`` and ``spans`` for each text independently, without truncation or a shuffle.

        Span offsets are zero-based, end-exclusive code point indices. ``lang`` is the language whose spans
        contain the most letters, with ties broken by name, and ``score`` is its fraction of all letters. Letters
        in a script that no language uses are not attributed to any language. The result is ``und`` with score 0
        and no spans if the text is null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                f"struct<{RESULT_SCHEMA}>"
            )
        # Limit the block size, since each block stores a score per word and language.
        block_bytes = min(_BLOCK_BYTES, 8 * _BLOCK_BYTES // len(self.languages))
        identify = partial(self._identify, penalty=switch_penalty)
        return map_blocks(
            lambda: identify, text_or_empty(text), RESULT_SCHEMA, block_bytes
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        words = self.cut_words(texts)
        n_languages = len(self.languages)
        path = viterbi_decode(
            self._spelling_scores(words)[:, words.spellings], words.text_bounds, penalty
        )
        rows = offsets_to_row_indices(words.text_bounds)
        lengths = words.spelling_lengths[words.spellings]

        is_known_script = self.uses_script.any(axis=0)[words.spelling_scripts][
            words.spellings
        ]
        letter_counts = np.bincount(
            rows * n_languages + path,
            lengths * is_known_script,
            len(texts) * n_languages,
        )
        letter_counts = letter_counts.reshape(-1, n_languages)
        total_letters = np.bincount(rows, lengths, len(texts))
        top_language = np.where(
            total_letters > 0, letter_counts.argmax(axis=1), n_languages
        )
        top_fraction = letter_counts.max(axis=1) / np.maximum(total_letters, 1)

        labels = pa.array([*self.languages, UNDETERMINED])
        first_words = np.flatnonzero(run_start_mask(rows, path))
        span_ends = (words.starts + lengths)[np.append(first_words, len(path))[1:] - 1]
        spans = make_struct_array(
            start=words.starts[first_words],
            end=span_ends,
            lang=labels.take(path[first_words]),
        )
        spans_per_text = lists_from_offsets(
            spans, np.searchsorted(first_words, words.text_bounds)
        )
        return make_struct_array(
            lang=labels.take(top_language), score=top_fraction, spans=spans_per_text
        )

    def _spelling_scores(self, words: Words) -> np.ndarray:
        """Return the log-likelihood per language and spelling, relative to the best candidate language."""
        features, starts = _hash_char_ngrams(words)
        # Average over n-gram lengths, since each letter contributes one n-gram of each length.
        scores = np.array(
            [
                np.add.reduceat(weights[features].mean(axis=0), starts)
                for weights in self.weights
            ]
        )
        is_candidate = self.uses_script[:, words.spelling_scripts]
        best = np.where(is_candidate, scores, scores.min(axis=0)).max(axis=0)
        return np.where(
            is_candidate,
            np.maximum(scores - best, -MAX_WORD_EVIDENCE),
            np.float32(_IMPOSSIBLE_SCORE),
        )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the state path for each text that maximises the sum of ``scores[state, word]`` minus switch penalties.

    Texts are ordered longest first and decoded as a batch, so each step takes only a few vectorized operations.
    """
    lengths = np.diff(bounds)
    rows = offsets_to_row_indices(bounds)
    positions = np.arange(len(rows)) - bounds[rows]
    step_bounds = lengths_to_offsets(np.bincount(positions))
    packed_indices = (
        step_bounds[positions] + np.argsort(np.argsort(-lengths, kind="stable"))[rows]
    )
    trellis = np.empty(scores.shape, scores.dtype)
    trellis[:, packed_indices] = scores

    step_offsets = step_bounds.tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_step = trellis[:, prev_start : prev_start + end - start]
        trellis[:, start:end] += np.maximum(prev_step - prev_step.max(axis=0), -penalty)

    path = trellis.argmax(axis=0)
    keep_state = trellis >= trellis.max(axis=0) - penalty
    columns = np.arange(len(rows))
    for end, start, prev_start in zip(
        step_offsets[::-1], step_offsets[-2::-1], step_offsets[-3::-1]
    ):
        prev_step = slice(prev_start, prev_start + end - start)
        next_states = path[start:end]
        np.copyto(
            path[prev_step],
            next_states,
            where=keep_state[next_states, columns[prev_step]],
        )
    return path[packed_indices]


def _hash_char_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return per-length hashes of the n-grams ending at each letter or word end, and each spelling's start offset."""
    code_points = np.insert(words.letters, words.spelling_bounds[1:], ord(" "))
    starts = words.spelling_bounds[:-1] + np.arange(len(words.spelling_scripts))
    features = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.int32)
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes, 1)
        hashes[starts] = length << 32
        hashes = (hashes + code_points) * GOLDEN_RATIO_64
        features[length] = hashes >> np.uint64(64 - FEATURE_BITS)
    return features, starts


def _count(words: Words) -> np.ndarray:
    """Return the n-gram feature counts followed by the letter count for each script."""
    word_counts = np.bincount(words.spellings)
    weights = np.repeat(word_counts.astype(float), words.spelling_lengths + 1)
    ngram_counts = sum(
        np.bincount(row, weights, _N_FEATURES) for row in _hash_char_ngrams(words)[0]
    )
    return np.append(
        ngram_counts,
        np.bincount(
            words.spelling_scripts, word_counts * words.spelling_lengths, N_SCRIPTS
        ),
    )
