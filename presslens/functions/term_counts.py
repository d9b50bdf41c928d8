"""Count terms in a batch using integer codes, so only distinct terms are materialized as strings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslens.functions.terms import PAIR_SEPARATOR


def term_counts(token_lists: pa.Array, min_lengths: Sequence[int]) -> list[pa.Array]:
    """Return the distinct terms, followed by their term and document frequencies for each minimum token length."""
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary
    token_ids = tokens.indices.to_numpy()
    row_ids = np.arange(len(token_lists)).repeat(
        pc.list_value_length(token_lists).fill_null(0).to_numpy()
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()[token_ids]
    shape = (len(vocabulary) + 1, len(vocabulary) + 1, len(token_lists))
    counts_by_min_length = [
        _count(token_ids[lengths >= min_length], row_ids[lengths >= min_length], shape)
        for min_length in min_lengths
    ]

    codes = np.sort(
        np.concatenate([subset_codes for subset_codes, _ in counts_by_min_length])
    )
    codes, columns = codes[_is_run_start(codes)], []
    for subset_codes, counts in counts_by_min_length:
        dense_counts = np.zeros((2, len(codes)), np.int64)
        dense_counts[:, np.searchsorted(codes, subset_codes)] = counts
        columns += map(pa.array, dense_counts)
    first_token_ids, suffix_ids = np.divmod(codes, shape[1])
    suffixes = pa.concat_arrays(
        [pa.array([""]), pc.utf8_replace_slice(vocabulary, 0, 0, PAIR_SEPARATOR)]
    )
    return [
        pc.binary_join_element_wise(
            vocabulary.take(first_token_ids), suffixes.take(suffix_ids), ""
        ),
        *columns,
    ]


def _count(
    token_ids: np.ndarray, row_ids: np.ndarray, shape: tuple[int, int, int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return sorted codes for (token id, next token id + 1 or 0 for unigrams), with term and document frequencies."""
    is_bigram = row_ids[:-1] == row_ids[1:]
    unigram_keys = np.ravel_multi_index((token_ids, 0, row_ids), shape)
    term_row_keys = np.concatenate(
        [
            unigram_keys,
            (unigram_keys[:-1] + (token_ids[1:] + 1) * np.int64(shape[2]))[is_bigram],
        ]
    )
    term_row_keys.sort()
    codes = term_row_keys // shape[2]
    run_starts = np.flatnonzero(_is_run_start(codes))
    return codes[run_starts], [
        np.diff(run_starts, append=len(term_row_keys)),
        np.add.reduceat(_is_run_start(term_row_keys), run_starts, dtype=np.int64),
    ]


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=-1) > 0
