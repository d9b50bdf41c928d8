"""Byte-level tokenizing that encodes each distinct word once per task."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from presslens.llm.batches import (
    BlockFunction,
    iter_block_slices,
    lengths_to_offsets,
    content,
    binary_from_offsets,
    lists_from_offsets,
    distinct,
    concat_lists,
    offsets,
)

BLOCK_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 32 << 20
_CALL_BYTES = 128 << 10

# The bytes that come before the last one in the UTF-8 forms of white space beyond ASCII.
_BEFORE_END_OF_SPACE = (0x80, 0x81, 0x9A, 0xC2)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file on the submitting machine; by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Turns texts into lists of ids, asking ``encode`` only about words that it has not met before.

    Texts are cut where the usual byte-level split pattern cuts in any context: after an ASCII letter that
    is followed by other ASCII, and where white space begins. The ids are thus those of the whole text.
    """

    def __init__(self, encode: BlockFunction):
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_bounds = content(texts), offsets(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words, occurrences = distinct(binary_from_offsets(data, word_bounds))

        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        new_words = words.take(new)
        encoded = [
            self._encode(new_words[rows].view(pa.large_string()))
            for rows in iter_block_slices(new_words, _CALL_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return concat_lists(
            self._ids.take(places[occurrences]),
            np.searchsorted(word_bounds, text_bounds),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))


def load_encoder_factory(path: str) -> Callable[[], BlockFunction]:
    """Read a ``tokenizers`` file, and return the function by which a task gets its encoder.

    No special tokens are added, and their strings in a text are ordinary text.
    """
    definition = Path(path).read_text(encoding="utf-8")

    def start() -> BlockFunction:
        # A task owns one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _uses_default_pretokenizer(tokenizer):
            return partial(_encode_texts, tokenizer)
        # A byte-level token is spelt with one character for each of its bytes.
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        return CachingEncoder(partial(_encode_words, tokenizer, token_bytes))

    return start


def _uses_default_pretokenizer(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    return (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode many words in one call, and tell their ids apart by counting bytes."""
    (encoding,) = tokenizer.encode_batch_fast(
        [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    return lists_from_offsets(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets(words))
    )


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)

    gaps = 1 + np.flatnonzero(is_space[1:] & ~(is_space | is_letter)[:-1])
    may_follow_space = (data[gaps - 1] >= 0x80) & np.isin(
        data[gaps - 2], _BEFORE_END_OF_SPACE
    )
    is_cut[gaps[~may_follow_space]] = True
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)
