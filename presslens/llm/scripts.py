"""Segment blocks of text into words, each consisting of letters from a single Unicode script."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslens.llm.batches import (
    lengths_to_offsets,
    content,
    binary_from_offsets,
    distinct,
    offsets,
    run_start_mask,
)

# Unicode blocks of the major scripts. All other letters share one fallback script id.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-letters.
N_SCRIPTS = len(SCRIPT_RANGES) + 2

_MARK = N_SCRIPTS
_END_OF_LETTERS = 0x34000


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block. Start positions are code point offsets within each text."""

    text_bounds: np.ndarray
    starts: np.ndarray
    spellings: np.ndarray
    letters: np.ndarray
    spelling_bounds: np.ndarray
    spelling_scripts: np.ndarray

    @property
    def spelling_lengths(self) -> np.ndarray:
        return np.diff(self.spelling_bounds)


class WordSegmenter:
    def __init__(self):
        characters = list(map(chr, range(_END_OF_LETTERS)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._scripts = np.full(_END_OF_LETTERS, N_SCRIPTS - 1, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                self._scripts[first : last + 1] = script_id
        self._scripts[categories != "L"] = 0
        self._scripts[categories == "M"] = _MARK

    def __call__(self, texts: pa.Array) -> Words:
        """Split texts into lowercase words. Combining marks attach to the preceding letter."""
        code_points = np.frombuffer(
            str(content(texts), "utf-8").encode("utf-32-le"), "<u4"
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        script_ids = np.append(
            self._scripts.take(code_points, mode="clip"), np.uint8(0)
        )
        script_ids[char_offsets[script_ids[char_offsets] == _MARK]] = 0
        mark_indices = np.flatnonzero(script_ids == _MARK)
        is_run_start = run_start_mask(mark_indices - np.arange(len(mark_indices)))
        script_ids[mark_indices] = script_ids[mark_indices[is_run_start] - 1][
            is_run_start.cumsum() - 1
        ]

        is_boundary = run_start_mask(script_ids)
        is_boundary[char_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = script_ids[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        vocab, word_ids = distinct(
            binary_from_offsets(
                self._lower[code_points[script_ids[:-1] > 0]],
                lengths_to_offsets(lengths),
            )
        )
        vocab_scripts = np.zeros(len(vocab), np.uint8)
        vocab_scripts[word_ids] = script_ids[starts]
        text_bounds = np.searchsorted(starts, char_offsets)
        starts -= np.repeat(char_offsets[:-1], np.diff(text_bounds))
        letters = content(vocab).view(np.uint32)
        return Words(
            text_bounds,
            starts,
            word_ids,
            letters,
            offsets(vocab) // letters.itemsize,
            vocab_scripts,
        )
