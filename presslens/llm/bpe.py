"""Byte-level BPE encoding and decoding as column functions. Neither requires a shuffle.

Pieces of similar length are padded into a matrix. In each iteration, every row merges its leftmost
lowest-rank pair and shifts the remaining tokens left. Rows with no merges left are removed from the matrix.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from presslens.llm.batches import (
    BlockFunction,
    map_blocks,
    lengths_to_offsets,
    content,
    binary_from_offsets,
    lists_from_offsets,
    distinct,
    concat_lists,
    offsets,
    make_struct_array,
)
from presslens.llm.key_index import KeyIndex
from presslens.llm.tokenizing import BLOCK_BYTES, CachingEncoder
from presslens.llm.words import text_or_empty

# Pre-tokenization pattern for byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging an n-byte row is O(n^2), so pieces wider than the last bucket use an equivalent heap-based merge.
BUCKET_WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """BPE codec that uses each token's rank as its ID. The vocabulary must contain all 256 single bytes.

    Rows are processed independently, so duplicate rows produce duplicate results and empty input produces no rows.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._padding = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._padding + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = KeyIndex(np.array(list(merges), np.int64))
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs without truncation or special tokens. Null or empty text gives an empty array."""
        return map_blocks(
            lambda: CachingEncoder(self._encode),
            text_or_empty(text),
            "array<int>",
            BLOCK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. A null array is treated as empty; a null or unknown ID makes the result null."""
        ids = F.coalesce(ids, F.array().cast("array<int>"))
        return map_blocks(lambda: self._decode, ids, "binary", BLOCK_BYTES // 8)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, without serializing the IDs twice."""

        def make_block_function() -> BlockFunction:
            encode = CachingEncoder(self._encode)

            def encode_and_decode(texts: pa.Array) -> pa.StructArray:
                ids = encode(texts)
                return make_struct_array(ids=ids, decoded=self._decode(ids))

            return encode_and_decode

        return map_blocks(
            make_block_function,
            text_or_empty(text),
            "ids array<int>, decoded binary",
            BLOCK_BYTES // 2,
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = offsets(id_lists)
        tokens = self._tokens.take(
            np.where(ids < 0, self._padding, np.minimum(ids, self._padding))
        )
        texts = binary_from_offsets(content(tokens), offsets(tokens)[bounds]).cast(
            pa.binary()
        )
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        return texts.take(
            pa.array(
                np.arange(len(texts)),
                mask=np.diff(np.searchsorted(unknown_indices, bounds)) > 0,
            )
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, texts.to_pylist()))
        pieces, inverse = distinct(pa.array(chain.from_iterable(matches), pa.binary()))
        return concat_lists(
            self._encode_pieces(pieces).take(inverse),
            lengths_to_offsets(list(map(len, matches))),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, bounds = content(pieces), offsets(pieces)
        lengths = np.diff(bounds)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths))

        single_token_rows = np.flatnonzero(vocab_ids >= 0)
        encoded = [(single_token_rows, vocab_ids[single_token_rows, None])]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows, columns = np.flatnonzero(buckets == bucket), np.arange(width)
            matrix = self._byte_ids[
                data.take(bounds[rows, None] + columns, mode="clip")
            ]
            matrix[columns >= lengths[rows, None]] = self._padding
            encoded += self._merge_rows(rows, matrix)
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            encoded.append(
                (row[None], self._merge_long(data[bounds[row] : bounds[row + 1]])[None])
            )

        ids = np.concatenate([matrix[matrix != self._padding] for _, matrix in encoded])
        counts = np.concatenate(
            [(matrix != self._padding).sum(axis=1) for _, matrix in encoded]
        )
        return lists_from_offsets(ids, lengths_to_offsets(counts)).take(
            np.argsort(np.concatenate([rows for rows, _ in encoded]))
        )

    def _merge_rows(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply all BPE merges to a padded matrix, yielding row indices and token IDs as rows complete."""
        # Pad both ends so every token has two neighbours. ranks[:, c] is the merge rank of columns c and c + 1.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), pos]
            can_merge = merged_ids != _NO_MERGE
            yield rows[~can_merge], ids[~can_merge]
            rows, ids, ranks, pos, merged_ids = (
                array[can_merge] for array in (rows, ids, ranks, pos, merged_ids)
            )

            shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            row_indices = np.arange(len(rows))
            ids[row_indices, pos] = merged_ids
            ranks[row_indices, pos - 1] = self._rank(
                ids[row_indices, pos - 1], merged_ids
            )
            ranks[row_indices, pos] = self._rank(merged_ids, ids[row_indices, pos + 1])

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        ids = np.pad(self._byte_ids[piece], 1, constant_values=self._padding)
        ranks = self._rank(ids[:-1], ids[1:]).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap = sorted(zip(ranks, range(len(ranks))))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] == rank:
                left = prev_pos[pos]
                removed = next_pos[pos]
                right = next_pos[next_pos[pos]]
                ids[pos], ids[removed], ranks[removed] = rank, self._padding, _NO_MERGE
                next_pos[pos], prev_pos[right] = right, pos
                ranks[left], ranks[pos] = self._rank(
                    ids[[left, pos]], ids[[pos, right]]
                ).tolist()
                heapq.heappush(heap, (ranks[left], left))
                heapq.heappush(heap, (ranks[pos], pos))
        return ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``_NO_MERGE`` if the pair cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.find(pair_keys.ravel())].reshape(
            pair_keys.shape
        )
