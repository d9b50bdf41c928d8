"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Each task packs its own partition, so neither text nor tokens are shuffled. A thousand or so documents
are enough to fill nearly every context window, so packing the corpus globally would bring no benefit.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslens.llm.batches import (
    BlockFunction,
    iter_block_slices,
    offsets,
    release_memory,
)
from presslens.llm.tokenizing import BLOCK_BYTES
from presslens.llm.words import text_or_empty

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"
ID_TYPE = np.dtype("<u4")

# Smaller partitions are coalesced, since each partition ends with a partially filled window.
MIN_TASK_DOCUMENTS = 1024


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenWindows:
    """Segment tree that indexes windows by remaining capacity, with one leaf per capacity value."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its remaining capacity, or None if none fits."""
        node = self._first_leaf + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._first_leaf
        self._count(remaining, -1)
        return self._windows[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._first_leaf + remaining
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices per window, placing items longest first where they leave the least free capacity."""
    windows: list[list[int]] = []
    open_windows = OpenWindows(capacity)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, remaining = open_windows.take_tightest(lengths[item]) or (
            len(windows),
            capacity,
        )
        if window == len(windows):
            windows.append([])
        windows[window].append(item)
        open_windows.add(window, remaining - lengths[item])
    return windows


def pack_documents(
    docs: DataFrame,
    encoder: Callable[[], BlockFunction],
    end_id: int,
    capacity: int = 2048,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Pack (``doc_id``, ``text``) rows into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized, terminated with ``end_id`` and split into full windows. The remainder is never
    split further and is buffered until about ``pool_tokens`` tokens can be packed together. ``start`` is the piece's
    token offset in the document, ``offset`` is its offset in the sequence, and ``ids`` holds little-endian uint32.

    Null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are packed
    normally, equal-length pieces keep their order, and empty input produces no pieces. Task retries are
    deterministic provided they read the same files, so ``docs`` should be a materialized table.
    """
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = encoder()
        for batch in batches:
            for block in iter_block_slices(batch["text"], BLOCK_BYTES):
                encoded = encode(batch["text"][block])
                bounds = offsets(encoded)
                ids = np.insert(
                    encoded.flatten().to_numpy(), bounds[1:], end_id
                ).astype(ID_TYPE)
                bounds = (bounds + np.arange(len(bounds))).tolist()
                for doc_id, doc_start, doc_end in zip(
                    batch["doc_id"][block].to_pylist(), bounds, bounds[1:]
                ):
                    for start in range(doc_start, doc_end, capacity):
                        piece_ids = ids[start : min(start + capacity, doc_end)]
                        yield Piece(
                            doc_id,
                            start - doc_start,
                            len(piece_ids),
                            doc_end - doc_start,
                            piece_ids.tobytes(),
                        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(iter_pieces(batches), capacity, pool_tokens)
        for rows in batched(
            _assign_piece_offsets(sequences, TaskContext.get().partitionId() << 32), 512
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)
        release_memory()

    n_partitions = max(1, math.ceil(docs.count() / MIN_TASK_DOCUMENTS))
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).coalesce(
        n_partitions
    )
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``piece_offsets`` where attention must reset.

    Sequences are padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    n_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        concatenated, n_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    piece_offsets = F.col("parts.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", piece_offsets, padded.alias("ids")
    )


def _pack_sequences(
    pieces: Iterator[Piece], capacity: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    def pack_buffer(buffer: list[Piece]) -> Iterator[list[Piece]]:
        for window in best_fit_decreasing([piece.length for piece in buffer], capacity):
            yield [buffer[item] for item in window]

    buffer, buffered_tokens = [], 0
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        buffer.append(piece)
        # Each buffered piece has a memory overhead equivalent to about 64 token IDs.
        buffered_tokens += piece.length + 64
        if buffered_tokens >= pool_tokens:
            yield from pack_buffer(buffer)
            buffer, buffered_tokens = [], 0
    yield from pack_buffer(buffer)


def _assign_piece_offsets(
    sequences: Iterator[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in zip(count(first_id), sequences):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length
