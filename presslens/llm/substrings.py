"""Substring deduplication: remove passages that also occur in an earlier document.

Every sliding window of words gets a Rabin-Karp hash. Each task first deduplicates windows map-side, so even
a passage found in a third of the corpus emits its keys only once per block. The remaining windows, about
11 bytes each, are shuffled into buckets to find documents that share a hash. Only the positions of
duplicates are joined back, and these are merged into maximal intervals.

A second hash selects the bucket, and the bucket count scales with the corpus, so the collision probability
per window stays near one in 10**13 at any size. The hashes are not safe against adversarial input.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from presslens.llm.batches import (
    iter_block_slices,
    encode_byte_planes,
    lists_from_offsets,
    decode_byte_planes,
    offsets,
    release_memory,
    offsets_to_row_indices,
    run_start_mask,
)
from presslens.llm.joins import sparse_lookup
from presslens.llm.words import WORD, word_hashes
from presslens.operators.distribution import broadcast_if_small, shuffle_partitions
from presslens.sources.storage import materialize

# Odd bases for the two polynomial hashes, which are computed modulo 2**64.
KEY_BASE = 0x9E3779B97F4A7C15
BUCKET_BASE = 0xBF58476D1CE4E5BB

TEXT_BYTES_PER_BUCKET = 6 << 20
BLOCK_WORDS = 1 << 20

# Each row packs many windows. Null keys mark known duplicates, which are bucketed by (doc_id, variant).
# Positions are encoded as byte planes, and variants is null when all values are 0.
_WINDOWS = (
    "bucket int, keys array<bigint>, doc_ids binary, variants binary, starts binary"
)
_RUNS = "doc_id bigint, variant bigint, runs array<int>"
_CUT = "text string, removed array<struct<start: int, end: int>>"


class Places(NamedTuple):
    """Window start positions. The variant distinguishes different texts that share an id, and is otherwise 0."""

    doc_ids: np.ndarray
    variants: np.ndarray
    starts: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch) -> "Places":
        doc_ids = decode_byte_planes(rows["doc_ids"], np.int64)
        has_variant = np.array(rows["variants"].is_valid())[
            offsets_to_row_indices(offsets(rows["doc_ids"]) // doc_ids.itemsize)
        ]
        variants = np.zeros_like(doc_ids)
        variants[has_variant] = decode_byte_planes(rows["variants"], np.int64)
        return cls(doc_ids, variants, decode_byte_planes(rows["starts"], np.int32))

    def take(self, indices: np.ndarray) -> "Places":
        return Places(*(column[indices] for column in self))

    def in_order(self) -> "Places":
        """Return the distinct positions, sorted by document id, variant and start."""
        sorted_positions = self.take(np.lexsort(self[::-1]))
        return sorted_positions.take(run_start_mask(*sorted_positions))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return each original ``row`` of ``docs`` with its ``kept_text``, ``removed`` intervals and ``n_removed``.

    A word of ``text`` is removed if it is in a ``window`` that also occurs in a document with a smaller ``doc_id``.
    Intervals are zero-based, half-open word ranges. Texts may be any length, and retained text keeps its spacing.

    Repeats within a single document are kept. Rows sharing a ``doc_id`` are not deduplicated against each other;
    each is evaluated on its own text. Null texts, texts shorter than a window and rows with a null ``doc_id``
    pass through unchanged and do not affect other rows. Empty input returns no rows.
    """
    texts, n_bytes = _with_variants(docs)
    joined_df = sparse_lookup(
        texts, _find_repeated_windows(texts, window, n_bytes), ["doc_id", "variant"]
    )

    @F.arrow_udf(_CUT)
    def remove_passages(texts: pa.Array, hashes: pa.Array, runs: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
            removed = _removal_intervals(
                hashes[row].values.to_numpy(), runs[row].values.to_numpy(), window
            )
            results[row] = (
                _remove_word_intervals(texts[row].as_py(), removed),
                removed,
            )
        interval_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "removed": pa.list_(interval_type)}),
        )

    affected_text = F.when(F.col("runs").isNotNull(), F.col("row.text"))
    result = remove_passages.asNondeterministic()(
        F.make_valid_utf8(affected_text), word_hashes(affected_text), "runs"
    )
    removed = F.coalesce("cut.removed", F.array())
    n_removed = F.aggregate(
        removed,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined_df.withColumn("cut", result).select(
        "row",
        F.coalesce("cut.text", "row.text").alias("kept_text"),
        removed.alias("removed"),
        n_removed.alias("n_removed"),
    )


def trim_documents(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply :func:`remove_repeated_passages` to ``docs``, updating ``text`` and ``n_chars``.

    Documents with all their words removed are dropped; documents that had no words to begin with are kept.
    """
    trimmed_df = remove_repeated_passages(docs, window)
    retained_df = trimmed_df.filter(
        (F.col("n_removed") == 0) | (F.col("kept_text") != "")
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    return retained_df.select(
        row.withField("n_chars", F.length("kept_text").cast("bigint")).alias("row")
    ).select("row.*")


def _with_variants(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with its text key (``doc_id``, ``variant``), plus the total text size in bytes."""
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    digest = F.xxhash64("row.text")
    size = F.sum(F.octet_length("row.text"))
    has_variants = F.min(digest) != F.max(digest)
    id_stats_df = materialize(
        rows_df.groupBy("doc_id").agg(
            size.alias("size"), has_variants.alias("is_shared")
        )
    )
    flagged_df = rows_df.join(
        broadcast_if_small(id_stats_df.filter("is_shared").drop("size")),
        "doc_id",
        "left",
    )
    variant = F.when(F.col("is_shared"), digest).otherwise(0)
    return (
        flagged_df.select("doc_id", variant.alias("variant"), "row"),
        id_stats_df.agg(F.sum("size")).first()[0] or 0,
    )


def _find_repeated_windows(texts: DataFrame, window: int, n_bytes: int) -> DataFrame:
    """Return ``runs`` of window starts, as flattened (first, last) pairs, for each text that repeats an earlier one.

    If a window occurs several times in a text, only one start is listed.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET / n_partitions)
    )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            for block in iter_block_slices(batch["hashes"], BLOCK_WORDS):
                yield from _partition_windows(
                    ids[block],
                    variants[block],
                    batch["hashes"][block],
                    window,
                    n_buckets,
                )
        release_memory()

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for positions in _find_repeats_in_bucket(batches):
            yield _bucket_by_text(positions.in_order(), n_buckets)

    def group_by_bucket(windows_df: DataFrame) -> GroupedData:
        return windows_df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    hashed_df = texts.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        "variant",
        word_hashes("row.text").alias("hashes"),
    )
    duplicates_df = group_by_bucket(
        hashed_df.mapInArrow(emit_windows, _WINDOWS)
    ).applyInArrow(find_duplicates, _WINDOWS)
    return group_by_bucket(duplicates_df).applyInArrow(_runs_per_text, _RUNS)


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of every ``window`` consecutive values using prefix sum differences."""
    powers = np.full(len(values), base, np.uint64).cumprod()
    inverse_powers = np.full(len(values), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.append(
        np.uint64(0), (values.view(np.uint64) * inverse_powers).cumsum()
    )
    return ((prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]).view(
        np.int64
    )


def _partition_windows(
    ids: np.ndarray,
    variants: np.ndarray,
    hashes: pa.ListArray,
    window: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    buckets, keys, earliest, duplicates = _deduplicate_block(
        ids, variants, hashes, window, n_buckets
    )
    yield _bucket_rows(buckets, keys, earliest)
    yield _bucket_by_text(duplicates, n_buckets)


def _deduplicate_block(
    ids: np.ndarray,
    variants: np.ndarray,
    hashes: pa.ListArray,
    window: int,
    n_buckets: int,
) -> tuple[np.ndarray, np.ndarray, Places, Places]:
    """Return the buckets, keys and positions of a block's earliest windows, plus the positions of its duplicates."""
    values = hashes.flatten().to_numpy()
    bounds = offsets(hashes)
    row_indices = offsets_to_row_indices(bounds)
    keys = rolling_hashes(values, window, KEY_BASE)
    starts = np.flatnonzero(row_indices[: len(keys)] == row_indices[window - 1 :])
    starts = starts[np.argsort(keys[starts])]
    is_duplicate = _has_earlier_duplicate(keys[starts], ids[row_indices[starts]])
    earliest = starts[~is_duplicate]
    duplicates = starts[is_duplicate]
    earliest = earliest[run_start_mask(keys[earliest], variants[row_indices[earliest]])]

    def to_positions(starts: np.ndarray) -> Places:
        doc_indices = row_indices[starts]
        return Places(
            ids[doc_indices],
            variants[doc_indices],
            (starts - bounds[doc_indices]).astype(np.int32),
        )

    # A bucket's windows compress best when sorted in text order.
    earliest.sort()
    buckets = (rolling_hashes(values, window, BUCKET_BASE)[earliest] >> 24) % n_buckets
    return (
        buckets,
        keys[earliest],
        to_positions(earliest),
        to_positions(np.sort(duplicates)),
    )


def _bucket_by_text(positions: Places, n_buckets: int) -> pa.RecordBatch:
    doc_hashes = (
        (positions.doc_ids ^ positions.variants).view(np.uint64) * np.uint64(KEY_BASE)
    ).view(np.int64) >> 24
    return _bucket_rows(doc_hashes % n_buckets, None, positions)


def _bucket_rows(
    buckets: np.ndarray, keys: np.ndarray | None, positions: Places
) -> pa.RecordBatch:
    buckets, order = np.divmod(
        np.sort(buckets << 32 | np.arange(len(buckets))), 1 << 32
    )
    bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(order))
    n_rows = len(bounds) - 1
    has_variants = positions.variants.any()
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "keys": (
                pa.nulls(n_rows, pa.list_(pa.int64()))
                if keys is None
                else lists_from_offsets(keys[order], bounds)
            ),
            "doc_ids": encode_byte_planes(positions.doc_ids[order], bounds),
            "variants": (
                encode_byte_planes(positions.variants[order], bounds)
                if has_variants
                else pa.nulls(n_rows, pa.binary())
            ),
            "starts": encode_byte_planes(positions.starts[order], bounds),
        }
    )


def _find_repeats_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Places]:
    """Yield the positions of windows that also occur in an earlier document.

    Only windows with each key's smallest id stay buffered, so a hot key uses no more memory than any other.
    """
    buffer, n_pending = [], 0

    def flush_duplicates() -> Places:
        keys, *columns = map(np.concatenate, zip(*buffer))
        positions = Places(*columns)
        order = np.argsort(keys)
        is_duplicate = _has_earlier_duplicate(keys[order], positions.doc_ids[order])
        earliest = order[~is_duplicate]
        buffer[:] = [(keys[earliest], *positions.take(earliest))]
        return positions.take(order[is_duplicate])

    for batch in batches:
        duplicates = batch.filter(batch["keys"].is_null())
        candidates = batch.filter(batch["keys"].is_valid())
        yield Places.of_rows(duplicates)
        buffer.append(
            (_flatten_column(candidates, "keys"), *Places.of_rows(candidates))
        )
        n_pending += len(buffer[-1][0])
        if n_pending >= BLOCK_WORDS:
            yield flush_duplicates()
            n_pending = 0
    if n_pending:
        yield flush_duplicates()


def _runs_per_text(repeats: pa.Table) -> pa.Table:
    doc_ids, variants, starts = Places.of_rows(
        *repeats.combine_chunks().to_batches()
    ).in_order()
    run_starts = np.flatnonzero(
        run_start_mask(doc_ids, variants, starts - np.arange(len(starts)))
    )
    run_ends = np.append(run_starts[1:], len(starts)) - 1
    text_starts = np.flatnonzero(
        run_start_mask(doc_ids[run_starts], variants[run_starts])
    )
    runs = lists_from_offsets(
        starts[np.column_stack([run_starts, run_ends]).ravel()],
        2 * np.append(text_starts, len(run_starts)),
    )
    return pa.table(
        {
            "doc_id": doc_ids[run_starts[text_starts]],
            "variant": variants[run_starts[text_starts]],
            "runs": runs,
        }
    )


def _flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _has_earlier_duplicate(sorted_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key also occurs in a document with a smaller id."""
    is_run_start = run_start_mask(sorted_keys)
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            is_run_start.cumsum() - 1
        ]
    )


def _removal_intervals(
    hashes: np.ndarray, runs: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the maximal word intervals covered by any occurrence of the windows in ``runs``."""
    keys = rolling_hashes(hashes, window, KEY_BASE)
    duplicate_keys = np.concatenate(
        [keys[first : last + 1] for first, last in runs.reshape(-1, 2)]
    )
    starts = np.flatnonzero(np.isin(keys, duplicate_keys))
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(group[0]), int(group[-1]) + window) for group in groups if len(group)]


def _remove_word_intervals(text: str, intervals: list[tuple[int, int]]) -> str:
    """Remove the words in ``intervals`` and the whitespace after each, then strip trailing whitespace."""
    word_offsets = [match.start() for match in re.finditer(WORD, text)] + [len(text)]
    bounds = [
        0,
        *(
            word_offsets[word_index]
            for interval in intervals
            for word_index in interval
        ),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).rstrip(" \t\n\v\f\r")
