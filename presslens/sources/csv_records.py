"""Split multiline CSV files into records, reading large files in parallel.

Spark's CSV reader assigns a multiline file to a single task, because a task cannot know whether its split
starts inside a quoted field. This module first scans each split of a large file under both assumptions.
Chaining the small per-split summaries in file order then gives the actual start state of every split.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslens.sources.lines import SIZE_DELTAS_WITHOUT_FINAL_NEWLINE, read_lines

_IN_QUOTES = r'(?:[^"]|"")*'
_UNQUOTED_TO_COMMA = r'(?:[^",][^,]*)?,'
_FIELDS_THEN_QUOTE = rf'(?:(?:"{_IN_QUOTES}")?{_UNQUOTED_TO_COMMA})*"'
# Match lines that end inside quotes. The first pattern assumes the line starts outside quotes, the second inside.
_UNCLOSED_QUOTE_PATTERNS = (
    rf"^{_FIELDS_THEN_QUOTE}{_IN_QUOTES}$",
    rf'^(?:{_IN_QUOTES}"{_UNQUOTED_TO_COMMA}{_FIELDS_THEN_QUOTE})?{_IN_QUOTES}$',
)

_SPLIT_SUMMARY_SCHEMA = (
    "file string, size bigint, start bigint, length bigint, "
    "n_bytes bigint, ends_inside array<boolean>, n_records array<bigint>"
)
_FRAGMENT_SCHEMA = (
    "file string, split bigint, record_no bigint, text binary, is_whole boolean"
)


class FileSplit(NamedTuple):
    file: str
    size: int
    start: int
    length: int


class SplitStartState(NamedTuple):
    """Parser state at the start of a split. The defaults describe an unsplit file."""

    inside_quotes: bool = False
    n_records: int = 0
    n_bytes: int = 0
    is_last: bool = True


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per record with its ``file`` URI, zero-based ``record_no`` and binary ``text``.

    Unquoted line feeds terminate records, empty lines are skipped, and an unclosed quote runs to end of file.
    Only records that cross a split boundary are shuffled.
    """
    lines = read_lines(spark, input_dir)
    is_large = F.col("size") > _min_split_bytes(spark)
    records = (
        lines.filter(~is_large)
        .mapInArrow(_extract_fragments, _FRAGMENT_SCHEMA)
        .select("file", "record_no", "text")
    )
    # Split boundaries depend on the set of files in a scan, so always scan the large files separately.
    large_file_lines = lines.filter(is_large)
    # Safe to collect: there is one row per split, and the driver already holds the list of splits.
    start_states = _resolve_start_states(
        large_file_lines.mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect()
    )
    fragments = large_file_lines.mapInArrow(
        partial(_extract_fragments, beginnings=start_states), _FRAGMENT_SCHEMA
    )
    if start_states:
        records = records.union(fragments.filter("is_whole").select(*records.columns))
    if any(state.inside_quotes for state in start_states.values()):
        reassembled_text = F.expr("listagg(text) WITHIN GROUP (ORDER BY split)")
        records = records.union(
            fragments.filter(~F.col("is_whole"))
            .groupBy("file", "record_no")
            .agg(reassembled_text)
        )
    return records


def _min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark never splits a file."""

    def get_conf_bytes(key: str) -> int:
        number, unit = re.match(
            r"(\d+)([kmgt]?)", spark.conf.get(f"spark.sql.files.{key}").lower()
        ).groups()
        return int(number) << 10 * " kmgt".index(unit)

    return min(get_conf_bytes("maxPartitionBytes"), get_conf_bytes("openCostInBytes"))


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[FileSplit, pa.Array]]:
        for batch in batches:
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            split_starts = batch["split"].to_numpy()
            bounds = [
                0,
                *np.flatnonzero(np.diff(file_ids) | np.diff(split_starts)) + 1,
                len(batch),
            ]
            for start, end in zip(bounds, bounds[1:]):
                split = FileSplit(
                    *(
                        batch[name][start].as_py()
                        for name in ("file", "size", "split", "split_length")
                    )
                )
                yield split, batch["line"][start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _scan_record_boundaries(
    lines: pa.Array, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return a mask of the lines in records, a mask of which of those end one, and the final quote state."""
    transitions = zip(
        *(
            pc.match_substring_regex(lines, pattern).to_pylist()
            for pattern in _UNCLOSED_QUOTE_PATTERNS
        )
    )
    states = np.fromiter(
        accumulate(
            transitions, lambda state, transition: transition[state], initial=in_quotes
        ),
        bool,
    )
    in_record = states[:-1] | (pc.binary_length(lines).to_numpy() > 0)
    return in_record, ~states[1:][in_record], bool(states[-1])


def _n_bytes(lines: pa.Array) -> int:
    return lines.total_values_length + len(lines)


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        n_bytes = 0
        in_quotes = [False, True]
        n_records = [0, 0]
        for lines in chunks:
            n_bytes += _n_bytes(lines)
            for assumed_state in (False, True):
                _, ends_record, in_quotes[assumed_state] = _scan_record_boundaries(
                    lines, in_quotes[assumed_state]
                )
                n_records[assumed_state] += int(ends_record.sum())
        summary = {"n_bytes": n_bytes, "ends_inside": in_quotes, "n_records": n_records}
        yield pa.RecordBatch.from_pylist([split._asdict() | summary])


def _resolve_start_states(
    summaries: Iterable[tuple],
) -> dict[FileSplit, SplitStartState]:
    start_states = {}
    for _, group in groupby(sorted(summaries), itemgetter(0)):
        splits = list(group)
        in_quotes = False
        n_records = 0
        n_bytes = 0
        for row in splits:
            start_states[FileSplit(*row[:4])] = SplitStartState(
                in_quotes, n_records, n_bytes, row is splits[-1]
            )
            n_records = n_records + row.n_records[in_quotes]
            n_bytes = n_bytes + row.n_bytes
            in_quotes = row.ends_inside[in_quotes]
    return start_states


def _extract_fragments(
    batches: Iterator[pa.RecordBatch],
    beginnings: dict[FileSplit, SplitStartState] | None = None,
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        if beginnings and split not in beginnings:
            raise RuntimeError(
                "the files were split anew between two scans; set spark.sql.files.minPartitionNum"
            )
        yield from _extract_split_fragments(
            split, chunks, beginnings[split] if beginnings else SplitStartState()
        )


def _extract_split_fragments(
    split: FileSplit, chunks: Iterator[pa.Array], start_state: SplitStartState
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        texts: pa.Array, first_record_no: int, is_terminated: bool
    ) -> pa.RecordBatch:
        record_numbers = first_record_no + np.arange(len(texts))
        return pa.record_batch(
            {
                "file": pa.repeat(split.file, len(texts)),
                "split": np.full(len(texts), split.start),
                "record_no": record_numbers,
                "text": texts,
                "is_whole": is_terminated
                & (record_numbers >= start_state.n_records + start_state.inside_quotes),
            }
        )

    in_quotes, n_records, n_bytes, is_last = start_state
    pending = pa.array([], pa.binary())
    for lines in chunks:
        in_record, ends_record, in_quotes = _scan_record_boundaries(lines, in_quotes)
        offsets = np.append(0, len(pending) + 1 + np.flatnonzero(ends_record)).astype(
            np.int32
        )
        buffer = pa.concat_arrays([pending, lines.filter(in_record)])
        yield build_batch(
            pc.binary_join(pa.ListArray.from_arrays(offsets, buffer), b"\n"),
            n_records,
            True,
        )
        pending = buffer[offsets[-1] :]
        n_records = n_records + len(offsets) - 1
        n_bytes = n_bytes + _n_bytes(lines)
    if len(pending):
        lacks_newline = (
            is_last and split.size - n_bytes in SIZE_DELTAS_WITHOUT_FINAL_NEWLINE
        )
        yield build_batch(
            pa.array([b"\n".join(pending.to_pylist()) + b"\n" * (not lacks_newline)]),
            n_records,
            is_last,
        )
