"""Helpers for processing Arrow string and list columns in blocks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BlockFunction = Callable[[pa.Array], pa.Array]


def map_blocks(
    factory: Callable[[], BlockFunction],
    column: Column,
    result_type: str,
    block_size: int,
) -> Column:
    """Apply a function to a non-null column, block by block. Each task calls ``factory`` to create the function."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for array in arrays:
            block_fn = block_fn or factory()
            for row_slice in iter_block_slices(array, block_size):
                yield block_fn(array[row_slice])
        release_memory()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for every use of its result.
    return F.arrow_udf(run, result_type).asNondeterministic()(column)


def release_memory() -> None:
    """Release unused memory after a task. Spark reuses the worker, so its allocators would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_block_slices(array: pa.Array, block_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``block_size`` bytes or list items. An oversized row gets its own slice."""
    row_offsets = offsets(array)
    start = 0
    while start < len(array):
        end = max(
            start + 1,
            int(np.searchsorted(row_offsets, row_offsets[start] + block_size, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def offsets(array: pa.Array) -> np.ndarray:
    """Return the row offsets of a string, binary or list array, rebased to 0 and including the end offset."""
    row_offsets = _stored_offsets(array).astype(np.int64)
    return row_offsets - row_offsets[0]


def content(array: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the bytes of all rows in a string or binary array."""
    row_offsets = _stored_offsets(array)
    return np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        row_offsets[0] : row_offsets[-1]
    ]


def binary_from_offsets(data: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` between consecutive ``row_offsets``."""
    buffers = [
        None,
        pa.py_buffer(row_offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers)


def lists_from_offsets(
    values: np.ndarray | pa.Array, row_offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``row_offsets``."""
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets``."""
    return lists_from_offsets(lists.flatten(), offsets(lists)[group_offsets])


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(row_offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def encode_byte_planes(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Like :func:`lists_from_offsets`, but store each row's integers as byte planes: first bytes, second bytes, etc.

    Integers of similar magnitude then form long runs of identical bytes, which compress very well in a shuffle.
    """
    data = np.empty(values.nbytes, np.uint8)
    width = values.itemsize
    for plane, indices in enumerate(_iter_plane_indices(row_offsets, width)):
        data[indices] = values.view(np.uint8)[plane::width]
    return binary_from_offsets(data, row_offsets * width).cast(pa.binary())


def decode_byte_planes(rows: pa.Array, dtype: type[np.integer]) -> np.ndarray:
    """Decode rows produced by :func:`encode_byte_planes` into a flat integer array."""
    data = content(rows)
    width = np.dtype(dtype).itemsize
    values = np.empty(len(data), np.uint8)
    for plane, indices in enumerate(_iter_plane_indices(offsets(rows) // width, width)):
        values[plane::width] = data[indices]
    return values.view(dtype)


def _iter_plane_indices(row_offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    sizes = np.diff(row_offsets)
    indices = np.repeat(row_offsets[:-1] * (width - 1), sizes) + np.arange(
        row_offsets[-1]
    )
    strides = np.repeat(sizes, sizes)
    for _ in range(width):
        yield indices
        indices += strides


def _stored_offsets(array: pa.Array) -> np.ndarray:
    dtype = array.type
    is_large = (
        pa.types.is_large_string(dtype)
        or pa.types.is_large_binary(dtype)
        or pa.types.is_large_list(dtype)
    )
    offset_dtype = np.dtype(np.int64 if is_large else np.int32)
    return np.frombuffer(
        array.buffers()[1],
        offset_dtype,
        len(array) + 1,
        array.offset * offset_dtype.itemsize,
    )
