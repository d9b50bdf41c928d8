"""Process Arrow batches in chunks to keep worker memory usage independent of text length."""

import tempfile
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_CHUNK_BYTES = 1 << 20


def iter_chunks(rows: pa.Array, sizes: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield contiguous slices of rows whose ``sizes`` sum to about ``chunk_size``. Rows are never split."""
    boundaries = (
        np.flatnonzero(np.diff(sizes.fill_null(0).to_numpy().cumsum() // chunk_size))
        + 1
    )
    for start, end in pairwise([0, *boundaries, len(rows)]):
        yield rows[start:end]


def spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spool all of a task's input batches to a temporary file before yielding them.

    A worker that writes a large result while unread input fills its socket can stall until the connection times out.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with tempfile.TemporaryFile() as spool_file:
        with pa.ipc.new_stream(spool_file, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        del first_batch, batch
        spool_file.seek(0)
        yield from pa.ipc.open_stream(spool_file)


def release_memory() -> None:
    """Release unused Arrow pool memory, which idle Spark workers would otherwise retain."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    rows: pa.Array,
    sizes: pa.Array,
    chunk_size: int,
) -> pa.Array:
    """Apply a row-wise function to each chunk from :func:`iter_chunks` and concatenate the results."""
    result = pa.concat_arrays(list(map(function, iter_chunks(rows, sizes, chunk_size))))
    release_memory()
    return result


def texts_in_parts(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    return apply_in_chunks(function, texts, pc.binary_length(texts), TEXT_CHUNK_BYTES)
