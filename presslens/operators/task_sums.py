"""Element-wise sums of per-partition arrays, used as the reduce step of iterative numerical jobs."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

# Arrays are split into this many slices, which are summed in parallel.
REDUCE_SLICES = 64
# With at most this many tasks, arrays are reduced directly on the driver to avoid a shuffle.
MAX_DIRECT_TASKS = 3


def sum_over_partitions(
    df: DataFrame, partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_func`` to each partition and return the flattened sum of its equal-sized arrays.

    The arrays are summed in a shuffle, so only the total reaches the driver, regardless of task count.
    Empty input returns an empty array.
    """

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = np.array_split(
            np.asarray(partition_func(batches), float).ravel(), REDUCE_SLICES
        )
        for slice_id, values in enumerate(slices):
            yield pa.record_batch({"slab": [slice_id], "values": [values.tobytes()]})

    def sum_slices(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(values.as_buffer())
            for batch in batches
            for values in batch["values"]
        )
        yield pa.record_batch({"slab": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "slab bigint, values binary"
    slice_sums = (
        df.mapInArrow(compute_slices, schema)
        .groupBy("slab")
        .applyInArrow(sum_slices, schema)
        .toArrow()
    )
    return np.frombuffer(b"".join(slice_sums.sort_by("slab")["values"].to_pylist()))


def sum_arrays(arrays: RDD[np.ndarray]) -> np.ndarray:
    """Sum a non-empty RDD of same-shaped arrays like :func:`sum_over_partitions`, but preserve their shape."""
    n_partitions = arrays.getNumPartitions()
    if n_partitions <= MAX_DIRECT_TASKS:
        return arrays.reduce(np.add)
    n_slices = math.isqrt(n_partitions)

    def compute_slices(
        partition_id: int, partition: Iterator[np.ndarray]
    ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        if np.ndim(total := sum(partition)):
            for slice_id, values in enumerate(np.array_split(total, n_slices, axis=-1)):
                yield slice_id, (partition_id, values)

    def sum_slices(slices: Iterable[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        # Sum in partition order so that floating-point rounding, and therefore model fitting, is deterministic.
        return [sum(values for _, values in sorted(slices, key=lambda pair: pair[0]))]

    slice_sums = (
        arrays.mapPartitionsWithIndex(compute_slices)
        .partitionBy(n_slices, int)
        .values()
        .mapPartitions(sum_slices)
    )
    return np.concatenate(slice_sums.filter(np.ndim).collect(), axis=-1)
