"""Data distribution helpers: repartitioning, size-checked broadcasts and salting."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from presslens.sources.storage import materialize

# A table within both of these limits is considered small and is safe to broadcast.
MAX_SMALL_ROWS = 1_000_000
MAX_SMALL_BYTES = 64 << 20

MAX_CONCURRENT_JOBS = 8

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 750_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_batch_lock = Lock()
_previous_batch_sizes: dict[SparkSession, list[str | None]] = {}


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Spark divides such files into one split per core, but a Parquet row group is read by a single task, so
    most splits may be empty. An input with enough partitions or files is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_parallelism = (
        df.rdd.getNumPartitions() >= 2 * cores or len(df.inputFiles()) >= cores
    )
    return df if has_enough_parallelism else df.repartition(cores, *key)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers in small Arrow batches within this context, restoring the setting on exit.

    Use this for steps whose output is about as large as their input. Output that fits in the socket buffer lets the
    worker keep reading. Larger output blocks the worker while input accumulates, which can stall the TCP connection.
    """
    with _batch_lock:
        # Contexts may overlap across threads. Each saves the original value, and the last to exit restores it.
        saved_values = _previous_batch_sizes.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(BATCH_SETTING, None)
        )
        spark.conf.set(BATCH_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        with _batch_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _previous_batch_sizes[spark]
                spark.conf.unset(BATCH_SETTING)
                if original_value is not None:
                    spark.conf.set(BATCH_SETTING, original_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions in this session."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Check whether a table is within the size limits. Only its row and byte counts are collected to the driver."""
    row_bytes = sum(
        _estimate_byte_size(df[field.name], field.dataType) for field in df.schema
    )
    n_rows, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_SMALL_ROWS and (total_bytes or 0) <= MAX_SMALL_BYTES


def collect_if_small(df: DataFrame, stored: bool = False) -> pa.Table | None:
    """Collect a table to the driver, or return None if it exceeds the size limits.

    The size is checked before any rows are collected. Unless already ``stored``, the table is
    materialised first so that it is computed only once.
    """
    df = df if stored else materialize(df)
    return df.toArrow() if is_small(df) else None


def collect_small(df: DataFrame, description: str, stored: bool = False) -> pa.Table:
    """Collect a table that is expected to be small, such as a word list. Raise ValueError if it is not."""
    table = collect_if_small(df, stored)
    if table is None:
        raise ValueError(
            f"{description} exceeds {MAX_SMALL_ROWS} rows or {MAX_SMALL_BYTES} bytes"
        )
    return table


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it is small. Otherwise the join shuffles."""
    materialized = materialize(df)
    return F.broadcast(materialized) if is_small(materialized) else materialized


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``rows``, whose join keys may be skewed, with ``lookup``, which has one row per key.

    Rows are salted with a hash of ``salt_cols``, and each lookup row is replicated only for the salts
    that occur with its key. ``rows`` is read twice.
    """
    salted = _with_salt(rows, salt_cols, shuffle_partitions(rows.sparkSession))
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"], "left").drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    stored: bool = False,
) -> DataFrame:
    """Like :func:`salted_lookup`, but broadcast the lookup table if it is small, to avoid shuffling ``rows``.

    The lookup table is materialised first unless it is already ``stored``.
    """
    lookup = lookup if stored else materialize(lookup)
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(on), "left")
    return salted_lookup(rows, lookup, on, salt_cols)


def with_group_minimum(
    rows: DataFrame, group_col: str, value_col: str, name: str, n_salts: int
) -> DataFrame:
    """Add the per-group minimum of ``value_col`` as ``name``, salting each group into ``n_salts`` buckets.

    Use a single salt only if all rows would fit in one task. ``group_col`` must not contain nulls.
    """
    group_window = Window.partitionBy(group_col)
    if n_salts == 1:
        return rows.withColumn(name, F.min(value_col).over(group_window))
    # Repartition once so that the aggregation and the join reuse the same shuffle.
    salted = _with_salt(rows, [value_col], n_salts).repartition(group_col, "_salt")
    minima = salted.groupBy(group_col, "_salt").agg(F.min(value_col).alias(name))
    minima = minima.withColumn(name, F.min(name).over(group_window))
    return salted.join(minima, [group_col, "_salt"]).select(*rows.columns, name)


def flag_matches(
    rows: DataFrame, reference: DataFrame, on: str, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's ``on`` value occurs in ``reference``.

    Either side may be skewed. Both sides are deduplicated before matching, and the results are joined
    back to the rows with a salt derived from the unique ``key``.
    """
    values = reference.select(on).distinct().withColumn(flag_col, F.lit(True))
    return salted_lookup(rows, values, [on], [key]).select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, since a single iterative fit leaves executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _with_salt(rows: DataFrame, salt_cols: Sequence[str], n_salts: int) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))


def _estimate_byte_size(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    match kind:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case ArrayType(elementType=element_type):
            data_bytes = F.aggregate(
                value,
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + _estimate_byte_size(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            keys = F.map_keys(value)
            values = F.map_values(value)
            data_bytes = _estimate_byte_size(
                keys, ArrayType(key_type)
            ) + _estimate_byte_size(values, ArrayType(value_type))
        case StructType():
            data_bytes = sum(
                _estimate_byte_size(value[field.name], field.dataType) for field in kind
            )
        case UserDefinedType():
            data_bytes = _estimate_byte_size(F.unwrap_udt(value), kind.sqlType())
        case _:
            data_bytes = F.lit(0)
    return F.coalesce(data_bytes, F.lit(0)).cast("bigint") + 8
