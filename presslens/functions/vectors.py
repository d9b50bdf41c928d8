"""Arithmetic on ML vector columns, for which Spark SQL has no built-in expressions.

Inside a task an Arrow batch of vectors is viewed as a matrix, :class:`DenseRows` or
:class:`SparseRows`, with one row per vector.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from presslens.functions.batches import apply_in_chunks

SPARSE, DENSE = 0, 1
COMMON_COLUMN_SHARE = 0.04
# Approximate number of values per block of a sparse product, sized to fit in the CPU cache.
BLOCK_VALUES = 1 << 18


@dataclass(frozen=True)
class DenseRows:
    values: np.ndarray

    @property
    def width(self) -> int:
        return self.values.shape[1]

    def __len__(self) -> int:
        return len(self.values)

    def dense(self) -> np.ndarray:
        return self.values

    def take(self, rows: np.ndarray) -> "DenseRows":
        return DenseRows(self.values[rows])

    def columns(self, indices: np.ndarray) -> np.ndarray:
        return self.values[:, indices]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.values @ matrix

    def group_products(
        self, groups: np.ndarray, positions: np.ndarray, size: int
    ) -> np.ndarray:
        """Return pairwise dot products per group, indexed [group, position, position]. ``groups`` must be ascending."""
        stacked = np.zeros((groups[-1] + 1, size, self.width))
        stacked[groups, positions] = self.values
        return stacked @ stacked.mT

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return (self.values * weights).sum(axis=1)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.einsum("ij,i->j", self.values, row_weights)

    def squared_norms(self) -> np.ndarray:
        return (self.values**2).sum(axis=1)

    def group_sums(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        sums = np.zeros((n_groups, self.width))
        np.add.at(sums, groups, self.values)
        return sums

    def to_arrow(self) -> pa.Array:
        offsets = np.arange(len(self) + 1, dtype=np.int32) * self.width
        return _vector_structs(
            DENSE,
            pa.nulls(len(self), pa.int32()),
            pa.nulls(len(self), pa.list_(pa.int32())),
            pa.ListArray.from_arrays(offsets, self.values.ravel()),
        )


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``indices`` and ``values``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | None,
        height: int,
        width: int,
    ) -> "SparseRows":
        """Build a matrix from unordered COO entries, summing duplicates. Count entries if ``values`` is None."""
        flat_indices = rows.astype(np.int64) * width + columns
        if values is None:
            flat_indices, totals = np.unique(flat_indices, return_counts=True)
        else:
            flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
            totals = np.bincount(inverse, values)
        offsets = np.searchsorted(flat_indices, np.arange(height + 1) * width)
        return cls(offsets, flat_indices % max(width, 1), totals.astype(float), width)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.entry_rows(), entry_values, len(self)).astype(float)

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self), self.width), order="F")
        matrix[self.entry_rows(), self.indices] = self.values
        return matrix

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = np.concatenate([[0], lengths.cumsum()])
        entries = (self.offsets[rows] - offsets[:-1]).repeat(lengths) + np.arange(
            offsets[-1]
        )
        return SparseRows(
            offsets, self.indices[entries], self.values[entries], self.width
        )

    def filtered(self, mask: np.ndarray) -> "SparseRows":
        """Return the same rows with only the entries where ``mask`` is true."""
        entries = np.flatnonzero(mask)
        return SparseRows(
            np.searchsorted(entries, self.offsets),
            self.indices[entries],
            self.values[entries],
            self.width,
        )

    def columns(self, indices: np.ndarray) -> np.ndarray:
        col_map = np.full(self.width, len(indices))
        col_map[indices] = np.arange(len(indices))
        return SparseRows(
            self.offsets, col_map[self.indices], self.values, len(indices) + 1
        ).dense()[:, :-1]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of stored entries."""
        matrix = np.ascontiguousarray(matrix)
        lengths = np.diff(self.offsets)
        values = self.values.astype(matrix.dtype)
        product = np.zeros((len(self), matrix.shape[1]), matrix.dtype)
        order = np.argsort(lengths)
        block_ids = lengths[order].cumsum() * matrix.shape[1] // BLOCK_VALUES
        for rows in np.split(
            order, np.flatnonzero(np.diff(lengths[order]) | np.diff(block_ids)) + 1
        ):
            entries = self.offsets[rows, None] + np.arange(lengths[rows[0]])
            product[rows] = (values[entries][:, None] @ matrix[self.indices[entries]])[
                :, 0
            ]
        return product

    def transposed(self) -> "SparseRows":
        return SparseRows.from_entries(
            self.indices, self.entry_rows(), self.values, self.width, len(self)
        )

    def group_products(
        self, groups: np.ndarray, positions: np.ndarray, size: int
    ) -> np.ndarray:
        """See :meth:`DenseRows.group_products`. Sorting makes entries with the same group and column adjacent."""
        products = np.zeros((groups[-1] + 1, size, size))
        keys = groups[self.entry_rows()] * self.width + self.indices
        order = np.argsort(keys, kind="stable")
        keys = np.append(keys[order], -1)
        rows = self.entry_rows()[order]
        values = self.values[order]
        left = np.arange(len(order))
        for step in range(1, size):
            left = left[keys[left] == keys[left + step]]
            flat_indices = (
                groups[rows[left]] * size + positions[rows[left]]
            ) * size + positions[rows[left + step]]
            np.add.at(
                products.ravel(), flat_indices, values[left] * values[left + step]
            )
        products = products + products.mT
        products[groups, positions, positions] = self.squared_norms()
        return products

    def products(self, other: "SparseRows") -> np.ndarray:
        """Return the dot product of each row with each row of ``other``.

        Frequently populated columns use dense matrix multiplication; the rest are multiplied entry by entry.
        """
        column_nnz = np.bincount(other.indices, minlength=self.width)
        column_order = np.argsort(other.indices, kind="stable")
        column_starts = column_nnz.cumsum() - column_nnz
        common_columns = np.flatnonzero(column_nnz > COMMON_COLUMN_SHARE * len(other))
        products = self.columns(common_columns) @ other.columns(common_columns).T
        column_nnz[common_columns] = 0
        match_counts = column_nnz[self.indices]
        left = np.repeat(np.arange(len(match_counts)), match_counts)
        match_offsets = (
            np.arange(len(left)) - (match_counts.cumsum() - match_counts)[left]
        )
        right = column_order[column_starts[self.indices[left]] + match_offsets]
        flat_indices = self.entry_rows()[left] * len(other) + other.entry_rows()[right]
        sparse_products = np.bincount(
            flat_indices, self.values[left] * other.values[right], products.size
        )
        return products + sparse_products.reshape(products.shape)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            self.values * weights.take(self.indices), self.offsets[nonempty_rows]
        )
        return sums

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.indices,
            self.values * row_weights.repeat(np.diff(self.offsets)),
            self.width,
        )

    def squared_norms(self) -> np.ndarray:
        return self.row_sums(self.values**2)

    def group_sums(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        sums = np.zeros((n_groups, self.width))
        np.add.at(sums, (groups[self.entry_rows()], self.indices), self.values)
        return sums

    def to_arrow(self) -> pa.Array:
        offsets = self.offsets.astype(np.int32)
        return _vector_structs(
            SPARSE,
            pa.array(np.full(len(self), self.width, np.int32)),
            pa.ListArray.from_arrays(offsets, self.indices.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, self.values),
        )


Rows = DenseRows | SparseRows


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> Rows:
    """View a non-empty batch of same-sized vectors, all dense or all sparse, as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    vector_types, sizes, indices, values = vectors.flatten()
    if len(vector_types.unique()) != 1:
        raise ValueError(
            "a vector column must be all dense or all sparse, without nulls"
        )
    entries = values.flatten().to_numpy()
    if vector_types[0].as_py() == DENSE:
        return DenseRows(entries.reshape(len(vectors), len(entries) // len(vectors)))
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(values).to_numpy())])
    return SparseRows(offsets, indices.flatten().to_numpy(), entries, sizes[0].as_py())


def stored_lengths(vectors: pa.Array) -> pa.Array:
    """Return the number of stored values in each vector."""
    return pc.list_value_length(vectors.field("values"))


def dot(vector: Column | str, weights: np.ndarray) -> Column:
    """Return the dot product of each vector with fixed weights."""

    def dot_chunk(vectors: pa.Array) -> pa.Array:
        return pa.array(as_matrix(vectors).dot(weights))

    def dot_weights(vectors: pa.Array) -> pa.Array:
        return apply_in_chunks(
            dot_chunk, vectors, stored_lengths(vectors), BLOCK_VALUES
        )

    return F.arrow_udf(dot_weights, DoubleType())(vector)


def map_vectors(
    vector: Column | str, transform: Callable[[Rows], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix ``transform`` to each batch of vectors, returning dense vectors."""

    def map_rows(vectors: pa.Array) -> pa.Array:
        return DenseRows(transform(as_matrix(vectors))).to_arrow()

    return F.arrow_udf(map_rows, VectorUDT())(vector)


def project(vector: Column | str, directions: np.ndarray) -> Column:
    """Project each vector onto the columns of ``directions``."""
    return map_vectors(vector, lambda rows: rows.times(directions))


def select_indices(vector: Column | str, indices: np.ndarray) -> Column:
    """Slice each vector to the given ``indices``, which must be distinct. Sparse vectors stay sparse."""

    def slice_vectors(vectors: pa.Array) -> pa.Array:
        rows = as_matrix(vectors)
        if isinstance(rows, DenseRows):
            return DenseRows(rows.columns(indices)).to_arrow()
        col_map = np.full(rows.width, -1)
        col_map[indices] = np.arange(len(indices))
        subset = rows.filtered(col_map[rows.indices] >= 0)
        sliced = SparseRows.from_entries(
            subset.entry_rows(),
            col_map[subset.indices],
            subset.values,
            len(rows),
            len(indices),
        )
        return sliced.to_arrow()

    return F.arrow_udf(slice_vectors, VectorUDT())(vector)


def one_hot_vector(index: Column, width: int) -> Column:
    """Return a sparse vector that is 1 at ``index`` and 0 elsewhere."""

    def encode_one_hot(indices: pa.Array) -> pa.Array:
        n = len(indices)
        return SparseRows(
            np.arange(n + 1), indices.to_numpy(), np.ones(n), width
        ).to_arrow()

    return F.arrow_udf(encode_one_hot, VectorUDT())(index)


def drop_vector_columns(vector: Column | str, columns: range) -> Column:
    """Drop a range of columns from each sparse vector."""

    def drop_columns(vectors: pa.Array) -> pa.Array:
        rows = as_matrix(vectors)
        retained = np.flatnonzero(
            (rows.indices < columns.start) | (rows.indices >= columns.stop)
        )
        indices = rows.indices[retained] - len(columns) * (
            rows.indices[retained] >= columns.stop
        )
        offsets = np.searchsorted(retained, rows.offsets)
        return SparseRows(
            offsets, indices, rows.values[retained], rows.width - len(columns)
        ).to_arrow()

    return F.arrow_udf(drop_columns, VectorUDT())(vector)


def interpolate(
    start: Column | str, end: Column | str, fraction: Column | str
) -> Column:
    """Interpolate linearly: ``start + fraction * (end - start)``. Sparse vectors stay sparse."""
    return F.arrow_udf(_interpolate, VectorUDT())(start, end, fraction)


def concat_vectors(*vectors: Column) -> Column:
    """Concatenate sparse vectors in the given order."""
    return (
        vectors[0]
        if len(vectors) == 1
        else F.arrow_udf(_concat_vectors, VectorUDT())(*vectors)
    )


def _concat_vectors(*batches: pa.Array) -> pa.Array:
    blocks = [as_matrix(batch) for batch in batches]
    *starts, width = np.cumsum([0] + [block.width for block in blocks])
    return SparseRows.from_entries(
        np.concatenate([block.entry_rows() for block in blocks]),
        np.concatenate([block.indices + start for block, start in zip(blocks, starts)]),
        np.concatenate([block.values for block in blocks]),
        len(blocks[0]),
        width,
    ).to_arrow()


def _interpolate(starts: pa.Array, ends: pa.Array, gaps: pa.Array) -> pa.Array:
    start = as_matrix(starts)
    end = as_matrix(ends)
    fraction = gaps.to_numpy()
    if isinstance(start, DenseRows):
        return DenseRows(
            start.values + fraction[:, None] * (end.values - start.values)
        ).to_arrow()
    start_rows = start.entry_rows()
    end_rows = end.entry_rows()
    return SparseRows.from_entries(
        np.concatenate([start_rows, end_rows]),
        np.concatenate([start.indices, end.indices]),
        np.concatenate(
            [start.values * (1 - fraction[start_rows]), end.values * fraction[end_rows]]
        ),
        len(start),
        start.width,
    ).to_arrow()


def _vector_structs(
    vector_type: int, sizes: pa.Array, indices: pa.Array, values: pa.Array
) -> pa.Array:
    vector_types = pa.array(np.full(len(values), vector_type, np.int8))
    return pa.StructArray.from_arrays(
        [vector_types, sizes, indices, values], VectorUDT.sqlType().names
    )
