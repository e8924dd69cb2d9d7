"""Helpers for converting vectors between Arrow columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Compute about this many scores at a time, so that they fit in the CPU cache.
SCORES_PER_BLOCK = 1 << 19


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Stack dense vectors as matrix rows. All must be non-null and have the same dimension."""
    if not len(vectors):
        return np.empty((0, 0), np.float32)
    widths = pc.unique(pc.list_value_length(vectors))
    if len(widths) != 1 or widths.null_count:
        raise ValueError(f"vectors must have one width, got {widths.to_pylist()}")
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def dense_column(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow column of dense vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def sparse_column(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow column of sparse vectors."""
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1)).astype(np.int32)
    fields = (columns.astype(np.int32), matrix[rows, columns].astype(np.float32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, values) for values in fields],
        ["indices", "values"],
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, in double precision."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def unit_rows(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = row_norms(matrix)
    normalized = np.empty_like(matrix, dtype)
    return np.divide(matrix, np.where(norms > 0, norms, 1)[:, None], out=normalized)


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity of `left` and `right`, in double precision."""
    dot_products = np.einsum("ij,ij->i", left, right, dtype=np.float64)
    return dot_products / (row_norms(left) * row_norms(right))


def paired_cosines_at(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return `paired_cosines` for the given row indices, copying one small block at a time."""
    cosines = np.empty(len(left_rows))
    block_size = max(SCORES_PER_BLOCK // 8 // max(left.shape[1], 1), 1)
    for start in range(0, len(cosines), block_size):
        block = slice(start, start + block_size)
        cosines[block] = paired_cosines(
            left[left_rows[block]], right[right_rows[block]]
        )
    return cosines


def split_row_blocks(num_rows: int, num_columns: int) -> list[slice]:
    """Split rows into blocks of about `SCORES_PER_BLOCK` scores against `num_columns` vectors."""
    block_size = min(max(SCORES_PER_BLOCK // max(num_columns, 1), 32), 128)
    return [
        slice(start, min(start + block_size, num_rows))
        for start in range(0, num_rows, block_size)
    ]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total size exceeds `limit` by less than their last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))
