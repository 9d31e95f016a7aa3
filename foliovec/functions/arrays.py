"""Vectorized conversions between Arrow vector columns and NumPy arrays inside Spark tasks.

A vector column is either `array<float>` or "packed": the same values as little-endian float32
bytes. Spark copies a packed vector in bulk instead of element by element, which makes it
several times cheaper to store and shuffle. Callers must filter out malformed rows first.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowColumn = pa.Array | pa.ChunkedArray

_FLOAT32_DTYPE = np.dtype("<f4")


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _is_packed(column: ArrowColumn) -> bool:
    return pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)


def _counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int32)


def to_rows(column: ArrowColumn, size: int) -> np.ndarray:
    """Stack a column's vectors, or the tokens of its matrices, into an (n, size) array."""
    values = _combine_chunks(column)
    if len(values) == 0:
        return np.empty((0, size), _FLOAT32_DTYPE)
    if _is_packed(values):
        _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [binary.offset, binary.offset + len(binary)]
        ]
        return np.frombuffer(data[start:end], _FLOAT32_DTYPE).reshape(-1, size)
    return pc.list_flatten(values, recursive=True).to_numpy().reshape(-1, size)


def token_counts(column: ArrowColumn, size: int) -> np.ndarray:
    """Return the number of tokens in each matrix of a column."""
    if _is_packed(column):
        return pc.binary_length(column).to_numpy() // (size * _FLOAT32_DTYPE.itemsize)
    return pc.list_value_length(column).to_numpy()


def mean_tokens(column: ArrowColumn, size: int) -> np.ndarray:
    """Mean-pool each token matrix in a column, in double precision."""
    counts = token_counts(column, size)
    sums = np.add.reduceat(
        to_rows(column, size), _counts_to_offsets(counts)[:-1], dtype=np.float64
    )
    return sums / counts[:, None]


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving zero rows unchanged."""
    rows = rows.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 0, norms, 1)[:, None]


def from_rows(rows: np.ndarray) -> pa.ListArray:
    """Convert an (n, size) array to a column of n lists."""
    return pa.ListArray.from_arrays(
        _counts_to_offsets(np.full(len(rows), rows.shape[1])), rows.ravel()
    )


def from_arrays(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of any shape to a column of flattened float32 lists."""
    values = np.concatenate(
        [np.empty(0, _FLOAT32_DTYPE), *arrays], axis=None, dtype=_FLOAT32_DTYPE
    )
    return pa.ListArray.from_arrays(
        _counts_to_offsets([array.size for array in arrays]), values
    )


def from_matrices(matrices: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert 2D arrays of any shape to a column of float32 token matrices."""
    counts = [len(matrix) for matrix in matrices]
    sizes = np.repeat(np.array([matrix.shape[1] for matrix in matrices], int), counts)
    tokens = pa.ListArray.from_arrays(
        _counts_to_offsets(sizes), from_arrays(matrices).values
    )
    return pa.ListArray.from_arrays(_counts_to_offsets(counts), tokens)


def pack(column: ArrowColumn, size: int) -> pa.BinaryArray:
    """Serialize a column of vectors or token matrices to packed float32 bytes."""
    is_nested = pa.types.is_list(column.type.value_type)
    counts = token_counts(column, size) if is_nested else np.ones(len(column), int)
    offsets = _counts_to_offsets(counts * size * _FLOAT32_DTYPE.itemsize)
    data = np.ascontiguousarray(to_rows(column, size), _FLOAT32_DTYPE).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(column), buffers)


def packed(column: str, size: int) -> Column:
    """Return an expression that packs a vector or token matrix column into bytes."""

    @F.arrow_udf("binary")
    def pack_floats(values: pa.Array) -> pa.Array:
        return pack(values, size)

    return pack_floats(column)


def group_row_indices(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group `table` by `keys` and collect each group's row indices in `row_list`."""
    indexed = table.select(keys).append_column(
        "row", pa.array(np.arange(table.num_rows))
    )
    return indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
