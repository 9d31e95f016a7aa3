"""Strassen multiplication for int64 matrices, using seven half-size products instead of eight.

It uses only addition, subtraction and multiplication modulo 2^64, so every result entry that fits
in 64 bits is exact, even if an intermediate sum overflows.
"""

import numpy as np

LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Multiply matrices of any shape, recursing until the inner dimension is <= `leaf_size`."""
    (num_rows, inner_dim), num_cols = left.shape, right.shape[1]
    if inner_dim <= leaf_size or min(num_rows, num_cols) < 2:
        return np.einsum("ik,kj->ij", left, right)

    a11, a12, a21, a22 = _split_quadrants(_pad_to_even(left))
    b11, b12, b21, b22 = _split_quadrants(_pad_to_even(right))
    m1 = multiply(a11 + a22, b11 + b22, leaf_size)
    m2 = multiply(a21 + a22, b11, leaf_size)
    m3 = multiply(a11, b12 - b22, leaf_size)
    m4 = multiply(a22, b21 - b11, leaf_size)
    m5 = multiply(a11 + a12, b22, leaf_size)
    m6 = multiply(a21 - a11, b11 + b12, leaf_size)
    m7 = multiply(a12 - a22, b21 + b22, leaf_size)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[:num_rows, :num_cols]


def _pad_to_even(matrix: np.ndarray) -> np.ndarray:
    """Zero-pad the matrix so that both dimensions are even."""
    padding = [(0, dim % 2) for dim in matrix.shape]
    return np.pad(matrix, padding) if (0, 1) in padding else matrix


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = len(matrix) // 2
    mid_col = matrix.shape[1] // 2
    top, bottom = matrix[:mid_row], matrix[mid_row:]
    return top[:, :mid_col], top[:, mid_col:], bottom[:, :mid_col], bottom[:, mid_col:]
