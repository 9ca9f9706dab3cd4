"""Exact inner products of integer vectors using Strassen's matrix multiplication algorithm (1969)."""

from __future__ import annotations

import numpy as np

BASE_CASE_SIZE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, base_case_size: int = BASE_CASE_SIZE
) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices, halving all dimensions until one is at most ``base_case_size``.

    Odd dimensions are zero-padded. Only integer arithmetic is used, so overflow in intermediate sums cancels out
    modulo 2**64: every result that fits in 64 bits is exact.
    """
    if min(*left.shape, len(right)) <= base_case_size:
        return np.einsum("ik,jk->ij", left, right)

    def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return inner_products(a, b, base_case_size)

    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        : len(left), : len(right)
    ]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    num_rows, num_cols = matrix.shape
    if num_rows % 2 or num_cols % 2:
        return _split_quadrants(np.pad(matrix, ((0, num_rows % 2), (0, num_cols % 2))))
    upper = matrix[: num_rows // 2]
    lower = matrix[num_rows // 2 :]
    mid_col = num_cols // 2
    return (
        upper[:, :mid_col],
        upper[:, mid_col:],
        lower[:, :mid_col],
        lower[:, mid_col:],
    )
