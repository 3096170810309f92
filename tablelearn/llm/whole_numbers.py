"""Exact integer arithmetic on vectors, at the speed of floating-point matrix products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa


def whole_vectors(column: pa.Array | pa.ChunkedArray, width: int, factor: int) -> np.ndarray:
    """Rows of floor(factor * x) for an Arrow list column whose lists all hold ``width`` numbers.

    Raises ValueError where squared distances could leave 64 bits.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([np.zeros(0), *(x.flatten().to_numpy(zero_copy_only=False) for x in chunks)])
    scaled = np.floor(factor * flat)
    if scaled.size and np.abs(scaled).max() > math.isqrt(2**61 // width):
        raise ValueError(f"a vector component is too large: {width} numbers times {factor} leave 64-bit integers")
    return scaled.astype(np.int64).reshape(len(column), width)


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 parts with x = sum of part[i] * 2**(bits * i), none above 2**bits in size."""
    parts = []
    while x.size and max(-int(x.min()), int(x.max())) > 1 << bits:
        parts.append((x & ((1 << bits) - 1)).astype(float))
        x = x >> bits
    return [*parts, x.astype(float)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T`` of int64 matrices whose result fits in int64.

    The integers are cut into limbs so short that every float64 product sum
    stays within 2**53; the parts are put together in int64, where overflow on
    the way cancels out.
    """
    bits = (53 - max(a.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total
