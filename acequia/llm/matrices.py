"""Memory layouts and row operations for network matrices. Results match the naive NumPy equivalents but are faster."""

from __future__ import annotations

import numpy as np

CACHE_LINE_BYTES = 64


def allocate_aligned(size: int, values: np.ndarray | float) -> np.ndarray:
    """Return a cache-line-aligned float32 vector of ``values``, so a 16-element row spans one line instead of two."""
    buffer = np.empty(size + CACHE_LINE_BYTES, np.float32)
    vector = buffer[-buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize :][:size]
    vector[:] = values
    return vector


def allocate_padded(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array whose row stride is an odd number of cache lines.

    Power-of-two strides cause cache conflict misses.
    """
    items_per_line = CACHE_LINE_BYTES // dtype.itemsize
    lines_per_row = -(-shape[-1] // items_per_line) | 1
    return np.empty((*shape[:-1], lines_per_row * items_per_line), dtype)[
        ..., : shape[-1]
    ]


def put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values`` for a contiguous table, copying each row as a single block."""
    if len(rows):
        row_dtype = f"V{table[0].nbytes}"
        table.reshape(-1).view(row_dtype).put(
            rows, values.astype(table.dtype, copy=False).reshape(-1).view(row_dtype)
        )


def _argsort_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``rows`` and a mask of group starts in sorted order, with a trailing True sentinel."""
    # Packing each position into the low bits of its key and sorting is faster than argsort.
    index_bits = len(rows).bit_length()
    key_dtype = (
        np.uint32
        if int(rows.max(initial=0)).bit_length() + index_bits <= 32
        else np.int64
    )
    keys = rows.astype(key_dtype) << index_bits | np.arange(len(rows), dtype=key_dtype)
    keys.sort()
    is_start = np.ones(len(rows) + 1, bool)
    is_start[1:-1] = (keys[1:] ^ keys[:-1]) >= (1 << index_bits)
    return keys & ((1 << index_bits) - 1), is_start


def scatter_sum(
    rows: np.ndarray, values: np.ndarray, factors: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``rows`` and the sum of the vectors for each, accumulated in float64.

    ``values[i]`` is added to ``rows[i]``. With ``factors``, ``factors[j, i] * values[i]`` is added to ``rows[j, i]``.
    """

    def gather_terms(indices: np.ndarray, dtype: np.dtype) -> np.ndarray:
        if factors is None:
            return values.take(indices, axis=0).astype(dtype, copy=False)
        vectors = values.astype(dtype, copy=False).take(
            indices % max(len(values), 1), axis=0
        )
        return np.einsum(
            "t,th->th", factors.take(indices).astype(dtype, copy=False), vectors
        )

    order, is_start = _argsort_groups(rows.ravel())
    starts = np.flatnonzero(is_start)
    first_idx = order.take(starts[:-1])
    sums = gather_terms(first_idx, values.dtype)

    # Most rows occur once, so only duplicates are accumulated. A complex128 view adds two columns at a time.
    dup_idx = np.flatnonzero(~(is_start[:-1] & is_start[1:]))
    dup_groups = np.flatnonzero(np.diff(starts) > 1)
    dup_terms = gather_terms(order.take(dup_idx), np.float64).view(
        np.float64 if values.shape[1] % 2 else np.complex128
    )
    dup_sums = np.zeros((len(dup_groups), dup_terms.shape[1]), dup_terms.dtype)
    flat_idx = (
        np.arange(dup_sums.size)
        .reshape(dup_sums.shape)
        .take(np.cumsum(is_start.take(dup_idx)) - 1, axis=0)
    )
    np.add.at(dup_sums.ravel(), flat_idx.ravel(), dup_terms.ravel())
    put_rows(sums, dup_groups, dup_sums.view(np.float64))
    return rows.take(first_idx).astype(np.intp), sums
