import numpy as np
import pytest

from acequia.llm.matrices import (
    CACHE_LINE_BYTES,
    allocate_aligned,
    put_rows,
    allocate_padded,
    scatter_sum,
)


def compute_reference_sums(rows, vectors):
    unique_rows, inverse_indices = np.unique(rows, return_inverse=True)
    totals = np.zeros((len(unique_rows), vectors.shape[1]))
    np.add.at(totals, inverse_indices, vectors)
    return unique_rows, totals.astype(np.float32)


@pytest.mark.parametrize("size", [1, 17, 1_000_000])
def test_allocate_aligned_starts_on_cache_line_boundary(size):
    vector = allocate_aligned(size, np.arange(size))
    assert vector.ctypes.data % CACHE_LINE_BYTES == 0 and np.array_equal(
        vector, np.arange(size)
    )


@pytest.mark.parametrize("width", [1, 16, 17, 4096])
def test_padded_row_stride_is_odd_number_of_cache_lines(width):
    array = allocate_padded((2, 3, width), np.dtype(np.float32))
    assert (
        array.shape == (2, 3, width)
        and array.strides[1] % (2 * CACHE_LINE_BYTES) == CACHE_LINE_BYTES
    )


@pytest.mark.parametrize("shape", [(5, 17), (5, 2, 3)])
@pytest.mark.parametrize("rows", [[], [4, 0]])
def test_put_rows_matches_indexed_assignment(shape, rows):
    actual = np.zeros(shape, np.float32)
    expected = np.zeros(shape, np.float32)
    rows = np.array(rows, int)
    expected[rows] = values = np.random.default_rng(0).normal(size=shape)[rows]
    put_rows(actual, rows, values)
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize("width", [16, 17])
@pytest.mark.parametrize(
    ("size", "choices", "step"),
    [(0, 1, 1), (1, 9, 1), (64, 1, 1), (64, 90, 1), (64, 90, 2**24)],
)
def test_scatter_sum_matches_double_precision_reference(width, size, choices, step):
    rng = np.random.default_rng(1)
    rows = step * rng.integers(0, choices, (3, size))
    values = rng.standard_normal((size, width), np.float32)
    factors = rng.standard_normal(rows.shape, np.float32)
    products = (factors[:, :, None] * values.astype(float)).reshape(-1, width)
    assert all(
        map(
            np.array_equal,
            scatter_sum(rows[0], values),
            compute_reference_sums(rows[0], values),
        )
    )
    assert all(
        map(
            np.array_equal,
            scatter_sum(rows, values, factors),
            compute_reference_sums(rows.ravel(), products),
        )
    )
