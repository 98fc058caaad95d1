"""Vectors as NumPy matrices inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemflow.functions.vectors import DECIMALS

ROUNDING_SCALE = 10.0**DECIMALS
# Intermediate matrices are cut to about this many numbers.
MAX_MATRIX_ELEMENTS = 1 << 18


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix with one row each."""
    numbers = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return numbers.reshape(len(vectors), len(numbers) // max(len(vectors), 1))


def chunk_slices(length: int, size: int) -> Iterator[slice]:
    """Consecutive slices of at most `size` that cover `length`."""
    step = max(size, 1)
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """The squared length of each row, in double precision."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def relative_error_bound(matrix: np.ndarray, precision: type) -> float:
    """Bound on the error of `|a|² + |b|² - 2a·b`, as a share of `|a|² + |b|²`."""
    return (matrix.shape[1] + 8) * float(np.finfo(precision).eps)


def pairwise_distances_within(
    left: np.ndarray, right: np.ndarray, limits: np.ndarray | float
) -> np.ndarray:
    """The distance of every row of `left` to every row of `right`; infinite beyond the limit.

    A matrix product gives nearly all of them. Those that its error could tip over to the next
    sixth decimal are computed again from the differences.
    """
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    scale = (squared_norms(left) * ROUNDING_SCALE)[:, None] + squared_norms(
        right
    ) * ROUNDING_SCALE
    estimate = (left * (-2 * ROUNDING_SCALE)) @ right.T + scale + 0.5
    margin = scale * relative_error_bound(left, np.float64)
    steps = np.floor(estimate - margin)
    rows, columns = np.nonzero(
        (estimate + margin >= steps + 1) & (steps <= limits * ROUNDING_SCALE + 1)
    )
    for doubtful in chunk_slices(len(rows), MAX_MATRIX_ELEMENTS // left.shape[1]):
        direct = np.square(left[rows[doubtful]] - right[columns[doubtful]]).sum(axis=1)
        steps[rows[doubtful], columns[doubtful]] = np.floor(
            direct * ROUNDING_SCALE + 0.5
        )
    found = steps / ROUNDING_SCALE
    return np.where(found <= limits, found, np.inf)
