"""Linear algebra on parameter-sized matrices between training passes, avoiding the BLAS thread pool.

BLAS threads would only busy-wait and compete with local executors. In some OpenBLAS releases,
``numpy.linalg.inv`` also deadlocks after the process forks, which happens when Spark starts.
"""

from __future__ import annotations

import numpy as np


def apply_matrix(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Multiply `matrix` by each vector along the last axis of `vectors`."""
    return np.einsum("ij,...j->...i", matrix, vectors)


def invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using the sweep operator (Goodnight, 1979)."""
    swept = matrix.copy()
    for k in range(len(swept)):
        pivot, column = swept[k, k], swept[k].copy()
        swept -= np.outer(column, column / pivot)
        swept[k] = swept[:, k] = column / pivot
        swept[k, k] = -1 / pivot
    return -swept
