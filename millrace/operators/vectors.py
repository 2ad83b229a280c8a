"""Executor-side helpers for converting between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        -1, dimensions
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
