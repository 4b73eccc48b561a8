"""Helpers for transferring arrays between Spark and NumPy."""

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, replacing nulls with NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def pick(array: np.ndarray, places: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Select elements at indices known to be in bounds. ``take`` is twice as fast in ``wrap`` mode."""
    return array.take(places, axis, mode="wrap")


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest signed dtype that holds them, to reduce transfer size."""
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))
