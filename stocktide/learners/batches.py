"""Helpers for batches of variable-length arrays, stored as Arrow list columns or NumPy arrays."""

import numpy as np
import pyarrow as pa


def split_by_row(lists: pa.ListArray, values: np.ndarray) -> list[np.ndarray]:
    """Split `values`, which is aligned with the flattened `lists`, at the list boundaries."""
    return np.split(values, lists.value_lengths().to_numpy().cumsum())[:-1]


def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes."""
    return sizes.cumsum() - sizes


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` without the cost of bounds checking. All indices must be in range."""
    return values.take(indices, axis=0, mode="clip")


def to_padded_matrix(rows: list[np.ndarray]) -> np.ndarray:
    """Stack integer arrays into a matrix, right-padding shorter rows with zeros."""
    matrix = np.zeros((len(rows), max(map(len, rows))), np.intp)
    for padded_row, row in zip(matrix, rows):
        padded_row[: len(row)] = row
    return matrix
