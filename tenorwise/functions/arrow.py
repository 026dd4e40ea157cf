"""Conversions between Arrow and NumPy for array columns."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def list_array_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix with ``width`` columns; nulls become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_vectors(lists: pa.Array) -> list[np.ndarray]:
    """Convert a list array to one variable-length NumPy vector per row."""
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_pylist()
    return [values[start:end] for start, end in pairwise(offsets)]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to a list array with one list per row."""
    return split_to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def split_to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list array of consecutive lists with the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
