"""Conversions between Arrow columns and NumPy matrices, without a Python object per value.

A matrix row is encoded either as a list, which SQL can query, or *packed* as the raw bytes of its
floats. Spark copies a packed row as one buffer, several times faster than it converts a list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def to_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists or packed rows, each with ``width`` values, to a matrix."""
    if not len(rows):
        return np.empty((0, width))
    if not pa.types.is_nested(rows.type):
        buffer = b"".join(rows.to_numpy(zero_copy_only=False))
        itemsize = len(buffer) // (len(rows) * width)
        return np.frombuffer(buffer, f"<f{itemsize}").reshape(len(rows), width)
    lengths = set(pc.unique(pc.list_value_length(rows)).to_pylist())
    if lengths != {width}:
        raise ValueError(f"expected arrays of {width} values, found lengths {lengths}")
    return np.asarray(pc.list_flatten(rows)).reshape(len(rows), width)
