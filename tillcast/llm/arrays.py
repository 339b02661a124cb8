"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus row offsets, ``bounds``: row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, a different sequence for each seed."""
    return mix64(np.arange(count) + (seed << 32)) | 1


def hash_to_slots(hashes: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Map hashes to slots in a table of size ``2 ** bits``, independently for each seed."""
    return (hashes * hash_multipliers(1, seed) >> (64 - bits)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for all ``i``."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each ragged row with ``ufunc``, returning zero for empty rows."""
    reduced = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    reduced[nonempty_rows] = ufunc.reduceat(values, bounds[nonempty_rows], axis=0)
    return reduced


def count_true_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true elements in each ragged row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def list_column(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_list_column(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    return list_column(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def binary_column(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_list_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list column. Nulls become empty rows."""
    return column.flatten(), counts_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def unpack_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class InvertedIndex:
    """An inverted index over 64-bit keys, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self.entries = np.argsort(keys, kind="stable")
        self.keys = keys[self.entries]
        self.bits = min(len(keys).bit_length() + 6, 26)
        self.occupied = np.zeros(1 << self.bits, bool)
        self.occupied[hash_to_slots(keys, self.bits)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of probe indices and entry indices for all key matches."""
        candidates = np.flatnonzero(
            self.occupied.take(hash_to_slots(probes, self.bits))
        )
        starts = np.searchsorted(self.keys, probes[candidates])
        counts = np.searchsorted(self.keys, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self.entries[ranges(starts, counts)]
