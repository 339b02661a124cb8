"""Utilities for regrouping a task's stream of Arrow batches, buffering at most one at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield a batch iterator for each group of consecutive rows with equal numeric ``key_col``."""

    def split_on_key_change() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key_col].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(split_on_key_change(), itemgetter(0))
    )


def rebatch_to_multiples(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch except possibly the last has a multiple of ``size`` rows."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        n_aligned = len(combined) // size * size
        remainder = [combined.slice(n_aligned)]
        if n_aligned:
            yield combined.slice(0, n_aligned)
    yield from filter(len, remainder)
