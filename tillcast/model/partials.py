"""Aggregation of partial results that multiple tasks compute for the same weights.

A model is sharded into numbered *stripes* of consecutive matrix rows. Each task emits one *partial*
per stripe it touched. A shuffle co-locates each stripe with its partials, which are summed
incrementally. Memory per group is therefore one stripe, regardless of the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.model.arrays import to_matrix
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.spec import Network
from tillcast.model.supply import Tensor

PARTIAL_SCHEMA = "stripe int, places binary, share double, part binary"
PARTIAL_ARROW_SCHEMA = pa.schema(
    {
        "stripe": pa.int32(),
        "places": pa.binary(),
        "share": pa.float64(),
        "part": pa.binary(),
    }
)

# Bounds on the number of weights per stripe. Within them, aim for a few stripes per core.
LEAST_STRIPE, LARGEST_STRIPE = 1 << 12, 1 << 16


class StripeTotals(NamedTuple):
    """Stored fields and aggregated partials for the rows of one stripe.

    ``stored`` and ``sums`` are indexed by field, row and element. ``sums`` is the sum of the
    partials, each weighted by its ``share``.
    """

    tensor: str
    row_no: np.ndarray
    stored: np.ndarray
    sums: np.ndarray
    shares: np.ndarray


class StripeLayout:
    """Shards a network into stripes for ``n_cores`` cores, with ``n_fields`` matrices per partial."""

    def __init__(
        self, network: Network, n_cores: int, n_fields: int, dtype: type
    ) -> None:
        self._shapes = network.shapes()
        self._n_fields = n_fields
        self._dtype = dtype
        stripe_size = sum(map(math.prod, self._shapes.values())) // (4 * n_cores)
        stripe_size = min(max(stripe_size, LEAST_STRIPE), LARGEST_STRIPE)
        self._length, self._first, n_stripes = {}, {}, 0
        for name, (n_rows, width) in self._shapes.items():
            self._length[name], self._first[name] = (
                max(stripe_size // width, 1),
                n_stripes,
            )
            n_stripes += math.ceil(n_rows / self._length[name])
        self._n_tasks = min(n_cores, n_stripes)

    def partials(self, tensors: Mapping[str, Tensor], share: float = 1.0) -> pa.Table:
        """Serialize a task's tensor rows into one partial per stripe."""
        records = []
        for name, (row_no, values) in tensors.items():
            row_stripes, offsets = np.divmod(row_no, self._length[name])
            stripe_nos, starts = np.unique(row_stripes, return_index=True)
            for stripe_no, start, end in zip(
                stripe_nos, starts, [*starts[1:], len(row_no)]
            ):
                records.append(
                    {
                        "stripe": self._first[name] + int(stripe_no),
                        "places": offsets[start:end].astype(np.int32).tobytes(),
                        "share": float(share),
                        "part": values[:, start:end]
                        .astype(self._dtype, order="C")
                        .tobytes(),
                    }
                )
        return pa.Table.from_pylist(records, PARTIAL_ARROW_SCHEMA)

    def merge(
        self,
        checkpoint: Checkpoint,
        partials_df: DataFrame,
        finalize_fn: Callable[[StripeTotals], pa.RecordBatch],
        schema: str,
        stored_fields: Sequence[str] = (),
    ) -> DataFrame:
        """Sum the partials and call ``finalize_fn`` on every stripe, even those with no partials."""

        def aggregate_stripe(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = self._zero_totals(key[0].as_py(), len(stored_fields))
            for batch in batches:
                stored_rows = batch.filter(batch["part"].is_null())
                offsets = np.asarray(stored_rows["row_no"]) - totals.row_no[0]
                for matrix, field in zip(totals.stored, stored_fields):
                    matrix[offsets] = to_matrix(stored_rows[field], matrix.shape[1])
                for partial in (
                    batch.select(["places", "share", "part"]).drop_null().to_pylist()
                ):
                    self._add(totals, **partial)
            yield finalize_fn(totals)

        stripe_partials_df = partials_df.select(*PARTIAL_ARROW_SCHEMA.names).dropna(
            subset="stripe"
        )
        return (
            checkpoint.table.select(
                self._stripe_of_row().alias("stripe"), "row_no", *stored_fields
            )
            .unionByName(stripe_partials_df, allowMissingColumns=True)
            .repartitionById(self._n_tasks, "stripe")
            .groupBy("stripe")
            .applyInArrow(aggregate_stripe, schema)
        )

    def _stripe_of_row(self) -> Column:
        cases = [
            f"WHEN {name!r} THEN {first_stripe} + row_no div {self._length[name]}"
            for name, first_stripe in self._first.items()
        ]
        return F.expr(f"int(CASE tensor {' '.join(cases)} END)")

    def _zero_totals(self, stripe: int, n_stored: int) -> StripeTotals:
        name = next(
            name for name, first in reversed(self._first.items()) if first <= stripe
        )
        (n_rows, width), rows_per_stripe = self._shapes[name], self._length[name]
        start = (stripe - self._first[name]) * rows_per_stripe
        row_no = np.arange(start, min(start + rows_per_stripe, n_rows))
        stored, sums = (
            np.zeros((n, len(row_no), width)) for n in (n_stored, self._n_fields)
        )
        return StripeTotals(name, row_no, stored, sums, np.zeros(len(row_no)))

    def _add(
        self, totals: StripeTotals, places: bytes, share: float, part: bytes
    ) -> None:
        offsets = np.frombuffer(places, np.int32)
        values = np.frombuffer(part, self._dtype).reshape(
            self._n_fields, len(offsets), -1
        )
        totals.sums[:, offsets] += values * np.float64(share)
        totals.shares[offsets] += share


def union_arrow_tables(*tables: pa.Table) -> list[pa.RecordBatch]:
    """Union tables by column name into record batches, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default").to_batches()
