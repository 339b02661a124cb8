"""Pack many small integer records into each row to minimize per-row shuffle overhead.

Fields use frame-of-reference encoding: the minimum value is stored once, and each record's delta
from it is stored at the smallest byte width that fits all deltas.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.batches import group_batches_by_key
from tillcast.limits import Limit
from tillcast.llm.arrays import binary_column, unpack_binary_column, find_run_offsets
from tillcast.llm.frames import Columns, map_batches
from tillcast.parallel import most_shuffle_tasks

# Use one task per bucket for up to this many buckets, regardless of cluster size.
OWN_TASKS = 10_000

# Above this many buckets, two shuffles of densely packed rows are faster than one of sparse rows.
DIRECT_BUCKETS = Limit("spark.tillcast.llm.directBuckets", 131_072)

RELAYED_RECORDS = 1 << 20


def packed_schema(*fields: str) -> str:
    columns = (f"{field}_least bigint, {field} binary" for field in fields)
    return ", ".join(["bucket bigint, n_records bigint", *columns])


def pack(buckets: np.ndarray, *fields: np.ndarray) -> Columns:
    """Pack records into one row per bucket, preserving input order within each bucket."""
    if not len(buckets):
        return [[]] * (2 + 2 * len(fields))
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    offsets = find_run_offsets(buckets[order])
    columns = [buckets[order[offsets[:-1]]], np.diff(offsets)]
    for values in fields:
        min_value = values.min()
        deltas = (values[order] - min_value).view(np.uint64)
        width = max(1, (int(deltas.max()).bit_length() + 7) // 8)
        data = (
            np.ndarray(len(deltas), f"V{width}", deltas, strides=(8,))
            .copy()
            .view(np.uint8)
        )
        columns += [
            np.full(len(offsets) - 1, min_value),
            binary_column(offsets * width, data),
        ]
    return columns


def unpack_field(rows: pa.RecordBatch, field: str) -> np.ndarray:
    """Decode ``field`` for every record packed in ``rows``."""
    counts = rows["n_records"].to_numpy()
    widths = pc.binary_length(rows[field]).to_numpy() // counts
    values = np.zeros(counts.sum(), np.int64)
    for width in set(widths.tolist()):
        data, _ = unpack_binary_column(rows[field].filter(widths == width))
        low_bytes = np.ndarray(len(values), f"V{width}", values, strides=(8,))
        low_bytes[np.repeat(widths == width, counts)] = data.view(f"V{width}")
    return values + np.repeat(rows[f"{field}_least"].to_numpy(), counts)


def _loads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches of packed rows until they hold enough records to be worth repacking."""
    buffer, remaining = [], RELAYED_RECORDS
    for batch in batches:
        buffer.append(batch)
        remaining -= batch["n_records"].sum().as_py()
        if remaining <= 0:
            yield pa.concat_batches(buffer)
            buffer, remaining = [], RELAYED_RECORDS
    if buffer:
        yield pa.concat_batches(buffer)


def _repartition_packed(
    packed: DataFrame, n_partitions: int, partition_id: Column
) -> DataFrame:
    return packed.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions("bucket")


@dataclass(frozen=True)
class BucketPartitioner:
    """Partition records with the given ``fields`` into buckets, with ``span`` buckets per group.

    With very many buckets, each packed row would hold few records. Tasks then pack by bucket group,
    and a second shuffle splits the groups into buckets. A span of 1 needs only one shuffle.
    """

    fields: tuple[str, ...]
    n_buckets: int
    span: int

    @classmethod
    def to(cls, spark: SparkSession, n_buckets: int, *fields: str) -> BucketPartitioner:
        span = math.isqrt(n_buckets) if n_buckets > DIRECT_BUCKETS.of(spark) else 1
        return cls(fields, n_buckets, span)

    @property
    def schema(self) -> str:
        return packed_schema(*self.fields, *(["place"] if self.span > 1 else []))

    def pack(self, keys: np.ndarray, *fields: np.ndarray) -> Columns:
        """Pack records into rows matching ``schema``, bucketed by their hashed ``keys``."""
        buckets = (keys % self.n_buckets).view(np.int64)
        if self.span == 1:
            return pack(buckets, *fields)
        return pack(buckets // self.span, *fields, buckets % self.span)

    def _divide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket_group in group_batches_by_key(batches, "bucket"):
            for batch in _loads(bucket_group):
                buckets = batch["bucket"][0].as_py() * self.span + unpack_field(
                    batch, "place"
                )
                yield pack(
                    buckets, *(unpack_field(batch, field) for field in self.fields)
                )

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Shuffle packed rows so that each bucket's rows are contiguous within one partition."""
        n_partitions = min(
            self.n_buckets, max(OWN_TASKS, most_shuffle_tasks(packed.sparkSession))
        )
        if self.span > 1:
            # Any task can split any part of a bucket group, so salt each group across partitions.
            n_salts = math.ceil(n_partitions * self.span / self.n_buckets)
            partition_id = F.col("bucket") * n_salts + F.pmod(
                F.xxhash64(*self.fields), n_salts
            )
            bucket_groups = _repartition_packed(packed, n_partitions, partition_id)
            packed = map_batches(
                bucket_groups, self._divide, packed_schema(*self.fields)
            )
        return _repartition_packed(packed, n_partitions, F.col("bucket"))
