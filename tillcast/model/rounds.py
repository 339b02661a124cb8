"""Partitioning of a training pass into rounds, and of each round into slices trained in parallel.

Partitioning depends only on the parameters and the size of the pass, so the trained model is
independent of cluster size. Rounds are capped at ``sync_rounds``; larger inputs get more slices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.draws import assign_bucket, hash_uniform
from tillcast.functions.integers import int_div
from tillcast.model.supply import SLICE_COLUMN
from tillcast.parallel import most_shuffle_tasks
from tillcast.params import Params
from tillcast.sources.storage import replace_table

# Sort key for rows within a slice.
ROW_ORDER = ("file_no", "row_no")


class PassShape(NamedTuple):
    """The row count of a pass and its number of evenly sized prepared files (0 if unprepared)."""

    n_rows: int
    n_files: int = 0


@dataclass(frozen=True)
class FilePartitioner:
    """Maps each slice to a prepared file, or one of its ``parts`` row ranges, in stored order."""

    rounds: int
    n_files: int
    parts: int
    part_rows: int

    def assign(self, rows: DataFrame, scratch_dir: str) -> DataFrame:
        return rows.withColumn(SLICE_COLUMN, F.col("file_no").cast("int"))

    def slices_of(
        self, assigned_df: DataFrame, round_no: int, is_in_order: bool
    ) -> DataFrame:
        """Return a round's rows. Slices, ordered by part then file, split evenly across rounds."""
        n_slices = self.parts * self.n_files
        start, end = (n * n_slices // self.rounds for n in (round_no, round_no + 1))

        def build_part_filter(part: int) -> Column:
            offset = part * self.n_files
            row_no = F.col("row_no")
            predicate = F.col("file_no").between(start - offset, end - 1 - offset)
            if part + 1 < self.parts:
                predicate &= row_no < (part + 1) * self.part_rows
            return predicate & (row_no >= part * self.part_rows)

        parts = range(start // self.n_files, (end - 1) // self.n_files + 1)
        round_df = assigned_df.filter(reduce(or_, map(build_part_filter, parts)))
        return round_df if is_in_order else _partition_by_slice(round_df, end - start)


@dataclass(frozen=True)
class HashPartitioner:
    """Assigns each row of an unprepared table to a round and slice by hashing its key."""

    rounds: int
    slices: int

    def assign(self, rows: DataFrame, scratch_dir: str) -> DataFrame:
        """Assign each row a round and slice.

        With multiple rounds, rows are written partitioned by round so that each reads only its own.
        A round's slices go to separate files so they can be written and read in parallel.
        """
        bucket = assign_bucket(
            hash_uniform("slice", 0, *ROW_ORDER), self.rounds * self.slices
        )
        rows = rows.withColumns(
            {SLICE_COLUMN: bucket % self.slices, "round": int_div(bucket, self.slices)}
        )
        if self.rounds == 1:
            return rows
        n_tasks = min(self.rounds * self.slices, most_shuffle_tasks(rows.sparkSession))
        partition_id = (F.col("round") * self.slices + F.col(SLICE_COLUMN)).cast("int")
        return replace_table(
            rows.repartitionById(n_tasks, partition_id), f"{scratch_dir}/rows", "round"
        )

    def slices_of(
        self, assigned_df: DataFrame, round_no: int, is_in_order: bool
    ) -> DataFrame:
        return _partition_by_slice(
            assigned_df.filter(F.col("round") == round_no), self.slices
        )


class RoundStore:
    """Caches round assignments for reuse by all models that train on the same rows."""

    def __init__(self, scratch_dir: str) -> None:
        self._scratch_dir = scratch_dir
        self._lock = Lock()
        self._passes: list[
            tuple[FilePartitioner | HashPartitioner, DataFrame, DataFrame]
        ] = []

    def assign(
        self, partitioner: FilePartitioner | HashPartitioner, rows: DataFrame
    ) -> DataFrame:
        with self._lock:
            for cached_partitioner, source_df, assigned_df in self._passes:
                if cached_partitioner == partitioner and source_df.sameSemantics(rows):
                    return assigned_df
            assigned_df = partitioner.assign(
                rows, f"{self._scratch_dir}/pass-{len(self._passes)}"
            )
            self._passes.append((partitioner, rows, assigned_df))
            return assigned_df


def _partition_by_slice(rows: DataFrame, n_slices: int) -> DataFrame:
    return rows.repartitionById(n_slices, SLICE_COLUMN).sortWithinPartitions(
        SLICE_COLUMN, *ROW_ORDER
    )


def choose_partitioner(
    shape: PassShape, params: Params
) -> FilePartitioner | HashPartitioner:
    n_rows = max(shape.n_rows, 1)
    n_files = shape.n_files
    n_rounds = min(
        math.ceil(n_rows / (params.replicas * params.sync_rows)), params.sync_rounds
    )
    if not n_files:
        return HashPartitioner(
            n_rounds,
            max(params.replicas, math.ceil(n_rows / n_rounds / params.slice_rows)),
        )
    n_parts = min(n_rounds, math.ceil(n_rounds * params.replicas / n_files))
    return FilePartitioner(
        n_rounds, n_files, n_parts, math.ceil(n_rows / n_files / n_parts)
    )
