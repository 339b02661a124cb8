"""Sharding of examples into files, with a reshuffled copy of the training split per epoch."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEY, PASS_KEY
from tillcast.functions.draws import assign_bucket, hash_uniform
from tillcast.functions.integers import int_div
from tillcast.limits import FILE_ROWS
from tillcast.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join
from tillcast.operators.ordering import sum_preceding
from tillcast.parallel import most_shuffle_tasks
from tillcast.sources.storage import input_files


@dataclass(frozen=True)
class SplitLayout:
    """Storage layout of one split. A large shard spans several files, each written by one task.

    If ``shuffled`` is false, rows are still evenly distributed but sorted by id within each file.
    """

    shards: int
    files_per_shard: int = 1
    epochs: int = 1
    shuffled: bool = True

    def __post_init__(self) -> None:
        if min(self.shards, self.files_per_shard, self.epochs or 0) < 1:
            raise ValueError(f"shard, file and epoch counts must be positive: {self}")

    @classmethod
    def for_size(
        cls,
        spark: SparkSession,
        n_rows: float,
        shards: int,
        epochs: int = 1,
        shuffled: bool = True,
    ) -> SplitLayout:
        """Create a layout that stores about ``n_rows`` rows in files of the configured size."""
        files_per_shard = math.ceil(n_rows / (max(shards, 1) * FILE_ROWS.of(spark)))
        return cls(shards, max(files_per_shard, 1), epochs, shuffled)

    @property
    def files(self) -> int:
        return self.shards * self.files_per_shard


def _case_by_split(values: Mapping[str, int | bool]) -> Column:
    cases = " ".join(f"WHEN {split!r} THEN {value}" for split, value in values.items())
    return F.expr(
        f"CASE split {cases} ELSE raise_error('no layout for split ' || split) END"
    )


def assign_shards(
    df: DataFrame, layouts: Mapping[str, SplitLayout], key: str = "idx"
) -> DataFrame:
    """Replicate rows per epoch of their split and add ``epoch, shard, file_no, row_no``.

    Rows are placed by a uniform hash of the key, seeded by the epoch. Files cover equal hash
    ranges, so there is no skew and no sampling pass is needed. All splits and epochs share one
    shuffle, which leaves each file's rows sorted in a single partition, ready to be written.
    """
    task_offsets, n_files = {}, 0
    for split, layout in layouts.items():
        task_offsets[split] = n_files
        n_files += layout.epochs * layout.files
    n_tasks = min(n_files, most_shuffle_tasks(df.sparkSession))

    def setting(name: str) -> Column:
        return _case_by_split(
            {split: getattr(layout, name) for split, layout in layouts.items()}
        )

    files_per_epoch = setting("files")
    key_hash = hash_uniform("shuffle", F.col("epoch"), key)
    task = (
        _case_by_split(task_offsets)
        + F.col("epoch") * files_per_epoch
        + F.col("file_no")
    )
    window = Window.partitionBy(*FILE_KEY, "_task").orderBy(
        F.when(setting("shuffled"), key_hash), key
    )
    return (
        df.withColumn("epoch", F.explode(F.sequence(F.lit(0), setting("epochs") - 1)))
        .withColumn("file_no", assign_bucket(key_hash, files_per_epoch).cast("long"))
        .withColumn("_task", (task % n_tasks).cast("int"))
        .repartitionById(n_tasks, "_task")
        .withColumn("row_no", (F.row_number().over(window) - 1).cast("long"))
        .withColumn(
            "shard", int_div(F.col("file_no"), setting("files_per_shard")).cast("int")
        )
        .drop("_task")
    )


def with_shard_positions(df: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Add ``position``, the row's index within its shard across all of the shard's files.

    Passing a ``manifest`` avoids counting the rows in each file.
    """
    shard_window = Window.partitionBy(*PASS_KEY, "shard").orderBy("file_no")
    row_counts = manifest or df.groupBy(*FILE_KEY, "shard").agg(
        F.count("*").alias("n_rows")
    )
    offsets = row_counts.select(
        *FILE_KEY, sum_preceding("n_rows", shard_window).alias("position")
    )
    n_bytes = len(input_files(df)) * 2 * ROW_OVERHEAD_BYTES
    joined = lookup_join(df, offsets, *FILE_KEY, table_bytes=n_bytes)
    return joined.withColumn("position", F.col("position") + F.col("row_no"))
