"""Concurrency, repartitioning and caching helpers that improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillcast.limits import FILE_ROWS
from tillcast.sources.storage import can_read_in_parallel

# Below this many rows per partition, task startup overhead outweighs the work.
MIN_ROWS_PER_TASK = 2048


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def most_shuffle_tasks(spark: SparkSession) -> int:
    """Return the shuffle task limit. More tasks only make blocks smaller and costlier to fetch."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * core_count(spark)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable, job: Callable[[Any], Any]
) -> dict:
    """Run ``job`` concurrently for each key and return the results by key."""
    jobs = {key: partial(job, key) for key in keys}
    return dict(zip(jobs, run_concurrently(spark, *jobs.values())))


def spread(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Repartition across the cores before expensive work if the scan has too little parallelism.

    A large table already has enough partitions and is not shuffled. Size is estimated from
    ``n_rows`` if given, and otherwise from the input files, including any that a filter prunes.
    """
    spark = rows.sparkSession
    if n_rows is None:
        n_partitions = core_count(spark)
        is_large = can_read_in_parallel(rows, n_partitions // 2 + 1)
    else:
        n_partitions = min(core_count(spark), n_rows // MIN_ROWS_PER_TASK)
        is_large = n_rows > n_partitions // 2 * FILE_ROWS.of(spark)
    return rows if is_large or n_partitions < 2 else rows.repartition(n_partitions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
