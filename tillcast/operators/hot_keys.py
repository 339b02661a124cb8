"""Detection of hot (skewed) keys that have too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the size of the hot key list. Any key beyond the cap holds less than 1/MOST_HOT_KEYS of
# the rows and goes through the regular path, which gives the same result.
MOST_HOT_KEYS = 100_000


def find_hot_keys(
    rows: DataFrame, key: Column, max_rows: int, *aggs: Column
) -> DataFrame | None:
    """Return a broadcast table of keys with more than ``max_rows`` rows, or None if there are none.

    It contains ``key``, ``n_rows`` and the aggregates in ``aggs``, which must all be fixed-size.
    The result is collected eagerly, so every plan that uses it sees the same keys.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n_rows"), *aggs)
    hot_keys = counts.filter(F.col("n_rows") > max_rows).orderBy(F.desc("n_rows"))
    arrow_table = hot_keys.limit(MOST_HOT_KEYS).toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(arrow_table))
        if len(arrow_table)
        else None
    )
