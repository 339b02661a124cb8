"""Single-scan approximate statistics over the raw log. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillcast.parallel import core_count

# A theta sketch keeps the 2**15 smallest hashes: exact up to that count, then about 0.55% error.
LG_NOMINAL_ENTRIES = 15


def _group_partitions(df: DataFrame) -> GroupedData:
    """Group input partitions into one bucket per core, so no single task merges every sketch."""
    return df.groupBy(
        (F.spark_partition_id() % core_count(df.sparkSession)).alias("_bundle")
    )


def estimate_distinct_counts(
    df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Return each feature's approximate distinct count (``estimate``) and exact non-null count.

    The sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    hashes = df.select(
        *[
            F.when(v.isNotNull(), F.xxhash64(v)).alias(name)
            for name, v in features.items()
        ]
    )
    partial_sketches = _group_partitions(hashes).agg(
        *[
            F.theta_sketch_agg(name, LG_NOMINAL_ENTRIES).alias(name)
            for name in features
        ],
        *[F.count(name).alias(f"_n_{name}") for name in features],
    )
    records = [
        F.struct(
            F.lit(name).alias("feature"),
            F.theta_sketch_estimate(F.theta_union_agg(name, LG_NOMINAL_ENTRIES)).alias(
                "estimate"
            ),
            F.coalesce(F.sum(f"_n_{name}"), F.lit(0)).alias("n_values"),
        )
        for name in features
    ]
    return partial_sketches.agg(F.array(*records).alias("records")).select(
        F.inline("records")
    )


def find_frequent_values(df: DataFrame, column: str, one_in: int = 1000) -> DataFrame:
    """Find all values in at least ``1 / one_in`` of non-null rows, excluding any half as frequent.

    A frequent-items sketch with 16 * one_in slots has an error below total / (4 * one_in), so a
    threshold halfway between the two frequencies is guaranteed to separate them.
    """
    max_items = F.lit(
        12 * one_in
    )  # Spark allocates at least 4 slots per 3 tracked items.
    partial_sketches = _group_partitions(df.select(column).dropna()).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), max_items).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in))
    return (
        merged.select(F.inline(top_k), "total")
        .filter(F.col("count") >= F.col("total") * 0.75 / one_in)
        .select(F.col("item").alias(column), F.col("count").alias("estimate"), "total")
    )
