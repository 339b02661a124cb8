"""Data quality checks that report issues instead of raising errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import (
    CATEGORY_COLUMNS,
    JOINED_COLUMNS,
    PASS_KEY,
    SET_COLUMN,
    VECTOR_COLUMNS,
)
from tillcast.operators.assembly import with_raw_numeric_features


def profile_columns(joined_df: DataFrame, n_classes: int) -> DataFrame:
    """Count null and invalid values in each declared column of the joined table."""
    validity_rules = {
        "idx": "idx IS NOT NULL",
        **{
            name: f"abs(numeric_features[{index}]) < double('Infinity')"
            for index, name in enumerate(VECTOR_COLUMNS)
        },
        **{name: f"{name} >= 0" for name in CATEGORY_COLUMNS},
        # sort_array puts nulls first, so the first element is either null or the minimum.
        SET_COLUMN: f"""array_size({SET_COLUMN}) = 0 OR (
            get(sort_array({SET_COLUMN}), 0) >= 0 AND array_max({SET_COLUMN}) <= {n_classes})""",
        "label": f"label >= 0 AND label <= {n_classes}",
    }
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, {position} AS position, count(*) AS n_rows,
                   count(*) - count({name}) AS n_null,
                   count({name}) - count(if({validity_rules[name]}, 1, NULL)) AS n_invalid)"""
        for position, name in enumerate(JOINED_COLUMNS)
    )
    stats_df = with_raw_numeric_features(joined_df).agg(
        F.expr(f"array({stats_sql})").alias("tallies")
    )
    return stats_df.select(F.inline("tallies"))


def audit_passes(examples_df: DataFrame) -> DataFrame:
    """Report duplicates, missing examples and cross-split leakage for each split and epoch."""
    # Aggregate duplicates first, leaving at most one row per example and pass.
    counts_df = examples_df.groupBy("idx", *PASS_KEY).count()
    example_window = Window.partitionBy("idx")
    is_leaked = F.min("split").over(example_window) != F.max("split").over(
        example_window
    )
    is_new = F.col("epoch") == F.min("epoch").over(Window.partitionBy("idx", "split"))
    pass_stats_df = (
        counts_df.withColumn("is_leaked", is_leaked)
        .withColumn("is_new", is_new)
        .groupBy(*PASS_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_examples"),
            F.count_if("is_new").alias("n_new"),
            F.count_if("is_leaked").alias("n_leaked"),
        )
    )
    n_missing = F.sum("n_new").over(Window.partitionBy("split")) - F.col("n_examples")
    return pass_stats_df.select(
        *PASS_KEY, "n_rows", "n_examples", n_missing.alias("n_missing"), "n_leaked"
    ).withColumn(
        "is_clean", F.expr("n_rows = n_examples AND n_missing = 0 AND n_leaked = 0")
    )
