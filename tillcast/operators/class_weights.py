"""Class weights that upweight rare merchants in the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillcast.columns import SET_COLUMN
from tillcast.operators.lookup import lookup_join


def count_items(df: DataFrame, column: str = SET_COLUMN) -> DataFrame:
    """Count each non-null value in an array or scalar column, returning ``item_id, n``."""
    is_array = isinstance(df.schema[column].dataType, ArrayType)
    items_df = df.select(
        (F.explode(column) if is_array else F.col(column)).alias("item_id")
    )
    return items_df.dropna().groupBy("item_id").agg(F.count("*").alias("n"))


def with_totals(counts_df: DataFrame) -> DataFrame:
    """Add the global aggregates ``total``, ``n_items``, ``least`` and ``most`` to every row."""
    totals = F.struct(
        F.sum("n").alias("total"),
        F.count("*").alias("n_items"),
        F.min("n").alias("least"),
        F.max("n").alias("most"),
    )
    with_totals_df = counts_df.withColumn("totals", counts_df.agg(totals).scalar())
    return with_totals_df.select(*counts_df.columns, "totals.*")


def class_weights(counts_df: DataFrame) -> DataFrame:
    """Compute each item's balanced ``weight`` and its min-max scaled ``normalized_weight``.

    Balanced weights give every item the same total weight. Scaling prevents rare items from causing
    exploding gradients: the most frequent gets 0 and the rarest 1, or all get 1 if counts are equal.
    """
    n = F.col("n")
    min_count = F.col("least")
    max_count = F.col("most")
    # Equivalent to (1/n - 1/max_count) / (1/min_count - 1/max_count), using integer subtraction.
    scaled = F.try_divide(max_count - n, max_count - min_count) * (min_count / n)
    return with_totals(counts_df).select(
        "item_id",
        "n",
        (F.col("total") / (F.col("n_items").cast("double") * n)).alias("weight"),
        F.coalesce(scaled, F.lit(1.0)).alias("normalized_weight"),
    )


def attach_weights(df: DataFrame, weights_df: DataFrame, is_known: Column) -> DataFrame:
    """Add ``weight``: the label's normalized weight (default 1) if ``is_known``, otherwise 0.

    ``weights_df`` is read twice, for size estimation and the join, so it should be materialized.
    """
    label_weights_df = weights_df.select(
        F.col("item_id").alias("label"), F.col("normalized_weight").alias("weight")
    )
    weight = F.when(is_known, F.coalesce("weight", F.lit(1.0))).otherwise(0.0)
    return lookup_join(df, label_weights_df, "label").withColumn("weight", weight)
