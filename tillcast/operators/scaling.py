"""Min-max scaling with separate fit and transform steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_minmax_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a ``feature, low, high`` row per column. Bounds are null if it has no values."""
    ranges = [
        F.struct(
            F.lit(name).alias("feature"),
            F.min(name).cast("double").alias("low"),
            F.max(name).cast("double").alias("high"),
        )
        for name in columns
    ]
    return df.agg(F.array(*ranges).alias("ranges")).select(F.inline("ranges"))


def _scale_to_range(value: Column, low: float | None, high: float | None) -> Column:
    if low is None:
        return F.lit(None).cast("double")
    if low == high:
        return F.when(value.isNotNull(), 0.5)
    return (value.cast("double") - low) / (high - low)


def apply_minmax_scaling(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add an unclipped ``<feature>_minmax`` per fitted feature. Constant features scale to 0.5."""
    return df.withColumns(
        {
            f"{feature}_minmax": _scale_to_range(F.col(feature), low, high)
            for feature, low, high in ranges.select("feature", "low", "high").collect()
        }
    )
