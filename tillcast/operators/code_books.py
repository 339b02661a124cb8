"""Index categorical string columns by value frequency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.lookup import lookup_join, estimate_row_bytes
from tillcast.operators.ordering import rank_rows
from tillcast.sources.storage import materialize


def fit_category_indexes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a ``feature, value, n, code`` lookup table.

    Codes are zero-based and assigned by descending count, with ties broken in code point order.
    """
    feature_map = F.create_map(
        *[arg for name in features for arg in (F.lit(name), F.col(name))]
    )
    unpivoted_df = df.select(F.explode(feature_map).alias("feature", "value")).dropna()
    counts_df = unpivoted_df.groupBy("feature", "value").agg(F.count("*").alias("n"))
    counts_df = materialize(counts_df, "value-counts")
    return rank_rows(
        counts_df, ["feature"], [F.desc("n"), F.asc("value")], "code", counts_df.count()
    )


def apply_category_indexes(
    df: DataFrame, indexes_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Replace each feature column with a code column named according to ``output_cols``.

    Null and unseen values map to the first unused code in the feature's index.
    """
    stats = (
        indexes_df.groupBy("feature")
        .agg(F.count("*"), F.sum(estimate_row_bytes(indexes_df)))
        .collect()
    )
    sizes = {feature: (n_values, n_bytes) for feature, n_values, n_bytes in stats}
    for feature, output_col in output_cols.items():
        n_values, n_bytes = sizes.get(feature, (0, 0))
        lookup_df = indexes_df.filter(F.col("feature") == feature).select(
            F.col("value").alias(feature), F.col("code").alias(output_col)
        )
        df = lookup_join(df, lookup_df, feature, table_bytes=n_bytes).drop(feature)
        df = df.fillna(n_values, [output_col])
    return df
