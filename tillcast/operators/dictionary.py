"""Build the dictionary of merchants a model can predict and encode merchants as class indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import SET_COLUMN
from tillcast.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join

DICTIONARY_SIZE = 10_000


def build_merchant_dictionary(
    visits_df: DataFrame, size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Index the top ``size`` merchants by total ``n`` from 0, breaking ties by ascending id."""
    sort_keys = (F.desc("n"), F.asc("merchant_id"))
    totals_df = (
        visits_df.dropna(subset="merchant_id")
        .groupBy("merchant_id")
        .agg(F.sum("n").alias("n"))
    )
    # The unpartitioned window runs after the limit, so it processes at most `size` rows.
    merchant_idx = (F.row_number().over(Window.orderBy(*sort_keys)) - 1).cast("long")
    top_df = totals_df.orderBy(*sort_keys).limit(size)
    return top_df.select("merchant_id", merchant_idx.alias("merchant_idx"), "n")


def with_class_indices(
    df: DataFrame, dictionary_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the class index of ``merchant_id`` as ``output_col``.

    Merchants missing from the dictionary all map to the first unused index.
    """
    n_classes = dictionary_df.count()
    classes_df = dictionary_df.select(
        "merchant_id", F.col("merchant_idx").alias(output_col)
    )
    joined_df = lookup_join(
        df, classes_df, "merchant_id", table_bytes=n_classes * ROW_OVERHEAD_BYTES
    )
    return joined_df.fillna(n_classes, [output_col])


def merchant_sets(visits_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Collect each user's merchant class indices, ordered by ``latest`` application, newest first.

    ``visits_df`` has one row per user and merchant, so the array length is bounded by the number
    of merchants rather than the user's application count.
    """
    entry = F.when(F.col("merchant_id").isNotNull(), F.struct("latest", "class_no"))
    newest_first = F.sort_array(F.collect_list(entry), asc=False)
    indexed_df = with_class_indices(visits_df, dictionary_df, "class_no")
    return indexed_df.groupBy("user_id").agg(newest_first["class_no"].alias(SET_COLUMN))
