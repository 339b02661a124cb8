"""Queries for split sizes, vocabulary statistics and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import CATEGORY_COLUMNS, CATEGORY_EMBEDDING_DIMS, ROW_KEY
from tillcast.functions.ids import is_known
from tillcast.operators import splits, vocabulary
from tillcast.operators.class_weights import (
    attach_weights,
    class_weights,
    count_items,
    with_totals,
)
from tillcast.operators.encoding import mask_labels
from tillcast.operators.sketches import estimate_distinct_counts, find_frequent_values
from tillcast.params import Params
from tillcast.plans.dataset import Dataset
from tillcast.queries import sql_parts as sql
from tillcast.sources.tables import (
    APPLICATIONS,
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    count_classes,
)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.one_pass(EXAMPLE_SHARDS.load(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and steps per epoch for each split.

    Always returns three rows. Only epoch 0 is counted, since later epochs are copies. A final
    partial batch does not count as a step.
    """
    return splits.split_sizes(EXAMPLE_SHARDS.load(spark, data_dir), Params().batch_size)


SPLIT_SIZES_SQL = """
SELECT split, count(idx) AS n_rows, count(idx) // 4 AS n_steps,
       count(idx) / nullif(sum(count(idx)) OVER (), 0) AS share
FROM (VALUES ('train'), ('validation'), ('test')) names (split)
LEFT JOIN (SELECT * FROM example_shards WHERE epoch = 0) USING (split) GROUP BY split
"""


def vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each embedding table and whether all training codes are in range.

    Each table has one row per distinct training code, plus one for unknown codes. If gaps push
    codes out of range, ``fits`` is false: the highest codes would silently be treated as unknown.
    """
    train_df = _load_training_rows(spark, data_dir)
    return vocabulary.build_vocabulary_report(train_df, count_classes(spark, data_dir))


_CATEGORY_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}', count(DISTINCT {name}) + 1,
               coalesce(min({name}) >= 0 AND max({name}) <= count(DISTINCT {name}), true)
        FROM {sql.TRAINING_ROWS}""" for name in CATEGORY_COLUMNS
)
VOCAB_SIZES_SQL = f"""
SELECT 'merchant_set' AS feature, {sql.V} + 1 AS vocab_size,
       coalesce(bool_and(entry BETWEEN 0 AND {sql.V}), true) AS fits
FROM (SELECT unnest(merchant_set) AS entry FROM {sql.TRAINING_ROWS})
UNION ALL {_CATEGORY_REPORTS_SQL}
"""


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's offset, width and weight count in the model input.

    Categorical embeddings come first, then the pooled merchant set, then the numeric features.
    The offsets map the first layer's columns to features.
    """
    return vocabulary.build_feature_layout(
        _load_training_rows(spark, data_dir), count_classes(spark, data_dir)
    )


_CATEGORY_LAYOUT_SQL = " UNION ALL ".join(
    f"""SELECT {position}, '{name}', 'categorical', count(DISTINCT {name}) + 1, {width}
        FROM {sql.TRAINING_ROWS}"""
    for position, (name, width) in enumerate(CATEGORY_EMBEDDING_DIMS.items())
)
FEATURE_LAYOUT_SQL = f"""
SELECT *, (sum(width) OVER (ORDER BY position) - width)::INT AS input_offset,
       (sum(width) OVER ())::INT AS input_size, coalesce(vocab_size * width, 0) AS n_weights
FROM ({_CATEGORY_LAYOUT_SQL}
      UNION ALL SELECT 6, 'merchant_set', 'set', {sql.V} + 1, 256
      UNION ALL SELECT 7, 'numeric_features', 'numeric', NULL, 13
) parts (position, feature, kind, vocab_size, width)
"""


def unknown_bucket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-vocabulary rates per split and feature against the training vocabularies.

    The model cannot distinguish unknown values, so a feature with a high rate adds little signal.
    Rates are per entry for ``merchant_set`` and per row for all other features.
    """
    examples_df = EXAMPLE_SHARDS.load(spark, data_dir)
    return vocabulary.compute_unknown_rates(examples_df, count_classes(spark, data_dir))


_CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT split, '{name}', [{name}], (SELECT count(DISTINCT {name}) FROM {sql.TRAINING_ROWS})
        FROM firsts"""
    for name in CATEGORY_COLUMNS
)
UNKNOWN_BUCKET_RATES_SQL = f"""
WITH firsts AS (SELECT * FROM example_shards WHERE epoch = 0),
tallies (split, feature, entries, k) AS (
    {_CATEGORY_COUNTS_SQL}
    UNION ALL SELECT split, 'label', [label], {sql.V} FROM firsts
    UNION ALL SELECT split, 'merchant_set', coalesce(merchant_set, []), {sql.V} FROM firsts
)
SELECT split, feature, sum(len(entries))::BIGINT AS n_values,
       sum(len(list_filter(entries, lambda e: e IS NULL OR e < 0 OR e >= k)))::BIGINT AS n_unknown,
       n_unknown / nullif(n_values, 0) AS unknown_rate
FROM tallies GROUP BY split, feature
"""


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each merchant across the untruncated merchant sets.

    Duplicates within a set are counted. Each row also includes the ``total`` of all counts and the
    number of distinct merchants, for deriving relative frequencies and class weights.
    """
    counts_df = count_items(JOINED_FEATURES.load(spark, data_dir))
    return with_totals(counts_df).select("item_id", "n", "total", "n_items")


ITEM_FREQUENCIES_SQL = """
SELECT item_id, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total, count(*) OVER () AS n_items
FROM (SELECT unnest(merchant_set) AS item_id FROM joined_features)
WHERE item_id IS NOT NULL GROUP BY item_id
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give each known training *label* the same total weight.

    These are for comparison with the weights used in training, which come from the merchant sets.
    If the two differ significantly, the weighted loss will not balance the labels.
    """
    is_known_label = is_known(F.col("label"), count_classes(spark, data_dir))
    counts_df = count_items(
        _load_training_rows(spark, data_dir).filter(is_known_label), "label"
    )
    return class_weights(counts_df).select("item_id", "n", "weight")


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT label AS item_id, count(*) AS n,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM {sql.TRAINING_ROWS} WHERE label >= 0 AND label < {sql.V} GROUP BY label
"""


def normalized_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and min-max scaled class weights from the training merchant sets.

    A merchant's weight is inversely proportional to its count. Scaling maps the most frequent
    merchant to 0 and the rarest to 1, so rare merchants cannot cause exploding gradients.
    """
    return class_weights(count_items(_load_training_rows(spark, data_dir)))


NORMALIZED_CLASS_WEIGHTS_SQL = (
    f"WITH {sql.CLASS_WEIGHTS_CTES} SELECT * FROM class_weights"
)


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the label's loss weight to each prepared row.

    Unknown labels get weight 0. Known labels absent from the training merchant sets get weight 1,
    the same as the rarest merchant.
    """
    dataset = Dataset(EXAMPLE_SHARDS.load(spark, data_dir))
    is_known_label = is_known(F.col("label"), count_classes(spark, data_dir))
    weighted_df = attach_weights(
        dataset.examples, dataset.class_weights, is_known_label
    )
    return weighted_df.select(*ROW_KEY, "idx", "label", "weight")


ATTACH_CLASS_WEIGHTS_SQL = f"""
WITH {sql.CLASS_WEIGHTS_CTES}
SELECT split, epoch, file_no, row_no, idx, label,
       CASE WHEN label >= 0 AND label < {sql.V} THEN coalesce(normalized_weight, 1) ELSE 0 END
           AS weight
FROM example_shards LEFT JOIN class_weights ON item_id = label
"""


def mask_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count the examples that contribute to loss and accuracy.

    A label is known if it is in the merchant index. ``is_known`` is never null.
    """
    labels_df = JOINED_FEATURES.load(spark, data_dir).select("idx", "label")
    return mask_labels(labels_df, count_classes(spark, data_dir))


MASK_UNKNOWN_LABELS_SQL = f"""
SELECT *, count(*) FILTER (is_known) OVER () AS n_known
FROM (SELECT idx, label, coalesce(label >= 0 AND label < {sql.V}, false) AS is_known
      FROM joined_features)
"""


def approx_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the raw columns in a single scan, for sizing embedding tables.

    Returns one row per column. ``estimate`` is exact up to about 30,000 distinct values, with
    roughly 0.5% error above that. ``n_values``, the non-null row count, is always exact.
    """
    features = {
        **{
            name: F.col(name)
            for name in ("user_id", "merchant_id", "product_type", "email")
        },
        **{name: F.col("billing_address")[name] for name in ("city", "region")},
    }
    return estimate_distinct_counts(APPLICATIONS.load(spark, data_dir), features)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 0.1% of the raw log, with approximate counts.

    There are no false negatives, and merchants at or below half the threshold are never returned.
    The count error is less than 1/4000 of ``total``. Rows are not deduplicated.
    """
    return find_frequent_values(
        APPLICATIONS.load(spark, data_dir), "merchant_id", one_in=1000
    )
