"""Build the joined feature table from the raw application log, with one labelled example per user.

::

    joined_features/    the 22 columns that dataset preparation reads
    merchant_index/     the merchant dictionary
    ranges/, code_books/    the fitted min-max ranges and category indexes
    users/              the features before scaling and indexing, the visits, and the next merchant

A model is only valid for the scaling ranges, category indexes and classes it was trained on. Later
logs must therefore be encoded with the artifacts saved here, using :func:`apply_feature_table`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    CATEGORY_COLUMNS,
    JOINED_COLUMNS,
    NUMERIC_FEATURES,
    VECTOR_COLUMNS,
)
from tillcast.functions.emails import domain_suffix, email_domain
from tillcast.functions.vectors import dense_vector
from tillcast.operators import history
from tillcast.operators.code_books import apply_category_indexes, fit_category_indexes
from tillcast.operators.dictionary import (
    DICTIONARY_SIZE,
    merchant_sets,
    build_merchant_dictionary,
    with_class_indices,
)
from tillcast.operators.scaling import apply_minmax_scaling, fit_minmax_ranges
from tillcast.parallel import map_concurrently, run_concurrently
from tillcast.sources.storage import materialize, read_json, replace_table, write_json
from tillcast.sources.tables import APPLICANTS, APPLICATIONS, MERCHANT_INDEX, MERCHANTS

# The source string column for each of CATEGORY_COLUMNS, in the same order.
CATEGORIES = (
    "merchant_industry",
    "product_type",
    "email_domain",
    "email_domain_suffix",
    "city",
    "region",
)


def user_features(
    log: history.UserLog, applicants: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute each user's 13 numeric and six categorical features.

    The result also includes ``visits``, the ``returned`` flag and ``next_merchant_id``.
    """
    profiles = log.summarize(partial(history.profiles, with_visits=True))
    users = history.with_latest_attributes(
        history.with_user_age(profiles, applicants), merchants
    )
    return (
        users.withColumn("email_domain", email_domain(F.col("email")))
        .withColumn("email_domain_suffix", domain_suffix(F.col("email_domain")))
        .withColumn("next_merchant_id", F.col("next.merchant_id"))
        .withColumn("returned", F.col("next").isNotNull())
        .select(
            "user_id",
            *NUMERIC_FEATURES,
            *CATEGORIES,
            "next_merchant_id",
            "returned",
            "visits",
        )
    )


def _explode_visits(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.inline("visits"))


def _encode_features(
    users: DataFrame,
    ranges: DataFrame,
    category_indexes: DataFrame,
    dictionary: DataFrame,
    *keep: str,
) -> DataFrame:
    """Encode materialized :func:`user_features` output as ``JOINED_COLUMNS`` plus ``keep``."""

    def scale_and_index() -> DataFrame:
        scaled = apply_minmax_scaling(users.drop("visits"), ranges)
        return apply_category_indexes(
            scaled, category_indexes, dict(zip(CATEGORIES, CATEGORY_COLUMNS))
        )

    encoded, item_sets = run_concurrently(
        users.sparkSession,
        scale_and_index,
        lambda: merchant_sets(_explode_visits(users), dictionary),
    )
    with_next_merchant = encoded.withColumn("merchant_id", F.col("next_merchant_id"))
    with_item_sets = history.join_by_user(with_next_merchant, item_sets)
    vectors = dict(
        zip(
            VECTOR_COLUMNS,
            [dense_vector(f"{name}_minmax") for name in NUMERIC_FEATURES],
        )
    )
    labelled = with_class_indices(with_item_sets, dictionary, "label")
    return labelled.withColumns({"idx": F.col("user_id"), **vectors}).select(
        *JOINED_COLUMNS, *keep
    )


def has_feature_table(spark: SparkSession, output_dir: str) -> bool:
    return read_json(spark, f"{output_dir}/features.json", default={}).get(
        "complete", False
    )


def _read_inputs(
    spark: SparkSession,
    applications_path: str,
    applicants_path: str,
    merchants_path: str,
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: APPLICATIONS.read(spark, applications_path),
        lambda: APPLICANTS.read(spark, applicants_path),
        lambda: MERCHANTS.read(spark, merchants_path),
    )


def fit_features(
    applications: DataFrame,
    applicants: DataFrame,
    merchants: DataFrame,
    output_dir: str,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Build the feature table from DataFrames instead of paths. See :func:`build_feature_table`."""
    spark = applications.sparkSession
    write_json(spark, f"{output_dir}/features.json", {"complete": False})
    users = user_features(history.UserLog(applications), applicants, merchants)
    users = replace_table(users, f"{output_dir}/users")
    fitters = {
        "ranges": lambda: fit_minmax_ranges(users, NUMERIC_FEATURES),
        "code_books": lambda: fit_category_indexes(users, CATEGORIES),
        "merchant_index": lambda: build_merchant_dictionary(
            _explode_visits(users), dictionary_size
        ),
    }
    artifacts = map_concurrently(
        spark, fitters, lambda n: replace_table(fitters[n](), f"{output_dir}/{n}")
    )
    joined = replace_table(
        _encode_features(users, *artifacts.values()), f"{output_dir}/joined_features"
    )
    write_json(spark, f"{output_dir}/features.json", {"complete": True})
    return joined


def apply_features(
    applications: DataFrame,
    applicants: DataFrame,
    merchants: DataFrame,
    fitted_dir: str,
    cutoff: date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the :func:`apply_feature_table` rows, with ``keep`` columns of :func:`user_features`."""
    spark = applications.sparkSession
    if not has_feature_table(spark, fitted_dir):
        raise FileNotFoundError(f"no finished feature table in {fitted_dir}")
    log, ranges, category_indexes, dictionary = run_concurrently(
        spark,
        lambda: history.UserLog(applications, cutoff=cutoff),
        lambda: spark.read.parquet(f"{fitted_dir}/ranges"),
        lambda: spark.read.parquet(f"{fitted_dir}/code_books"),
        lambda: MERCHANT_INDEX.read(spark, f"{fitted_dir}/merchant_index"),
    )
    users = materialize(user_features(log, applicants, merchants), "users")
    return _encode_features(users, ranges, category_indexes, dictionary, *keep)


def build_feature_table(
    spark: SparkSession,
    applications_path: str,
    applicants_path: str,
    merchants_path: str,
    output_dir: str,
    dictionary_size: int = DICTIONARY_SIZE,
    before: date | None = None,
) -> DataFrame:
    """Write the feature table and its fitted artifacts, overwriting any previous output.

    Numeric features are scaled to 0..1 and categorical features are indexed by frequency, over all
    users with a history. The ``dictionary_size`` most frequent merchants in those histories become
    the classes. If ``before`` is set, only applications started before that date are used.
    """
    applications, *dimensions = _read_inputs(
        spark, applications_path, applicants_path, merchants_path
    )
    if before:
        applications = applications.filter(F.col("started_at") < F.lit(before))
    return fit_features(applications, *dimensions, output_dir, dictionary_size)


def apply_feature_table(
    spark: SparkSession,
    applications_path: str,
    applicants_path: str,
    merchants_path: str,
    fitted_dir: str,
    output_dir: str,
    cutoff: date | None = None,
) -> DataFrame:
    """Write ``joined_features`` using a previous run's ranges, category indexes and dictionary.

    With a ``cutoff``, each user's features use only data before that date, and the label is their
    first merchant on or after it. A past date gives an out-of-time test set. Tomorrow's date gives
    every user's current features, with an unknown label, for inference.
    """
    inputs = _read_inputs(spark, applications_path, applicants_path, merchants_path)
    joined = apply_features(*inputs, fitted_dir, cutoff)
    return replace_table(joined, f"{output_dir}/joined_features")
