"""Per-user features, category indexes and dictionaries built from the raw application log.

A user's *cutoff* is the date of their latest application, and their *history* is their applications
before that date. Duplicate applications are counted once throughout.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    CATEGORY_COLUMNS,
    NUMERIC_FEATURES,
    SET_COLUMN,
    VECTOR_COLUMNS,
)
from tillcast.functions.emails import domain_suffix, email_domain
from tillcast.operators import history
from tillcast.operators.code_books import apply_category_indexes, fit_category_indexes
from tillcast.operators.dictionary import (
    merchant_sets,
    build_merchant_dictionary,
    with_class_indices,
)
from tillcast.operators.scaling import apply_minmax_scaling, fit_minmax_ranges
from tillcast.plans import features, merge_sets
from tillcast.queries import sql_parts as sql
from tillcast.sources.storage import resolve_output_dir, replace_table
from tillcast.sources.tables import APPLICANTS, APPLICATIONS, MERCHANT_INDEX, MERCHANTS

# Applications before this date are historical: used for fitting, or treated as already stored.
NEW_DATA_START_DATE = date(2024, 7, 1)

TOTALS_AND_MEANS = NUMERIC_FEATURES[:10]
DAY_COUNTS = NUMERIC_FEATURES[10:]

_HISTORY_CTES = """
dated AS (
    SELECT *, started_at::DATE AS day, max(day) OVER (PARTITION BY user_id) AS cutoff_date
    FROM (SELECT DISTINCT * FROM applications WHERE user_id IS NOT NULL)
),
history AS (SELECT * FROM dated WHERE day < cutoff_date)"""


def _is_historical(time_column: str) -> Column:
    return F.col(time_column) < F.lit(NEW_DATA_START_DATE)


def _load_user_log(
    spark: SparkSession, data_dir: str, drop_repeats: bool = True
) -> history.UserLog:
    return history.UserLog(APPLICATIONS.load(spark, data_dir), drop_repeats)


def _build_profiles(
    spark: SparkSession, data_dir: str, drop_repeats: bool = True
) -> DataFrame:
    return _load_user_log(spark, data_dir, drop_repeats).summarize(history.profiles)


def entity_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's history into counts, capture rate, and mean and maximum amounts.

    Returns one row per user who applied on more than one day. The latest day is excluded to avoid
    label leakage. Means ignore nulls, and outliers are not clipped.
    """
    return _build_profiles(spark, data_dir).select("user_id", *TOTALS_AND_MEANS)


ENTITY_AGGREGATES_SQL = f"""
WITH {_HISTORY_CTES}
SELECT user_id, count(*) AS start_count, count(*) FILTER (captured) AS capture_count,
       capture_count / start_count AS capture_rate, avg(amount_requested) AS mean_amount_requested,
       max(amount_requested) AS max_amount_requested,
       avg(downpayment_amount) AS mean_downpayment_amount, avg(loan_amount) AS mean_loan_amount,
       avg(term) AS mean_term, avg(annual_income) AS mean_annual_income, avg(fico) AS mean_fico
FROM history GROUP BY user_id
"""


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's age, account age and recency in days, as of the cutoff.

    Account age is measured from the first application, and recency from the last one before the
    cutoff. Birth dates are not checked for plausibility, and a missing one yields a null age.
    """
    profiles = _build_profiles(spark, data_dir, drop_repeats=False)
    profiles_with_age = history.with_user_age(
        profiles, APPLICANTS.load(spark, data_dir)
    )
    return profiles_with_age.select("user_id", "cutoff_date", *DAY_COUNTS)


RECENCY_DAYS_SQL = f"""
WITH {_HISTORY_CTES}
SELECT user_id, cutoff_date, (cutoff_date - birth_date)::INT AS user_age_days,
       (cutoff_date - min(day))::INT AS account_age_days,
       (cutoff_date - max(day))::INT AS time_since_last_app_days
FROM history LEFT JOIN applicants USING (user_id) GROUP BY user_id, cutoff_date, birth_date
"""


def latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry, product, email and address from the latest application in each user's history.

    All values, including nulls, come from that one application, so they form a consistent snapshot.
    Ties on start time go to the higher application id.
    """
    profiles = _build_profiles(spark, data_dir, drop_repeats=False).select(
        "user_id", "latest"
    )
    return history.with_latest_attributes(
        profiles, MERCHANTS.load(spark, data_dir)
    ).select(
        "user_id",
        "application_id",
        "merchant_industry",
        "product_type",
        "email",
        "city",
        "region",
    )


LATEST_ATTRIBUTES_SQL = f"""
WITH {_HISTORY_CTES}
SELECT user_id, application_id, industry AS merchant_industry, product_type, email,
       billing_address.city AS city, billing_address.region AS region
FROM history LEFT JOIN merchants USING (merchant_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, application_id DESC) = 1
"""


def email_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the domain and domain suffix from each application's email address.

    Addresses are nearly unique, but domains are shared by many users and so are useful features.
    Surrounding whitespace and case are normalized; otherwise malformed addresses yield nulls.
    """
    domains = APPLICATIONS.load(spark, data_dir).select(
        "application_id", email_domain(F.col("email")).alias("email_domain")
    )
    suffix = domain_suffix(F.col("email_domain"))
    return domains.distinct().withColumn("email_domain_suffix", suffix)


def _with_domains_sql(source_sql: str) -> str:
    return rf"""
SELECT *, string_split(email_domain, '.')[-1] AS email_domain_suffix FROM (
    SELECT *, trim(email, E' \t\r\n') AS address, string_split(address, '@') AS parts,
           string_split(parts[2], '.') AS domain_labels,
           CASE WHEN NOT regexp_matches(address, '[ \t\r\n]') AND len(parts) = 2 AND parts[1] <> ''
                     AND len(domain_labels) >= 2 AND NOT list_contains(domain_labels, '')
                THEN lower(parts[2]) END AS email_domain
    FROM ({source_sql})
)"""


EMAIL_DOMAIN_FEATURES_SQL = f"""
SELECT application_id, email_domain, email_domain_suffix
FROM ({_with_domains_sql("SELECT DISTINCT application_id, email FROM applications")})
"""


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save min-max ranges on historical applications, then scale all applications.

    Newer values may fall outside [0, 1] and are not clipped. A column that was constant during
    fitting scales to 0.5.
    """
    applications = APPLICATIONS.load(spark, data_dir)
    fitted_ranges = fit_minmax_ranges(
        applications.filter(_is_historical("started_at")), history.AVERAGED_COLUMNS
    )
    output_path = resolve_output_dir(spark, "ranges", output_dir)
    saved_ranges = replace_table(fitted_ranges, output_path)
    scaled_df = apply_minmax_scaling(
        history.deduplicate_applications(applications), saved_ranges
    )
    return scaled_df.select(
        "application_id", *[f"{name}_minmax" for name in history.AVERAGED_COLUMNS]
    )


def _scaled_sql(column: str, fit_predicate: str) -> str:
    min_sql, max_sql = (
        f"{agg}({column}::DOUBLE) FILTER ({fit_predicate}) OVER ()"
        for agg in ("min", "max")
    )
    return f"""CASE WHEN {column} IS NOT NULL AND {min_sql} = {max_sql} THEN 0.5
                    ELSE ({column} - {min_sql}) / ({max_sql} - {min_sql}) END"""


_OLD_SQL = f"started_at < DATE '{NEW_DATA_START_DATE}'"
MINMAX_SCALE_SQL = f"""
SELECT application_id,
       {", ".join(f"{_scaled_sql(name, _OLD_SQL)} AS {name}_minmax" for name in history.AVERAGED_COLUMNS)}
FROM (SELECT DISTINCT * FROM applications)
"""

INDEXED_COLUMNS = ("merchant_industry", "product_type", "city", "region")


def index_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save category indexes on historical applications, then encode all applications.

    The most frequent value gets index 0. Nulls and values unseen during fitting share the first
    unused index.
    """
    categories = APPLICATIONS.load(spark, data_dir).select(
        "application_id",
        "started_at",
        "merchant_id",
        "product_type",
        "billing_address.*",
    )
    categories = history.with_industry(categories, MERCHANTS.load(spark, data_dir))
    historical_df = (
        categories.filter(_is_historical("started_at"))
        .select("application_id", *INDEXED_COLUMNS)
        .distinct()
    )
    output_path = resolve_output_dir(spark, "code-books", output_dir)
    category_indexes = replace_table(
        fit_category_indexes(historical_df, INDEXED_COLUMNS), output_path
    )
    output_columns = {name: f"{name}_idx" for name in INDEXED_COLUMNS}
    indexed_df = apply_category_indexes(categories, category_indexes, output_columns)
    return indexed_df.select("application_id", *output_columns.values()).distinct()


def _codes_sql(source_sql: str, columns: tuple[str, ...], fit_predicate: str) -> str:
    index_ctes = ", ".join(
        f"""{name}_book AS (
            SELECT {name}, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS {name}_code
            FROM texts WHERE {fit_predicate} AND {name} IS NOT NULL GROUP BY {name})"""
        for name in columns
    )
    index_exprs = ", ".join(
        f"coalesce({name}_code, (SELECT count(*) FROM {name}_book)) AS {name}_idx"
        for name in columns
    )
    joins = " ".join(f"LEFT JOIN {name}_book USING ({name})" for name in columns)
    return f"WITH texts AS ({source_sql}), {index_ctes} SELECT texts.*, {index_exprs} FROM texts {joins}"


_TEXTS_SQL = """
SELECT DISTINCT application_id, started_at, industry AS merchant_industry, product_type,
       billing_address.city AS city, billing_address.region AS region
FROM applications LEFT JOIN merchants USING (merchant_id)"""
INDEX_CATEGORIES_SQL = f"""
SELECT application_id, merchant_industry_idx, product_type_idx, city_idx, region_idx
FROM ({_codes_sql(_TEXTS_SQL, INDEXED_COLUMNS, _OLD_SQL)})
"""


def top_item_vocab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionary of the 10,000 most frequent merchants in users' histories.

    ``merchant_idx`` is the zero-based frequency rank. Applications on a user's cutoff date are
    excluded, so labels do not leak into the set of predictable merchants.
    """
    visits = _load_user_log(spark, data_dir).summarize(history.visits)
    output_path = resolve_output_dir(spark, "dictionary", output_dir)
    return replace_table(build_merchant_dictionary(visits), output_path)


TOP_ITEM_VOCAB_SQL = f"""
WITH {_HISTORY_CTES}
SELECT merchant_id, row_number() OVER (ORDER BY count(*) DESC, merchant_id) - 1 AS merchant_idx,
       count(*) AS n
FROM history WHERE merchant_id IS NOT NULL GROUP BY merchant_id QUALIFY merchant_idx < 10000
"""


def collect_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the merchants in each user's history as class indices, most recent first.

    Merchants are deduplicated and lists are not truncated. All out-of-vocabulary merchants share
    one index, which can therefore appear more than once.
    """
    user_log = _load_user_log(spark, data_dir, drop_repeats=False)
    dictionary = MERCHANT_INDEX.load(spark, data_dir)
    return user_log.summarize(
        lambda df: merchant_sets(history.visits(df).drop("n"), dictionary)
    )


COLLECT_ITEM_SETS_SQL = f"""
WITH {_HISTORY_CTES},
visits AS (
    SELECT *, coalesce(merchant_idx, {sql.V}) AS class_no
    FROM history LEFT JOIN merchant_index USING (merchant_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, merchant_id ORDER BY started_at DESC, application_id DESC) = 1
)
SELECT user_id, coalesce(list(class_no ORDER BY started_at DESC, application_id DESC)
                         FILTER (merchant_id IS NOT NULL), []) AS merchant_set
FROM visits GROUP BY user_id
"""


def next_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user with the merchant of the first application after their history.

    Returns one row per user with history. Null and out-of-vocabulary merchants map to the "other"
    class, which training ignores.
    """
    targets = _build_profiles(spark, data_dir).select(
        "user_id",
        "cutoff_date",
        F.col("start_count").alias("n_history"),
        "next.application_id",
        "next.merchant_id",
    )
    labelled_df = with_class_indices(
        targets, MERCHANT_INDEX.load(spark, data_dir), "label"
    )
    return labelled_df.select(*targets.columns, "label")


NEXT_ITEM_LABELS_SQL = f"""
WITH {_HISTORY_CTES}
SELECT user_id, cutoff_date, n_history, application_id, merchant_id,
       coalesce(merchant_idx, {sql.V}) AS label
FROM dated
JOIN (SELECT user_id, count(*) AS n_history FROM history GROUP BY user_id) USING (user_id)
LEFT JOIN merchant_index USING (merchant_id)
WHERE day = cutoff_date
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at, application_id) = 1
"""


def join_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw (unscaled, unencoded) features and next merchant.

    ``build_feature_table`` scales and indexes these values. The raw form is useful for debugging
    unexpected predictions.
    """
    applicants = APPLICANTS.load(spark, data_dir)
    merchants = MERCHANTS.load(spark, data_dir)
    user_features = features.user_features(
        _load_user_log(spark, data_dir), applicants, merchants
    )
    return user_features.drop("returned", "visits")


JOIN_EXAMPLES_SQL = f"""
SELECT user_id, {", ".join((*NUMERIC_FEATURES, *features.CATEGORIES))}, merchant_id AS next_merchant_id
FROM ({ENTITY_AGGREGATES_SQL})
JOIN ({RECENCY_DAYS_SQL}) USING (user_id)
JOIN ({_with_domains_sql(LATEST_ATTRIBUTES_SQL)}) USING (user_id)
JOIN ({NEXT_ITEM_LABELS_SQL}) USING (user_id)
"""


def _select_compact_features(features_df: DataFrame) -> DataFrame:
    return features_df.select(
        "idx",
        F.array(*[F.col(name)["values"][0] for name in VECTOR_COLUMNS]).alias(
            "numeric_features"
        ),
        F.array(*CATEGORY_COLUMNS).alias("codes"),
        SET_COLUMN,
        "label",
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the joined feature table, and read it back in compact form.

    Returns one row per user with history. The dictionary, category indexes and min-max ranges are
    fitted on these users and saved alongside the table.
    """
    input_paths = (
        table.path_in(data_dir) for table in (APPLICATIONS, APPLICANTS, MERCHANTS)
    )
    output_path = resolve_output_dir(spark, "features", output_dir)
    return _select_compact_features(
        features.build_feature_table(spark, *input_paths, output_path)
    )


BUILD_FEATURE_TABLE_SQL = f"""
WITH merchant_index AS ({TOP_ITEM_VOCAB_SQL})
SELECT user_id AS idx,
       [{", ".join(_scaled_sql(name, "true") for name in NUMERIC_FEATURES)}] AS numeric_features,
       [{", ".join(f"{name}_idx" for name in features.CATEGORIES)}] AS codes, merchant_set, label
FROM ({_codes_sql(JOIN_EXAMPLES_SQL, features.CATEGORIES, "true")})
JOIN ({COLLECT_ITEM_SETS_SQL}) USING (user_id)
JOIN ({NEXT_ITEM_LABELS_SQL}) USING (user_id)
"""


def features_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build point-in-time user features from applications before ``NEW_DATA_START_DATE``.

    Each user is labelled with their first merchant on or after that date, or with the unknown label
    if they have not applied since. The min-max ranges, category indexes and dictionary match the
    historical feature table, so a model trained on that table can be backtested on later data. The
    schema matches :func:`build_feature_table`.
    """
    applications, *dimension_dfs = (
        table.load(spark, data_dir) for table in (APPLICATIONS, APPLICANTS, MERCHANTS)
    )
    output_path = resolve_output_dir(spark, "features", output_dir)
    features.fit_features(
        applications.filter(_is_historical("started_at")), *dimension_dfs, output_path
    )
    return _select_compact_features(
        features.apply_features(
            applications, *dimension_dfs, output_path, NEW_DATA_START_DATE
        )
    )


def merge_item_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write merchant sets for historical applications (by ``received_at``), then upsert the rest.

    The upsert reads only the stored table and the new rows. No per-user cutoff applies. ``status``
    indicates whether each user was inserted, updated or untouched by the new rows.
    """
    applications = APPLICATIONS.load(spark, data_dir)
    dictionary = MERCHANT_INDEX.load(spark, data_dir)
    output_path = resolve_output_dir(spark, "merchant-sets", output_dir)
    is_historical = _is_historical("received_at")
    merge_sets.merge_item_sets(
        applications.filter(is_historical), dictionary, output_path, delivery=0
    )
    merge_sets.merge_item_sets(
        applications.filter(~is_historical), dictionary, output_path, delivery=1
    )
    return merge_sets.read_item_sets(spark, output_path)


MERGE_ITEM_SETS_SQL = f"""
WITH visits AS (
    SELECT *, coalesce(merchant_idx, {sql.V}) AS class_no,
           received_at < DATE '{NEW_DATA_START_DATE}' AS is_old,
           row_number() OVER (
               PARTITION BY user_id, merchant_id ORDER BY started_at DESC, application_id DESC
           ) AS age
    FROM applications LEFT JOIN merchant_index USING (merchant_id)
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
)
SELECT user_id,
       list(class_no ORDER BY started_at DESC, application_id DESC) FILTER (age = 1)
           AS merchant_set,
       CASE WHEN bool_and(is_old) THEN 'untouched' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS status
FROM visits GROUP BY user_id
"""
