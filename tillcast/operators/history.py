"""Per-user features computed from applications before the user's latest application date.

That date is the user's *cutoff* and the applications before it are their *history*. The first
application on the cutoff date is the prediction target.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.limits import BLOCK_ROWS
from tillcast.operators.hot_keys import find_hot_keys
from tillcast.operators.lookup import lookup_join

AVERAGED_COLUMNS = (
    "amount_requested",
    "downpayment_amount",
    "loan_amount",
    "term",
    "annual_income",
    "fico",
)


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate by ``application_id``. Redelivered records are exact copies."""
    return applications.dropDuplicates(["application_id"])


def chronological_sort_key(*extra_columns: str) -> Column:
    """Build a struct that sorts by start time, then id, with ``extra_columns`` as payload."""
    return F.struct("started_at", "application_id", *extra_columns)


def _with_user_window_columns(log: DataFrame, drop_repeats: bool) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    if not drop_repeats:
        return log.withColumn("cutoff_date", F.max("day").over(user_window))
    id_window = user_window.orderBy("application_id")
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (
        F.lag("application_id").over(id_window).eqNullSafe(F.col("application_id"))
    )
    df = log.withColumns(
        {"cutoff_date": F.max("day").over(full_window), "is_repeat": is_duplicate}
    )
    return df.filter("NOT is_repeat")


class UserLog:
    """Deduplicated applications per user, with their ``day`` and the user's ``cutoff_date``.

    Most users go through a single window, whose shuffle is reused by all later per-user steps.
    Shared accounts can heavily skew the log, so hot users are handled separately. Their cutoffs
    are broadcast, and their rows stay distributed across partitions until they are aggregated.

    Duplicates only affect counts and means, so callers that need neither can disable
    ``drop_repeats``. If given, ``cutoff`` overrides the cutoff date for all users.
    """

    def __init__(
        self,
        applications: DataFrame,
        drop_repeats: bool = True,
        cutoff: date | None = None,
    ) -> None:
        log = applications.filter("user_id IS NOT NULL").withColumn(
            "day", F.to_date("started_at")
        )
        max_rows = BLOCK_ROWS.of(log.sparkSession)
        cutoffs = find_hot_keys(
            log, F.col("user_id"), max_rows, F.max("day").alias("cutoff_date")
        )
        regular_df = (
            log if cutoffs is None else log.join(cutoffs, "user_id", "left_anti")
        )
        self._parts = [_with_user_window_columns(regular_df, drop_repeats)]
        if cutoffs is not None:
            hot_df = log.join(cutoffs, "user_id")
            self._parts.append(
                deduplicate_applications(hot_df) if drop_repeats else hot_df
            )
        if cutoff:
            self._parts = [
                part.withColumn("cutoff_date", F.lit(cutoff)) for part in self._parts
            ]

    def summarize(self, agg_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an aggregation that processes each user independently, such as :func:`profiles`."""
        return reduce(DataFrame.unionByName, map(agg_fn, self._parts))


def profiles(log: DataFrame, with_visits: bool = False) -> DataFrame:
    """Compute totals, means and day counts, returning one row per user with history.

    ``latest`` is the last application in the history and ``next`` is the first one after it.
    Spark prunes the columns the caller does not select. ``with_visits`` adds the user's
    :func:`visits` as an array by pre-aggregating per merchant, which needs no extra shuffle.
    """
    in_history = F.col("day") < F.col("cutoff_date")

    def history(name: str) -> Column:
        return F.when(in_history, F.col(name))

    attributes = chronological_sort_key(
        "merchant_id", "product_type", "email", "billing_address"
    )
    agg_specs = {
        "cutoff_date": (F.max, F.col("cutoff_date")),
        "start_count": (F.sum, in_history.cast("long")),
        "capture_count": (F.sum, history("captured").eqNullSafe(True).cast("long")),
        "max_amount_requested": (F.max, history("amount_requested")),
        **{f"sum_{c}": (F.sum, history(c).cast("double")) for c in AVERAGED_COLUMNS},
        **{
            f"n_{c}": (F.sum, history(c).isNotNull().cast("long"))
            for c in AVERAGED_COLUMNS
        },
        "first_day": (F.min, F.col("day")),
        "last_day": (F.max, history("day")),
        "latest": (F.max, F.when(in_history, attributes)),
        "next": (F.min, F.when(~in_history, chronological_sort_key("merchant_id"))),
    }
    aggregates = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items()
    ]
    if with_visits:
        log = log.groupBy("user_id", "merchant_id").agg(*aggregates)
        latest = F.struct("latest.started_at", "latest.application_id").alias("latest")
        visit = F.struct("merchant_id", F.col("start_count").alias("n"), latest)
        aggregates = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()
        ]
        aggregates.append(
            F.collect_list(F.when(F.col("start_count") > 0, visit)).alias("visits")
        )
    users = log.groupBy("user_id").agg(*aggregates).filter("start_count > 0")
    return users.withColumns(
        {
            "capture_rate": F.try_divide("capture_count", "start_count"),
            **{
                f"mean_{c}": F.try_divide(f"sum_{c}", f"n_{c}")
                for c in AVERAGED_COLUMNS
            },
            "account_age_days": F.datediff("cutoff_date", "first_day"),
            "time_since_last_app_days": F.datediff("cutoff_date", "last_day"),
        }
    )


def visits(log: DataFrame) -> DataFrame:
    """Aggregate history by user and merchant into a count ``n`` and the ``latest`` application.

    Applications with a null merchant form their own group, so every user with history appears.
    """
    return (
        log.filter("day < cutoff_date")
        .groupBy("user_id", "merchant_id")
        .agg(F.count("*").alias("n"), F.max(chronological_sort_key()).alias("latest"))
    )


def join_by_user(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two tables with one row per user. Both grow with the log.

    Without the hint, Spark uses compressed size estimates and may broadcast millions of users.
    """
    return left.join(right.hint("merge"), "user_id", how)


def with_user_age(users: DataFrame, applicants: DataFrame) -> DataFrame:
    """Add ``user_age_days`` at the cutoff. Both sides are unique by user, so there is no skew."""
    joined = join_by_user(users, applicants.select("user_id", "birth_date"), "left")
    age = F.datediff("cutoff_date", "birth_date")
    return joined.withColumn("user_age_days", age).drop("birth_date")


def with_industry(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_industry``, looked up by ``merchant_id``."""
    industries = merchants.select(
        "merchant_id", F.col("industry").alias("merchant_industry")
    )
    return lookup_join(df, industries, "merchant_id")


def with_latest_attributes(users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Flatten ``latest`` into columns. Nulls are not filled from older applications."""
    flattened = users.select("*", "latest.*", "latest.billing_address.*")
    return with_industry(
        flattened.drop("latest", "billing_address", "started_at"), merchants
    )
