"""Incrementally update each user's merchant set without rereading historical applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SET_COLUMN
from tillcast.operators.dictionary import with_class_indices
from tillcast.operators.history import chronological_sort_key
from tillcast.sources.keyed_table import KeyedTable


def merge_item_sets(
    applications: DataFrame, dictionary: DataFrame, path: str, delivery: int
) -> None:
    """Upsert batch number ``delivery`` into the table at ``path``, creating the table if needed.

    Alongside each set, the table tracks the latest application per merchant, so late-arriving rows
    are ordered correctly and duplicates have no effect. Only users in the batch are written.
    Batches may arrive in any order, and merging is idempotent for a given batch number.
    """
    table = KeyedTable(applications.sparkSession, path, ["user_id"])
    visits = applications.dropna(subset=["user_id", "merchant_id"]).select(
        "user_id",
        "merchant_id",
        chronological_sort_key().alias("latest"),
        F.lit(True).alias("was_new"),
    )
    if table.versions():
        existing = table.read(matching=visits.select("user_id"))
        existing_visits = existing.select(
            "user_id", F.inline("visits"), F.lit(False).alias("was_new")
        )
        visits = visits.unionByName(existing_visits)

    was_new = F.bool_and("was_new").alias("was_new")
    latest_visits = visits.groupBy("user_id", "merchant_id").agg(
        F.max("latest").alias("latest"), was_new
    )
    entries = F.collect_list(F.struct("latest", "merchant_id", "class_no"))
    users = (
        with_class_indices(latest_visits, dictionary, "class_no")
        .groupBy("user_id")
        .agg(F.sort_array(entries, asc=False).alias("entries"), was_new)
        .select(
            "user_id",
            F.col("entries.class_no").alias(SET_COLUMN),
            F.transform("entries", lambda entry: entry.dropFields("class_no")).alias(
                "visits"
            ),
            "was_new",
        )
    )
    table.upsert(users, delivery)


def read_item_sets(spark: SparkSession, path: str) -> DataFrame:
    """Return each user's merchant set with its change ``status`` in the latest batch."""
    table = KeyedTable(spark, path, ["user_id"])
    users = table.read()
    latest_version = table.versions()[-1]
    status = (
        F.when(F.col("version") != latest_version, "untouched")
        .when(F.col("was_new"), "inserted")
        .otherwise("updated")
    )
    return users.select("user_id", SET_COLUMN, status.alias("status"))
