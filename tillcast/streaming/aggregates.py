"""Streaming aggregations, each written to a keyed table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.class_weights import class_weights, count_items
from tillcast.operators.history import chronological_sort_key, deduplicate_applications
from tillcast.operators.metrics import compute_masked_metrics, outcomes_from_scores
from tillcast.operators.splits import one_pass
from tillcast.operators.step_logs import EPOCH_KEY
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming.copies import deduplicate_within_batches
from tillcast.streaming.runner import start, upsert_changes


def pass_metrics_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/metrics", EPOCH_KEY)


def track_pass_metrics(
    scored: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain loss and accuracy per validation pass, averaged over rows, not micro-batches."""
    spark = scored.sparkSession
    metrics = compute_masked_metrics(outcomes_from_scores(scored), EPOCH_KEY)
    write_batch = partial(upsert_changes, pass_metrics_table(spark, output_dir))
    writer = metrics.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(spark, writer, output_dir, interval)


def class_weights_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/class_weights", ["item_id"])


def track_class_weights(
    examples: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain merchant counts and recompute the class weights after each micro-batch.

    A change in the minimum or maximum count affects every weight, so the table is overwritten.
    """
    spark = examples.sparkSession
    counts_table = KeyedTable(spark, f"{output_dir}/counts", ["item_id"])
    weights_table = class_weights_table(spark, output_dir)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_changes(counts_table, updates_df, batch_id)
        weights_table.replace(class_weights(counts_table.read()), batch_id)

    writer = (
        count_items(one_pass(examples))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return start(spark, writer, output_dir, interval)


def user_features_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/users", ["user_id"])


def track_user_features(
    applications: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one feature row per user, dropping duplicate applications however late they are."""
    spark = applications.sparkSession
    last_value_columns = ("merchant_id", "product_type")
    user_applications = applications.dropna(subset="user_id").select(
        "application_id",
        "user_id",
        "started_at",
        "captured",
        "amount_requested",
        *last_value_columns,
    )
    latest = F.max(chronological_sort_key(*last_value_columns))
    user_features = (
        deduplicate_applications(deduplicate_within_batches(user_applications))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("start_count"),
            F.count_if("captured").alias("capture_count"),
            (F.count_if("captured") / F.count("*")).alias("capture_rate"),
            F.avg("amount_requested").alias("mean_amount_requested"),
            F.max("amount_requested").alias("max_amount_requested"),
            F.to_date(F.min("started_at")).alias("first_date"),
            F.to_date(latest["started_at"]).alias("last_date"),
            *[latest[name].alias(f"last_{name}") for name in last_value_columns],
        )
    )
    write_batch = partial(upsert_changes, user_features_table(spark, output_dir))
    writer = user_features.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(spark, writer, output_dir, interval, large_state=True)
