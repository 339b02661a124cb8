"""Metric series and summaries built from per-step training logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import TRAIN, VALIDATION
from tillcast.functions.vectors import finite_or_null
from tillcast.operators.ordering import preceding_rows_window, with_running_aggregates

EPOCH_KEY = ("run_id", "epoch")

# Accuracies are rounded before comparison, so floating-point summation order cannot break a tie.
ACCURACY_DECIMALS = 9

# Sentinel step for epoch-level values.
EPOCH_SUMMARY_STEP = -1

# Training dashboard tags, mapped to their source columns.
BATCH_LOSS_TAG = "Loss/train_batch"
STEP_TAGS = {
    BATCH_LOSS_TAG: "loss",
    "Loss/train_running_average": "running_loss",
    "Accuracy/train_batch": "shown_accuracy",
}
EPOCH_TAGS = {"Accuracy/train_average_for_epoch": "accuracy"}
VALIDATION_TAGS = {"Loss/validation": "loss", "Accuracy/validation": "accuracy"}


def _deduplicate_steps(logs: DataFrame, *key: str) -> DataFrame:
    metrics = [
        finite_or_null(F.max_by(m, "logged_at")).alias(m) for m in ("loss", "accuracy")
    ]
    return logs.groupBy(*key, "step").agg(*metrics)


def get_latest_records(logs: DataFrame, phase: str) -> DataFrame:
    """Return the latest record per step of ``phase``, replacing non-finite metrics with null."""
    return _deduplicate_steps(logs.filter(F.col("phase") == phase), *EPOCH_KEY)


def _is_sampled(interval: int) -> Column:
    return F.col("step") % interval == 0


def with_running_metrics(
    records: DataFrame, sampled: Column, n_rows: int, key: Sequence[str] = EPOCH_KEY
) -> DataFrame:
    """Add running metrics to each step of an epoch. ``n_rows`` is the approximate record count.

    ``running_loss`` is the mean of the ``n_steps`` losses so far. ``shown_accuracy`` and
    ``mean_accuracy`` are the latest and mean non-null accuracy of the ``sampled`` steps so far.
    Records with a null step sort last.
    """
    sampled_accuracy = F.when(sampled, F.col("accuracy"))
    running_df = with_running_aggregates(
        records,
        key,
        [F.asc_nulls_last("step")],
        n_rows,
        sums={
            "_loss_sum": F.coalesce("loss", F.lit(0.0)),
            "n_steps": F.col("loss").isNotNull().cast("long"),
            "_accuracy_sum": F.coalesce(sampled_accuracy, F.lit(0.0)),
            "_n_accuracies": sampled_accuracy.isNotNull().cast("long"),
        },
        maxima={
            "_summary": F.when(
                sampled_accuracy.isNotNull(), F.struct("step", "accuracy")
            )
        },
    )
    return running_df.withColumns(
        {
            "running_loss": F.try_divide("_loss_sum", "n_steps"),
            "shown_accuracy": F.col("_summary.accuracy"),
            "mean_accuracy": F.try_divide("_accuracy_sum", "_n_accuracies"),
        }
    ).drop("_loss_sum", "_accuracy_sum", "_n_accuracies", "_summary")


def compute_epoch_means(records: DataFrame, interval: int = 1) -> DataFrame:
    """Compute mean loss and accuracy per epoch over steps that are multiples of ``interval``."""
    sampled = _is_sampled(interval)
    return records.groupBy(*EPOCH_KEY).agg(
        F.count_if(sampled).alias("n_sampled"),
        *[F.avg(F.when(sampled, F.col(m))).alias(m) for m in ("loss", "accuracy")],
    )


def summarize_training_epochs(logs: DataFrame, interval: int) -> DataFrame:
    """Compute mean training loss and accuracy per epoch from the summary steps of a raw log."""
    # Unsampled steps only keep their epoch in the output, so collapse them to one shuffle key.
    downsampled = logs.withColumn("step", F.when(_is_sampled(interval), F.col("step")))
    return compute_epoch_means(get_latest_records(downsampled, TRAIN), interval)


def summarize_validation_epochs(logs: DataFrame) -> DataFrame:
    """Compute mean validation loss and accuracy per epoch from a raw log."""
    return compute_epoch_means(get_latest_records(logs, VALIDATION))


def flag_best_epochs(epochs: DataFrame) -> DataFrame:
    """Flag each run's best-so-far epochs by accuracy, the epoch it retains, and its last epoch."""
    window = Window.partitionBy("run_id")
    score = F.round("accuracy", ACCURACY_DECIMALS)
    prev_best = F.greatest(
        F.max(score).over(preceding_rows_window(window.orderBy("epoch"))), F.lit(0.0)
    )
    best_epoch = F.max(F.when(F.col("is_best"), F.col("epoch"))).over(window)
    return epochs.withColumn(
        "is_best", F.coalesce(score >= prev_best, F.lit(False))
    ).withColumns(
        {
            "is_kept": F.col("epoch").eqNullSafe(best_epoch),
            "is_last": F.col("epoch") == F.max("epoch").over(window),
        }
    )


def summarize_runs(epochs: DataFrame) -> DataFrame:
    """Return each run's best and last epoch with their accuracies. Ties go to the later epoch."""
    score = F.round("accuracy", ACCURACY_DECIMALS)
    best = F.max(
        F.when(score >= 0, F.struct(score.alias("score"), "epoch", "accuracy"))
    )
    last = F.max(F.struct("epoch", "accuracy"))
    return epochs.groupBy("run_id").agg(
        best["epoch"].alias("best_epoch"),
        best["accuracy"].alias("best_accuracy"),
        last["epoch"].alias("last_epoch"),
        last["accuracy"].alias("last_accuracy"),
    )


def build_tag_map(series: Mapping[str, Column | str]) -> Column:
    """Build a map column from tag to value, to be exploded into rows."""
    return F.create_map(
        *[part for tag, value in series.items() for part in (F.lit(tag), value)]
    )


def metric_log(logs: DataFrame, interval: int) -> DataFrame:
    """Build each run's six metric series from a raw log, as ``run_id, tag, epoch, step, value``.

    All series come from one scan. Each phase of an epoch gets a trailing sentinel record with a
    null step, whose running means cover the whole epoch.
    """
    key, is_training, step = (
        (*EPOCH_KEY, "is_training"),
        F.col("is_training"),
        F.col("step"),
    )
    logs, n_rows = logs.filter(F.col("phase").isin(TRAIN, VALIDATION)), logs.count()
    exploded = logs.withColumn("step", F.explode(F.array(step, F.lit(None))))
    records = _deduplicate_steps(
        exploded.withColumn("is_training", F.col("phase") == TRAIN), *key
    )
    metrics = {
        name: F.when(step.isNotNull(), F.col(name)) for name in ("loss", "accuracy")
    }
    sampled = _is_sampled(interval) | ~is_training
    running_df = with_running_metrics(
        records.withColumns(metrics), sampled, n_rows, key
    )

    means = {"loss": "running_loss", "accuracy": "mean_accuracy"}
    tag_values = (
        F.when(step.isNotNull(), F.when(is_training, build_tag_map(STEP_TAGS)))
        .when(
            is_training,
            build_tag_map({tag: means[name] for tag, name in EPOCH_TAGS.items()}),
        )
        .otherwise(
            build_tag_map({tag: means[name] for tag, name in VALIDATION_TAGS.items()})
        )
    )
    step = F.coalesce(step, F.lit(EPOCH_SUMMARY_STEP)).alias("step")
    series = running_df.select(
        *EPOCH_KEY, step, F.explode(tag_values).alias("tag", "value")
    )
    return series.select("run_id", "tag", "epoch", "step", "value")
