"""Read and write training run logs: losses, validation predictions and derived metric series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import TRAIN, VALIDATION
from tillcast.model.replica import EXAMPLE_KEYS
from tillcast.model.training import read_training_outcomes, read_step_metrics
from tillcast.operators.step_logs import (
    BATCH_LOSS_TAG,
    EPOCH_TAGS,
    STEP_TAGS,
    VALIDATION_TAGS,
    EPOCH_SUMMARY_STEP,
    build_tag_map,
    with_running_metrics,
)
from tillcast.sources.model_folder import ModelDirectory
from tillcast.sources.storage import replace_table, create_small_dataframe

KEY_SCHEMA = "file_no bigint, row_no bigint, idx bigint, label bigint"
PREDICTION_SCHEMA = f"{KEY_SCHEMA}, prediction bigint, label_logp double"
SERIES_SCHEMA = "tag string, step bigint, value double, n_known bigint"


def _union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs, create_small_dataframe(spark, [], schema))


def _read_predictions(spark: SparkSession, pass_folder: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{pass_folder}/{VALIDATION}")


def read_training_losses(folder: ModelDirectory) -> DataFrame:
    """Read per-row training losses for summary steps, or all steps if ``keep_losses`` was set."""
    columns = *EXAMPLE_KEYS, "step", "loss"
    epoch_dfs = (
        read_training_outcomes(folder.spark, path).select(
            *columns, F.lit(epoch).alias("epoch")
        )
        for epoch, path in folder.epoch_folders().items()
    )
    return _union_all(
        folder.spark, epoch_dfs, f"epoch int, {KEY_SCHEMA}, step bigint, loss double"
    )


def read_validation_predictions(
    folder: ModelDirectory, checkpoint_name: str
) -> DataFrame:
    """Read a checkpoint's predictions for the validation split."""
    return _read_predictions(folder.spark, folder.folder_of(checkpoint_name))


def read_validation_history(folder: ModelDirectory) -> DataFrame:
    """Read each epoch's validation predictions, flagging epochs that were the best so far."""
    epoch_dfs = (
        _read_predictions(folder.spark, entry["folder"]).withColumns(
            {"epoch": F.lit(entry["epoch"]), "is_best": F.lit(entry["is_best"])}
        )
        for entry in folder.epochs()
    )
    return _union_all(
        folder.spark, epoch_dfs, f"epoch int, {PREDICTION_SCHEMA}, is_best boolean"
    )


def _get_extra_metrics(metrics: Mapping[str, Column] | None) -> dict[str, Column]:
    """Return the registered metrics other than loss and accuracy, which are always logged."""
    builtin_names = VALIDATION_TAGS.values()
    return {
        name: metric
        for name, metric in (metrics or {}).items()
        if name not in builtin_names
    }


def _series_path(folder: ModelDirectory, epoch: int, phase: str) -> str:
    return f"{folder.path}/metric_log/epoch={epoch}/phase={phase}"


def _build_epoch_summary(
    spark: SparkSession, tags: Mapping[str, str], means: Mapping
) -> DataFrame:
    rows = [
        {"tag": tag, "step": EPOCH_SUMMARY_STEP, "value": means[name]}
        for tag, name in tags.items()
    ]
    return create_small_dataframe(spark, rows, SERIES_SCHEMA).coalesce(1)


def log_training(
    folder: ModelDirectory,
    epoch: int,
    pass_folder: str,
    every: int,
    metrics: Mapping[str, Column] | None,
) -> dict:
    """Write an epoch's training metrics and return their means, sampled every ``every`` steps."""
    spark = folder.spark
    extra_metrics = _get_extra_metrics(metrics)
    is_sampled = F.col("step") % every == 0
    step_metrics = all_metrics = read_step_metrics(spark, pass_folder)
    if extra_metrics:
        outcomes_by_step = (
            read_training_outcomes(spark, pass_folder)
            .filter(is_sampled)
            .groupBy("step")
        )
        extra_aggs = [
            metric.cast("double").alias(name) for name, metric in extra_metrics.items()
        ]
        all_metrics = step_metrics.join(
            outcomes_by_step.agg(*extra_aggs), "step", "left"
        )
    mean_aggs = [
        F.avg(F.when(is_sampled, F.col(name))).alias(name)
        for name in ("loss", "accuracy", *extra_metrics)
    ]
    count_aggs = F.count("*").alias("n_steps"), F.count_if(is_sampled).alias(
        "n_sampled"
    )
    summary = all_metrics.agg(*count_aggs, *mean_aggs).first().asDict()

    running_metrics = with_running_metrics(
        step_metrics, is_sampled, summary["n_steps"], key=()
    )
    step_series = running_metrics.select(
        "step", "n_known", F.explode(build_tag_map(STEP_TAGS)).alias("tag", "value")
    )
    step_series = step_series.withColumn(
        "n_known", F.when(F.col("tag") == BATCH_LOSS_TAG, F.col("n_known"))
    )
    tags = EPOCH_TAGS | {
        f"{name}/train_average_for_epoch": name for name in extra_metrics
    }
    series = _build_epoch_summary(spark, tags, summary).unionByName(step_series)
    replace_table(series, _series_path(folder, epoch, TRAIN))
    return summary


def log_validation(
    folder: ModelDirectory,
    epoch: int,
    validation_metrics: Mapping,
    metrics: Mapping[str, Column] | None,
) -> None:
    """Write an epoch's validation metrics."""
    tags = VALIDATION_TAGS | {
        f"{name}/validation": name for name in _get_extra_metrics(metrics)
    }
    series = _build_epoch_summary(folder.spark, tags, validation_metrics)
    replace_table(series, _series_path(folder, epoch, VALIDATION))


def read_metric_log(folder: ModelDirectory) -> DataFrame:
    """Read the metric series of all saved epochs. ``n_known`` is a batch loss's known-label count."""
    log_path = f"{folder.path}/metric_log"
    schema = f"{SERIES_SCHEMA}, epoch int, phase string"
    partition_paths = [f"{log_path}/epoch={epoch}" for epoch in folder.epoch_folders()]
    reader = folder.spark.read.schema(schema).option("basePath", log_path)
    series = (
        reader.parquet(*partition_paths)
        if partition_paths
        else create_small_dataframe(folder.spark, [], schema)
    )
    return series.select("tag", "epoch", "step", "value", "n_known")
