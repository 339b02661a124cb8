"""Queries over the step logs of training runs.

A restarted run logs steps again, so logs are deduplicated to the latest record per step. NaN and
infinite metrics are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import TRAIN
from tillcast.operators import step_logs
from tillcast.operators.step_logs import EPOCH_KEY
from tillcast.params import Params
from tillcast.queries import sql_parts as sql
from tillcast.sources.run_metrics import read_run_metrics, write_run_metrics
from tillcast.sources.storage import resolve_output_dir, replace_table
from tillcast.sources.tables import STEP_LOGS

SUMMARY_STEPS = Params().save_summary_steps


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of the training loss within each epoch.

    Returns one row per logged training step. Steps with a missing loss leave the mean unchanged.
    ``n_steps`` is the number of losses included in the mean.
    """
    logs_df = STEP_LOGS.load(spark, data_dir)
    latest_df = step_logs.get_latest_records(logs_df, TRAIN)
    running_df = step_logs.with_running_metrics(
        latest_df, sampled=F.lit(False), n_rows=logs_df.count()
    )
    return running_df.select(*EPOCH_KEY, "step", "loss", "running_loss", "n_steps")


RUNNING_AVERAGE_SQL = f"""
WITH {sql.LOG_RECORDS_CTES}
SELECT run_id, epoch, step, loss, avg(loss) OVER so_far AS running_loss,
       count(loss) OVER so_far AS n_steps
FROM records WHERE phase = 'train' WINDOW so_far AS (PARTITION BY run_id, epoch ORDER BY step)
"""


def sampled_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean loss and accuracy over the summary steps of each training epoch.

    To save compute, the trainer evaluates metrics only on summary steps: every 100th step,
    starting at 0. Use ``n_sampled`` to detect missing summary steps.
    """
    return step_logs.summarize_training_epochs(
        STEP_LOGS.load(spark, data_dir), SUMMARY_STEPS
    )


SAMPLED_STEP_METRICS_SQL = f"""
WITH {sql.LOG_RECORDS_CTES}
SELECT run_id, epoch, count(*) FILTER (is_summary) AS n_sampled,
       avg(loss) FILTER (is_summary) AS loss, avg(accuracy) FILTER (is_summary) AS accuracy
FROM (SELECT *, step % 100 = 0 AS is_summary FROM records WHERE phase = 'train')
GROUP BY run_id, epoch
"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs that reach a new best validation accuracy, and each run's overall best.

    Ties go to the later epoch, so ``is_kept`` marks the latest epoch with the highest accuracy.
    An epoch with null accuracy is never flagged as best.
    """
    epochs_df = step_logs.summarize_validation_epochs(STEP_LOGS.load(spark, data_dir))
    return step_logs.flag_best_epochs(epochs_df.select(*EPOCH_KEY, "accuracy"))


BEST_EPOCH_SQL = f"""
WITH {sql.LOG_RECORDS_CTES}
SELECT run_id, epoch, accuracy,
       coalesce(round(accuracy, 9) >= 0, false) AND NOT EXISTS (
           SELECT 1 FROM validated earlier
           WHERE earlier.run_id = v.run_id AND earlier.epoch < v.epoch
             AND round(earlier.accuracy, 9) > round(v.accuracy, 9)
       ) AS is_best,
       EXISTS (FROM best_epochs b WHERE b.run_id = v.run_id AND b.epoch = v.epoch) AS is_kept,
       EXISTS (FROM last_epochs l WHERE l.run_id = v.run_id AND l.epoch = v.epoch) AS is_last
FROM validated v
"""


def write_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's best and last validation accuracy as JSON, and read them back.

    Returns one row per run and ``slot``. A run whose accuracies are all missing has a ``last`` row
    but no ``best`` row.
    """
    epochs_df = step_logs.summarize_validation_epochs(STEP_LOGS.load(spark, data_dir))
    output_path = resolve_output_dir(spark, "run-metrics", output_dir)
    write_run_metrics(step_logs.summarize_runs(epochs_df), output_path)
    return read_run_metrics(spark, output_path)


WRITE_METRICS_SQL = f"""
WITH {sql.LOG_RECORDS_CTES}
SELECT run_id, 'best' AS slot, epoch, accuracy FROM best_epochs
UNION ALL SELECT run_id, 'last', epoch, accuracy FROM last_epochs
"""


def metric_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six tagged metric series of every run to one long-format table.

    Batch loss, running loss and the latest sampled accuracy have one value per training step.
    Epoch-level training accuracy, validation loss and validation accuracy are logged at step -1.
    """
    series_df = step_logs.metric_log(STEP_LOGS.load(spark, data_dir), SUMMARY_STEPS)
    output_path = resolve_output_dir(spark, "metric-log", output_dir)
    return replace_table(series_df, output_path)


METRIC_LOG_SQL = f"""
WITH {sql.LOG_RECORDS_CTES},
train AS (
    SELECT *, CASE WHEN step % 100 = 0 THEN accuracy END AS summary,
           avg(loss) OVER so_far AS running_loss,
           last_value(summary IGNORE NULLS) OVER so_far AS shown
    FROM records WHERE phase = 'train' WINDOW so_far AS (PARTITION BY run_id, epoch ORDER BY step)
)
SELECT run_id, 'Loss/train_batch' AS tag, epoch, step, loss AS value FROM train
UNION ALL SELECT run_id, 'Loss/train_running_average', epoch, step, running_loss FROM train
UNION ALL SELECT run_id, 'Accuracy/train_batch', epoch, step, shown FROM train
UNION ALL SELECT run_id, 'Accuracy/train_average_for_epoch', epoch, -1, avg(summary)
          FROM train GROUP BY run_id, epoch
UNION ALL SELECT run_id, 'Loss/validation', epoch, -1, loss FROM validated
UNION ALL SELECT run_id, 'Accuracy/validation', epoch, -1, accuracy FROM validated
"""
