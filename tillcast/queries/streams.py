"""Streaming jobs that process all available input files and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import CATEGORY_COLUMNS, ROW_KEY, SET_COLUMN
from tillcast.operators.step_logs import EPOCH_KEY
from tillcast.queries import sql_parts as sql
from tillcast.sources.checkpoints import BEST
from tillcast.sources.model_folder import load_checkpoint
from tillcast.sources.storage import resolve_output_dir
from tillcast.sources.tables import (
    APPLICATIONS,
    BATCH_SCORES,
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MODEL_WEIGHTS,
    STEP_LOGS,
    Table,
)
from tillcast.streaming import aggregates, best_epochs, examples


def _read_stream(table: Table, spark: SparkSession, data_dir: str) -> DataFrame:
    return table.stream(spark, table.path_in(data_dir))


def stream_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score prepared examples with the best checkpoint, appending predictions as files arrive.

    Each input row is scored exactly once, even across restarts.
    """
    stream_df = _read_stream(EXAMPLE_SHARDS, spark, data_dir)
    output_path = resolve_output_dir(spark, "scored-stream", output_dir)
    checkpoint = load_checkpoint(spark, MODEL_WEIGHTS.path_in(data_dir), BEST)
    examples.score_examples(stream_df, checkpoint, output_path).awaitTermination()
    predictions = examples.read_predictions(spark, output_path)
    return predictions.select(*ROW_KEY, "idx", "label", "prediction", "label_logp")


STREAM_EXAMPLES_SQL = f"""
WITH {sql.network("example_shards", BEST)}
SELECT split, epoch, file_no, row_no, idx, label, prediction, label_logp FROM scored
"""


def stream_prepare_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble incoming feature rows into examples and append them to their split directories.

    Split assignment matches batch preparation, so the two outputs can be combined. Rows with a
    missing numeric feature are written to a quarantine directory.
    """
    stream_df = _read_stream(JOINED_FEATURES, spark, data_dir)
    output_path = resolve_output_dir(spark, "prepared-stream", output_dir)
    examples.prepare_examples(stream_df, output_path).awaitTermination()
    codes = F.array(*CATEGORY_COLUMNS).alias("codes")
    prepared_df = examples.read_prepared_examples(spark, output_path)
    return prepared_df.select(
        "idx", "split", codes, SET_COLUMN, "label", "numeric_features"
    )


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each validation pass's loss and accuracy as scored rows arrive.

    The state is a few sums per pass, and the result does not depend on micro-batch boundaries.
    """
    stream_df = _read_stream(BATCH_SCORES, spark, data_dir)
    output_path = resolve_output_dir(spark, "live-metrics", output_dir)
    aggregates.track_pass_metrics(stream_df, output_path).awaitTermination()
    metrics_df = aggregates.pass_metrics_table(spark, output_path).read()
    return metrics_df.select(*EPOCH_KEY, "n_rows", "n_known", "loss", "accuracy")


STREAM_RUNNING_METRICS_SQL = f"""
WITH {sql.OUTCOMES_CTES}
SELECT run_id, epoch, count(*) AS n_rows, count(loss) AS n_known, avg(loss) AS loss,
       avg(hit) AS accuracy
FROM outcomes GROUP BY run_id, epoch
"""


def stream_class_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update merchant counts and class weights as training files arrive.

    Returns one row per merchant. All weights are recomputed after each micro-batch, including those
    of merchants absent from it.
    """
    stream_df = _read_stream(EXAMPLE_SHARDS, spark, data_dir)
    output_path = resolve_output_dir(spark, "live-weights", output_dir)
    aggregates.track_class_weights(stream_df, output_path).awaitTermination()
    weights = aggregates.class_weights_table(spark, output_path).read()
    return weights.select("item_id", "n", "normalized_weight")


STREAM_CLASS_WEIGHTS_SQL = f"""
WITH {sql.CLASS_WEIGHTS_CTES} SELECT item_id, n, normalized_weight FROM class_weights
"""


def stream_best_epoch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's best and last validated epoch from a log with late and re-logged records.

    A re-logged step overwrites its previous value, even if that demotes the current best epoch.
    """
    stream_df = _read_stream(STEP_LOGS, spark, data_dir)
    output_path = resolve_output_dir(spark, "live-runs", output_dir)
    best_epochs.track_best_epochs(stream_df, output_path).awaitTermination()
    return best_epochs.best_epochs_table(spark, output_path).read().drop("version")


STREAM_BEST_EPOCH_SQL = f"""
WITH {sql.LOG_RECORDS_CTES}
SELECT run_id, b.epoch AS best_epoch, b.accuracy AS best_accuracy, l.epoch AS last_epoch,
       l.accuracy AS last_accuracy
FROM last_epochs l LEFT JOIN best_epochs b USING (run_id)
"""


def stream_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one feature row per user, handling late and duplicate applications.

    Unlike the training features, these have no cutoff: they reflect each user's current state.
    """
    stream_df = _read_stream(APPLICATIONS, spark, data_dir)
    output_path = resolve_output_dir(spark, "live-users", output_dir)
    aggregates.track_user_features(stream_df, output_path).awaitTermination()
    return aggregates.user_features_table(spark, output_path).read().drop("version")


STREAM_USER_FEATURES_SQL = """
SELECT user_id, count(*) AS start_count, count(*) FILTER (captured) AS capture_count,
       capture_count / start_count AS capture_rate, avg(amount_requested) AS mean_amount_requested,
       max(amount_requested) AS max_amount_requested, min(started_at)::DATE AS first_date,
       max(started_at)::DATE AS last_date,
       last(merchant_id ORDER BY started_at, application_id) AS last_merchant_id,
       last(product_type ORDER BY started_at, application_id) AS last_product_type
FROM (SELECT DISTINCT * FROM applications WHERE user_id IS NOT NULL) GROUP BY user_id
"""
