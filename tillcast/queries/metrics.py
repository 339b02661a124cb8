"""Queries that compute predictions, loss and accuracy from raw class scores.

A label is *known* if it is one of the scored classes. Metrics exclude rows with any NaN or infinite
score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import metrics
from tillcast.operators.class_weights import attach_weights
from tillcast.operators.step_logs import EPOCH_KEY
from tillcast.plans.dataset import Dataset
from tillcast.queries import sql_parts as sql
from tillcast.sources.tables import BATCH_SCORES, EXAMPLE_SHARDS


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outcomes_from_scores(BATCH_SCORES.load(spark, data_dir))


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw scores to log-probabilities with a numerically stable log-softmax.

    Returns one row per scored example. ``logp`` is null if any of its scores is NaN or infinite.
    """
    normalized_df = metrics.normalize_scores(BATCH_SCORES.load(spark, data_dir))
    return normalized_df.select(*EPOCH_KEY, "idx", "logp")


NORMALIZE_SCORES_SQL = f"""
WITH {sql.OUTCOMES_CTES},
normalized AS (
    SELECT *, shifted - ln(sum(exp(shifted)) OVER (PARTITION BY run_id, epoch, idx)) AS value
    FROM ranked_scores
)
SELECT run_id, epoch, idx, logp FROM batch_scores
LEFT JOIN (
    SELECT run_id, epoch, idx, list(value ORDER BY class) AS logp FROM normalized GROUP BY ALL
)
USING (run_id, epoch, idx)
"""


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's highest-scoring class and whether it matches the label.

    Ties go to the lowest class index. ``is_correct`` is null for unknown labels, and rows with a
    non-finite score are excluded.
    """
    return _load_outcomes(spark, data_dir).select(
        *EPOCH_KEY, "idx", "label", "prediction", "is_correct"
    )


PREDICT_LABEL_SQL = f"""
WITH {sql.OUTCOMES_CTES}
SELECT run_id, epoch, idx, label, prediction, hit = 1 AS is_correct FROM outcomes
"""


def masked_nll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean negative log-likelihood over known labels for each validation epoch.

    The model cannot predict a merchant it has no class for, so rows with unknown labels are
    excluded from the loss and counted only in ``n_rows``.
    """
    metrics_df = metrics.compute_masked_metrics(
        _load_outcomes(spark, data_dir), EPOCH_KEY
    )
    return metrics_df.select(*EPOCH_KEY, "n_rows", "n_known", "loss")


MASKED_NLL_SQL = f"""
WITH {sql.OUTCOMES_CTES}
SELECT run_id, epoch, count(*) AS n_rows, count(loss) AS n_known, avg(loss) AS loss
FROM outcomes GROUP BY run_id, epoch
"""


def weighted_nll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation epoch's loss using class weights from the training merchant sets.

    As in training, the weighted sum is divided by the number of rows with a known label. The
    result is not a weighted mean, but can be converted to one using ``weight_sum``.
    """
    class_weights_df = Dataset(EXAMPLE_SHARDS.load(spark, data_dir)).class_weights
    weighted_df = attach_weights(
        _load_outcomes(spark, data_dir).drop("scores"),
        class_weights_df,
        F.col("is_known"),
    )
    return metrics.weighted_loss(weighted_df, EPOCH_KEY)


WEIGHTED_NLL_SQL = f"""
WITH {sql.OUTCOMES_CTES}, {sql.CLASS_WEIGHTS_CTES}
SELECT run_id, epoch, count(loss) AS n_known,
       coalesce(sum(coalesce(normalized_weight, 1)) FILTER (loss IS NOT NULL), 0) AS weight_sum,
       avg(coalesce(normalized_weight, 1) * loss) AS weighted_loss
FROM outcomes LEFT JOIN class_weights ON item_id = label GROUP BY run_id, epoch
"""


def masked_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 accuracy over known labels for each validation epoch.

    Accuracy is null rather than 0 for an epoch with no known labels.
    """
    metrics_df = metrics.compute_masked_metrics(
        _load_outcomes(spark, data_dir), EPOCH_KEY
    )
    return metrics_df.select(*EPOCH_KEY, "n_known", "n_correct", "accuracy")


MASKED_ACCURACY_SQL = f"""
WITH {sql.OUTCOMES_CTES}
SELECT run_id, epoch, count(hit) AS n_known, count(*) FILTER (hit = 1) AS n_correct,
       avg(hit) AS accuracy
FROM outcomes GROUP BY run_id, epoch
"""


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy for each batch.

    Returns one row per run, epoch and step. Both metrics are null for a batch with no known labels.
    """
    metrics_df = metrics.compute_masked_metrics(
        _load_outcomes(spark, data_dir), [*EPOCH_KEY, "step"]
    )
    return metrics_df.drop("n_correct")


BATCH_METRICS_SQL = f"""
WITH {sql.OUTCOMES_CTES}
SELECT run_id, epoch, step, count(*) AS n_rows, count(loss) AS n_known, avg(loss) AS loss,
       avg(hit) AS accuracy
FROM outcomes GROUP BY run_id, epoch, step
"""


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch-averaged and row-averaged metrics for each epoch.

    ``loss`` and ``accuracy`` match the trainer's logs and weight every batch equally. ``row_loss``
    and ``row_accuracy`` weight every example equally. The two can differ when batches have
    different numbers of known labels.
    """
    return metrics.pass_metrics(_load_outcomes(spark, data_dir), EPOCH_KEY).drop(
        "n_rows", "n_known"
    )


EPOCH_METRICS_SQL = f"""
WITH {sql.OUTCOMES_CTES},
batches AS (
    SELECT run_id, epoch, step, avg(loss) AS loss, avg(hit) AS hit FROM outcomes GROUP BY ALL
)
SELECT * FROM (
    SELECT run_id, epoch, count(loss) AS n_batches, avg(loss) AS loss, avg(hit) AS accuracy
    FROM batches GROUP BY run_id, epoch
) JOIN (
    SELECT run_id, epoch, avg(loss) AS row_loss, avg(hit) AS row_accuracy
    FROM outcomes GROUP BY run_id, epoch
) USING (run_id, epoch)
"""


def custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind parameters to the registered metrics and compute them for each epoch.

    Returns one row per run, epoch and metric: ``accuracy``, ``loss``, and ``top_k_accuracy`` with
    k = 5. See ``MetricRegistry`` to add more.
    """
    aggregates = metrics.MetricRegistry.standard().bind({"k": 5})
    return metrics.compute_named_metrics(
        _load_outcomes(spark, data_dir), EPOCH_KEY, aggregates
    )


CUSTOM_METRICS_SQL = f"""
WITH {sql.OUTCOMES_CTES}
SELECT run_id, epoch, unnest(['accuracy', 'top_k_accuracy', 'loss']) AS metric,
       unnest([avg(hit), avg((label_rank <= 5)::INT), avg(loss)]) AS value
FROM outcomes GROUP BY run_id, epoch
"""
