"""Loss, accuracy and user-defined metrics over scored examples.

The aggregates work on *outcomes*: one row per example with its ``prediction``, and with ``loss``,
``is_correct`` and ``label_rank``, which are null unless the label is known. Aggregates skip nulls,
so unknown labels are masked throughout, and a group without a known label gets null.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.ids import is_known
from tillcast.functions.scores import label_loss, label_rank, log_softmax, top_class
from tillcast.functions.vectors import all_finite

Metric = Callable[..., Column]


def normalize_scores(df: DataFrame) -> DataFrame:
    """Add ``logp``, the log-softmax of ``scores``, or null if any score is non-finite."""
    scores = F.col("scores")
    return df.withColumn("logp", F.when(all_finite(scores), log_softmax(scores)))


def outcomes_from_scores(df: DataFrame) -> DataFrame:
    """Compute outcomes from raw ``scores`` and ``label``, dropping rows with non-finite scores."""
    scores, label = F.col("scores"), F.col("label")
    is_known_label = is_known(label, F.array_size(scores))
    return df.filter(all_finite(scores)).withColumns(
        {
            "is_known": is_known_label,
            "prediction": top_class(scores),
            "is_correct": F.when(is_known_label, top_class(scores) == label),
            "loss": F.when(is_known_label, label_loss(scores, label)),
            "label_rank": F.when(is_known_label, label_rank(scores, label)),
        }
    )


def outcomes_from_predictions(predictions: DataFrame) -> DataFrame:
    """Compute outcomes from model predictions."""
    is_known_label = F.col("label_logp").isNotNull()
    return predictions.withColumns(
        {
            "is_known": is_known_label,
            "is_correct": F.when(is_known_label, F.col("prediction") == F.col("label")),
            "loss": -F.col("label_logp"),
        }
    )


def mean_loss() -> Column:
    return F.avg("loss")


def accuracy() -> Column:
    return F.avg(F.col("is_correct").cast("int"))


def top_k_accuracy(k: int) -> Column:
    return F.avg((F.col("label_rank") <= k).cast("int"))


class MetricRegistry:
    """Registry of named metrics. A metric is a function that returns an aggregate over outcomes.

    Its arguments are bound by name from the parameters passed to :meth:`bind`.
    """

    def __init__(self, **metrics: Metric) -> None:
        self._metrics = metrics

    @classmethod
    def standard(cls) -> MetricRegistry:
        return cls(accuracy=accuracy, top_k_accuracy=top_k_accuracy, loss=mean_loss)

    def register(self, name: str, metric: Metric) -> MetricRegistry:
        if name in self._metrics:
            raise ValueError(f"metric {name!r} is already registered")
        self._metrics[name] = metric
        return self

    def bind(self, params: Mapping[str, object]) -> dict[str, Column]:
        """Build each metric's aggregate. Raise ``KeyError`` if a required parameter is missing."""
        aggregates = {}
        for name, metric in self._metrics.items():
            arguments = inspect.signature(metric).parameters
            missing = [
                a
                for a, p in arguments.items()
                if a not in params and p.default is p.empty
            ]
            if missing:
                raise KeyError(
                    f"metric {name!r} needs the parameters {', '.join(missing)}"
                )
            aggregates[name] = metric(
                **{a: params[a] for a in arguments if a in params}
            )
        return aggregates


def compute_masked_metrics(
    outcomes: DataFrame,
    group_by: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row counts, mean loss, accuracy and any ``extra_aggs`` per group."""
    aggregates = {
        "n_rows": F.count("*"),
        "n_known": F.count_if("is_known"),
        "n_correct": F.count_if("is_correct"),
        "loss": mean_loss(),
        "accuracy": accuracy(),
        **(extra_aggs or {}),
    }
    return outcomes.groupBy(*group_by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def weighted_loss(outcomes: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the weighted loss, normalized by the known-label row count, not the weight sum."""
    n_known = F.count_if("is_known")
    return outcomes.groupBy(*group_by).agg(
        n_known.alias("n_known"),
        F.sum("weight").alias("weight_sum"),
        F.try_divide(F.sum(F.col("weight") * F.col("loss")), n_known).alias(
            "weighted_loss"
        ),
    )


def pass_metrics(
    outcomes: DataFrame,
    group_by: Sequence[str],
    batch_filter: Column | None = None,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each pass's metrics as both an unweighted mean over batches and a mean over rows.

    A batch is one ``step``. ``batch_filter`` selects the batches for the first mean (default: all).
    """
    flagged = outcomes.withColumn(
        "_counted", F.lit(True) if batch_filter is None else batch_filter
    )
    batches = compute_masked_metrics(
        flagged, [*group_by, "step", "_counted"], extra_aggs
    )
    metric_names = dict.fromkeys(["loss", "accuracy", *(extra_aggs or {})])
    n_known = F.coalesce(F.sum("n_known"), F.lit(0))
    return batches.groupBy(*group_by).agg(
        F.count_if(F.col("_counted") & (F.col("n_known") > 0)).alias("n_batches"),
        *[
            F.avg(F.when(F.col("_counted"), F.col(name))).alias(name)
            for name in metric_names
        ],
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        n_known.alias("n_known"),
        F.try_divide(F.sum(F.col("loss") * F.col("n_known")), n_known).alias(
            "row_loss"
        ),
        F.try_divide(F.sum("n_correct"), n_known).alias("row_accuracy"),
    )


def compute_named_metrics(
    outcomes: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute all metrics in a single aggregation and unpivot to one row per group and metric."""
    wide_df = outcomes.groupBy(*group_by).agg(
        *[expr.cast("double").alias(name) for name, expr in aggregates.items()]
    )
    return wide_df.unpivot(list(group_by), None, "metric", "value")


def compute_class_metrics(outcomes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute recall, precision and loss per merchant in ``dictionary``, over known labels."""
    exploded = outcomes.select(
        F.posexplode(F.array("label", "prediction")).alias("side", "merchant_idx"),
        "is_known",
        "is_correct",
        "loss",
    )
    is_label = F.col("side") == 0
    counts = (
        exploded.filter("is_known")
        .groupBy("merchant_idx")
        .agg(
            F.count_if(is_label).alias("n_labelled"),
            F.count_if(~is_label).alias("n_predicted"),
            F.count_if(is_label & F.col("is_correct")).alias("n_correct"),
            F.avg(F.when(is_label, F.col("loss"))).alias("loss"),
        )
    )
    count_columns = ["n_labelled", "n_predicted", "n_correct"]
    classes = dictionary.join(counts, "merchant_idx", "left").fillna(0, count_columns)
    return classes.select(
        "merchant_idx",
        "merchant_id",
        *count_columns,
        F.try_divide("n_correct", "n_labelled").alias("recall"),
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        "loss",
    )
