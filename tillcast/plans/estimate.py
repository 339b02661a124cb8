"""Estimate loss and accuracy within tolerances, from a sample that does not grow with the table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.columns import SEED
from tillcast.functions.draws import hash_uniform
from tillcast.functions.ids import is_known
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.operators.metrics import outcomes_from_predictions
from tillcast.parallel import map_concurrently, spread, run_concurrently
from tillcast.sources.storage import materialize

# An estimate is accepted once its tolerance covers this many standard errors.
STANDARD_ERRORS = 5

# Round estimates to this many decimals so that summation order does not affect the result.
DECIMALS = 5


def _draw_importance_sample(
    df: DataFrame, rate: float, seed: int
) -> tuple[DataFrame, int]:
    """Return the sampled rows with their ``chance`` and ``count``, and the total row count.

    A row's loss can be as large as its largest numeric feature, so rows with values far outside
    0..1 get a higher inclusion probability (``chance``) and a lower weight. Unsampled rows are
    aggregated into one group before the shuffle, so a single scan both samples and counts.
    """
    features = F.col("numeric_features")
    magnitude = F.greatest(F.lit(1.0), F.array_max(features), -F.array_min(features))
    probability = F.least(F.lit(1.0), rate * magnitude)
    sampled_row = F.when(
        hash_uniform("sample", seed, "idx") < probability, F.struct(*df.columns)
    )
    row_counts = materialize(df.groupBy(sampled_row.alias("drawn")).count(), "sample")
    sample = row_counts.filter("drawn IS NOT NULL").select("drawn.*", "count")
    n_rows, n_sampled = row_counts.agg(F.sum("count"), F.count("drawn")).first()
    return spread(sample.withColumn("chance", probability), n_sampled), n_rows or 0


def _estimate_means(sample: DataFrame, scorer: Scorer) -> Row:
    """Estimate the full table's mean loss and accuracy from a sample, with standard errors."""
    outcomes = outcomes_from_predictions(
        scorer.predict(sample, ["label", "chance", "count"])
    )
    weight = F.col("count") / F.col("chance")
    var_weight = weight * (weight - F.col("count"))

    def estimate_mean(value: Column) -> Column:
        mean = F.sum(weight * value) / F.sum(weight)
        sum_sq = (
            F.sum(var_weight * value**2)
            - 2 * mean * F.sum(var_weight * value)
            + mean**2 * F.sum(var_weight)
        )
        std_error = F.sqrt(F.greatest(sum_sq, F.lit(0.0))) / F.sum(weight)
        return F.struct(F.round(mean, DECIMALS).alias("mean"), std_error.alias("error"))

    return outcomes.agg(
        estimate_mean(F.col("loss")).alias("loss"),
        estimate_mean(F.col("is_correct").cast("double")).alias("accuracy"),
    ).first()


def estimate_metrics(
    examples: DataFrame,
    checkpoints: Mapping[str, Checkpoint],
    loss_tolerance: float = 0.15,
    accuracy_tolerance: float = 0.025,
    seed: int = SEED,
    about_rows: int | None = None,
) -> dict[str, dict]:
    """Return each checkpoint's exact ``n_known`` and its estimated ``loss`` and ``accuracy``.

    The sample grows, up to the full table, until it is large enough and the estimates meet the
    tolerances. Pass an approximate row count in ``about_rows``, such as that of the unfiltered
    files, to skip the initial count.
    """
    spark = examples.sparkSession
    class_counts = {checkpoint.network.n_classes for checkpoint in checkpoints.values()}
    if len(class_counts) != 1:
        raise ValueError(
            f"the checkpoints must share their classes, but have {class_counts}"
        )
    known_examples = examples.filter(is_known(F.col("label"), class_counts.pop()))
    scorers = map_concurrently(
        spark, checkpoints, lambda name: Scorer(checkpoints[name])
    ).values()

    def meets_tolerances(means: Row) -> bool:
        checks = (
            (means.loss.error, loss_tolerance),
            (means.accuracy.error, accuracy_tolerance),
        )
        return all(
            error is not None and STANDARD_ERRORS * error <= tol
            for error, tol in checks
        )

    # The standard deviation of a Bernoulli variable is at most 0.5.
    min_sample_size = (STANDARD_ERRORS * 0.5 / accuracy_tolerance) ** 2
    rate = 2 * min_sample_size / max(about_rows or examples.count(), 1)
    while True:
        sample, n_known = _draw_importance_sample(known_examples, rate, seed)
        if not n_known:
            return {
                name: {"n_known": 0, "loss": None, "accuracy": None}
                for name in checkpoints
            }
        estimates = run_concurrently(
            spark, *[partial(_estimate_means, sample, scorer) for scorer in scorers]
        )
        if rate >= 1 or (
            rate * n_known >= min_sample_size and all(map(meets_tolerances, estimates))
        ):
            return {
                name: {
                    "n_known": n_known,
                    "loss": means.loss.mean,
                    "accuracy": means.accuracy.mean,
                }
                for name, means in zip(checkpoints, estimates)
            }
        rate = max(4 * rate, 2 * min_sample_size / n_known)
