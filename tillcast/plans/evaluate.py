"""Evaluate checkpoints on held-out examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import PASS_KEY, ROW_KEY, TEST
from tillcast.functions.integers import int_div
from tillcast.limits import PASS_BYTES
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.operators.batching import Schedule, within_budget
from tillcast.operators.metrics import outcomes_from_predictions, pass_metrics
from tillcast.parallel import map_concurrently, spread, run_concurrently
from tillcast.params import Params
from tillcast.plans.dataset import StoredDataset, open_dataset
from tillcast.sources.checkpoints import BEST
from tillcast.sources.model_folder import load_checkpoint, load_checkpoints
from tillcast.sources.storage import releasing_scratch, replace_table, write_json


class HoldoutEvaluator:
    """Evaluates any number of checkpoints on one held-out pass, reusing its batch schedule."""

    def __init__(self, rows: DataFrame, params: Params) -> None:
        self._schedule = Schedule(rows, params.batch_size, params.num_workers)
        self._rows = spread(rows, self._schedule.n_rows)

    def evaluate(
        self,
        checkpoint: Checkpoint,
        predictions_path: str,
        metrics: Mapping[str, Column] | None = None,
    ) -> dict:
        """Score the pass, write the predictions, and return the metrics.

        ``loss``, ``accuracy`` and any extra ``metrics`` are averaged over the batches within the
        step budget. ``row_loss`` and ``row_accuracy`` cover every row.
        """
        spark = self._rows.sparkSession
        schedule = self._schedule
        with releasing_scratch(spark):
            # Each epoch produces a new model, so per-model broadcasts would accumulate over a run.
            scorer = Scorer(checkpoint, driver_bytes=PASS_BYTES.of(spark))
            predictions = scorer.predict(
                self._rows, [*ROW_KEY, "idx", "label"], rank=bool(metrics)
            )
            saved_predictions = replace_table(predictions, predictions_path)
        outcomes = outcomes_from_predictions(schedule.assign(saved_predictions))
        summary = pass_metrics(outcomes, [], within_budget(), metrics).first()
        return {"n_steps": schedule.n_rows // schedule.batch_size, **summary.asDict()}


def evaluate_model(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    output_dir: str,
    checkpoint_names: Sequence[str] = (),
    *,
    params: Params | None = None,
    split: str = TEST,
    metrics: Mapping[str, Column] | None = None,
) -> dict[str, dict]:
    """Evaluate checkpoints (all by default) and write ``metrics/<split>_<name>.json`` for each.

    ``model_path`` is a model directory or a checkpoint table. An unknown checkpoint name raises an
    error. Predictions are written to ``predictions``. If ``params`` is omitted, the batch size and
    worker count saved with the dataset are used. Returns the metrics keyed by checkpoint name.
    """
    dataset = open_dataset(spark, data_path)
    checkpoints, evaluator = run_concurrently(
        spark,
        lambda: load_checkpoints(spark, model_path, *checkpoint_names),
        lambda: HoldoutEvaluator(dataset.one_pass(split), params or dataset.params),
    )

    def evaluate_checkpoint(name: str) -> dict:
        checkpoints[name].network.require_classes(dataset.n_classes)
        predictions_path = f"{output_dir}/predictions/{split}_{name}"
        summary = evaluator.evaluate(checkpoints[name], predictions_path, metrics)
        write_json(spark, f"{output_dir}/metrics/{split}_{name}.json", summary)
        return summary

    return map_concurrently(spark, checkpoints, evaluate_checkpoint)


def evaluate_complete_passes(
    spark: SparkSession, data_path: str, model_path: str, checkpoint_name: str = BEST
) -> DataFrame:
    """Validate a stored dataset against its manifest and evaluate each pass with no missing files.

    Returns one row per split and epoch, with counts of listed, missing and unlisted files. Passes
    with missing files get null metrics. The rest are read only from the files in the manifest,
    using the batch size and worker count saved with the dataset.
    """
    dataset = StoredDataset(spark, data_path)
    file_counts, scorer = run_concurrently(
        spark,
        dataset.check_files().toArrow,
        lambda: Scorer(load_checkpoint(spark, model_path, checkpoint_name)),
    )
    scorer.network.require_classes(dataset.n_classes)
    complete_passes = [
        f"{p['split']}/{p['epoch']}"
        for p in file_counts.to_pylist()
        if not p["n_missing"]
    ]
    rows = dataset.passes(F.concat_ws("/", *PASS_KEY).isin(complete_passes))
    schedule = Schedule(rows, dataset.params.batch_size, dataset.params.num_workers)
    predictions = scorer.predict(spread(rows, schedule.n_rows), [*ROW_KEY, "label"])
    outcomes = outcomes_from_predictions(schedule.assign(predictions))
    n_steps = int_div(F.col("n_rows"), schedule.batch_size).alias("n_steps")
    metrics = pass_metrics(outcomes, PASS_KEY, within_budget())
    metrics = metrics.select(*PASS_KEY, "n_rows", n_steps, "loss", "accuracy")
    return spark.createDataFrame(file_counts).join(metrics, list(PASS_KEY), "left")


def compare_checkpoints(
    examples: DataFrame, checkpoints: Mapping[str, Checkpoint]
) -> DataFrame:
    """Compare two named checkpoints per split on agreement, correct predictions and mean loss.

    The second model scores the output of the first, which avoids a join.
    """
    first, second = checkpoints
    scorers = map_concurrently(
        examples.sparkSession, checkpoints, lambda name: Scorer(checkpoints[name])
    )
    passthrough_cols = ["split", "label", *checkpoints[second].network.source_columns]
    first_scored = (
        scorers[first]
        .predict(spread(examples), passthrough_cols)
        .withColumnsRenamed(
            {"prediction": "first_prediction", "label_logp": "first_logp"}
        )
    )
    scored = scorers[second].predict(
        first_scored, ["split", "label", "first_prediction", "first_logp"]
    )
    first_correct = F.col("first_prediction") == F.col("label")
    second_correct = F.col("prediction") == F.col("label")
    return scored.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("first_prediction") == F.col("prediction")).alias("n_same"),
        F.count("first_logp").alias("n_known"),
        F.count_if(first_correct & second_correct).alias("both_right"),
        F.count_if(first_correct & ~second_correct).alias(f"only_{first}_right"),
        F.count_if(~first_correct & second_correct).alias(f"only_{second}_right"),
        F.avg(-F.col("first_logp")).alias(f"{first}_loss"),
        F.avg(-F.col("label_logp")).alias(f"{second}_loss"),
    )
