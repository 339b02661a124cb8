"""Training jobs that return their predictions or metrics."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SET_COLUMN, VALIDATION
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.gradients import FullBatch
from tillcast.model.replica import EXAMPLE_KEYS
from tillcast.model.scoring import Scorer
from tillcast.model.spec import Network, SetFeature, build_mlp_layers
from tillcast.operators.metrics import MetricRegistry, accuracy, top_k_accuracy
from tillcast.operators.splits import one_pass
from tillcast.parallel import map_concurrently, spread, run_concurrently
from tillcast.params import Params
from tillcast.plans import end_to_end, finetune, run_logs, train
from tillcast.plans.dataset import Dataset, open_dataset
from tillcast.queries.features import NEW_DATA_START_DATE
from tillcast.sources.checkpoints import LAST
from tillcast.sources.model_folder import ModelDirectory, load_checkpoint
from tillcast.sources.networks import load_networks
from tillcast.sources.storage import (
    materialize,
    resolve_output_dir,
    create_small_dataframe,
)
from tillcast.sources.tables import (
    APPLICANTS,
    APPLICATIONS,
    CUSTOM_FEATURES,
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MERCHANT_INDEX,
    MERCHANTS,
    MODEL_WEIGHTS,
)

ALL_EPOCHS_PARAMS = Params(num_epochs=None)
TOP_K_PARAMS = {"k": 5}

# Two hidden layers, with separate embeddings for the latest merchant and the recent merchants.
DEEPER_NETWORK = Network(
    sets=(
        SetFeature(
            "recent_merchants",
            128,
            pooling="mean",
            skip_padding=True,
            column=SET_COLUMN,
        ),
        SetFeature("latest_merchant", 64, kept=1, padded=1, column=SET_COLUMN),
    ),
    layers=build_mlp_layers(hidden=(128, 64), dropout=0.2),
)


def _load_last_checkpoint(spark: SparkSession, data_dir: str) -> Checkpoint:
    return load_checkpoint(spark, MODEL_WEIGHTS.path_in(data_dir), LAST)


def _train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    params: Params | None = None,
    **options,
) -> ModelDirectory:
    data_path = EXAMPLE_SHARDS.path_in(data_dir)
    dictionary_path = MERCHANT_INDEX.path_in(data_dir)
    return train.train_model(
        spark, data_path, model_dir, params, dictionary_path=dictionary_path, **options
    )


def compute_batch_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training loss gradient with respect to every weight of the last checkpoint.

    Returns one row per matrix row, computed in double precision without dropout. Rows unused by any
    example with a known label have zero gradients, which reveals weights the data cannot train.
    """
    checkpoint = _load_last_checkpoint(spark, data_dir)
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, data_dir))
    return FullBatch(train_df, checkpoint.network).gradients(checkpoint)


def finetune_full_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply five full-batch updates to the last checkpoint and return losses and weight distance.

    Each update uses the gradient over the whole training split, so the result is deterministic on
    any cluster. Row 0 describes the initial state.
    """
    dataset = Dataset(EXAMPLE_SHARDS.load(spark, data_dir))
    checkpoint = _load_last_checkpoint(spark, data_dir)
    model_dir = resolve_output_dir(spark, "model", output_dir)
    history = finetune.finetune_full_batch(dataset, checkpoint, model_dir, n_updates=5)
    schema = "update_no int, train_loss double, validation_loss double, distance double"
    return create_small_dataframe(spark, history, schema)


def finetune_class_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each training row's weight and its loss before and after a class-weighted epoch.

    Both losses are unweighted and computed without dropout. Comparing them by weight shows the
    trade-off between rare and common merchants.
    """
    dataset = Dataset(EXAMPLE_SHARDS.load(spark, data_dir))
    checkpoint = _load_last_checkpoint(spark, data_dir)
    params = Params(class_weighted=True)
    model_dir = resolve_output_dir(spark, "model", output_dir)
    baseline_scorer, tuned_checkpoint = run_concurrently(
        spark,
        lambda: Scorer(checkpoint),
        lambda: finetune.finetune_class_weighted(
            dataset, checkpoint, model_dir, params
        ),
    )
    train_df = train.get_training_rows(dataset, 0, checkpoint.network, params)
    keep_cols = [*EXAMPLE_KEYS, "weight"]
    baseline_df = baseline_scorer.predict(
        spread(train_df), [*keep_cols, *checkpoint.network.source_columns]
    )
    rescored_df = Scorer(tuned_checkpoint).predict(
        baseline_df.withColumn("loss_before", -F.col("label_logp")),
        [*keep_cols, "loss_before"],
    )
    return rescored_df.select(
        *keep_cols, "loss_before", (-F.col("label_logp")).alias("loss_after")
    )


def train_epoch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model for one epoch and return each row's training step and loss.

    Each loss is computed just before the update on that row, with dropout enabled. Plotting the
    losses by step gives the learning curve.
    """
    model_dir = resolve_output_dir(spark, "model", output_dir)
    run_dir = _train(spark, data_dir, model_dir, Params(num_epochs=1, keep_losses=True))
    return run_logs.read_training_losses(run_dir).select(*EXAMPLE_KEYS, "step", "loss")


def fit_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model on all epochs and return each epoch's validation predictions.

    Returns one row per epoch and validation example. ``is_best`` marks the epochs that replaced the
    best checkpoint.
    """
    model_dir = resolve_output_dir(spark, "model", output_dir)
    run_dir = _train(spark, data_dir, model_dir, ALL_EPOCHS_PARAMS)
    return run_logs.read_validation_history(run_dir)


def monitor_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with a pause after the first epoch and return the run's metric log.

    Each epoch's loss, accuracy and top-5 accuracy are written before the next epoch starts.
    ``before_stop`` marks the rows that were already readable, with identical values, at the pause.
    """
    model_dir = resolve_output_dir(spark, "model", output_dir)
    params = replace(ALL_EPOCHS_PARAMS, overlap_validation=False)
    registry = MetricRegistry(accuracy=accuracy, top_k_accuracy=top_k_accuracy)
    metrics = registry.bind(params.to_dict() | TOP_K_PARAMS)
    paused_run_dir = _train(
        spark, data_dir, model_dir, params, metrics=metrics, stop_after=1
    )
    paused_log = materialize(run_logs.read_metric_log(paused_run_dir), "early-log")
    final_log = run_logs.read_metric_log(
        _train(spark, data_dir, model_dir, metrics=metrics)
    )

    paused_log, final_log = (
        log.select(F.struct("*").alias("row")) for log in (paused_log, final_log)
    )
    joined_df = final_log.join(
        paused_log.withColumn("seen", F.lit(True)), "row", "left"
    )
    return joined_df.select("row.*", F.col("seen").isNotNull().alias("before_stop"))


def resume_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the saved run and return validation scores from before and after training.

    Training restores the last checkpoint and its optimiser state, then runs the remaining epochs.
    The saved best checkpoint is retained until an epoch matches or exceeds its accuracy.
    """
    data_path = EXAMPLE_SHARDS.path_in(data_dir)
    saved_run_path = MODEL_WEIGHTS.path_in(data_dir)
    model_dir = resolve_output_dir(spark, "model", output_dir)

    def score_restored_checkpoint() -> DataFrame:
        validation_df = one_pass(EXAMPLE_SHARDS.read(spark, data_path), VALIDATION)
        scored_df = Scorer(_load_last_checkpoint(spark, data_dir)).predict(
            spread(validation_df), ["file_no", "row_no"]
        )
        return scored_df.select(
            "file_no", "row_no", F.col("label_logp").alias("restored_logp")
        )

    restored_scores, run_dir = run_concurrently(
        spark,
        score_restored_checkpoint,
        lambda: train.train_model(
            spark,
            data_path,
            model_dir,
            ALL_EPOCHS_PARAMS,
            restore=LAST,
            restore_from=saved_run_path,
        ),
    )
    epochs_done = F.lit(run_dir.checkpoint(LAST).epochs_done).alias("epochs_done")
    joined_df = run_logs.read_validation_predictions(run_dir, LAST).join(
        restored_scores, ["file_no", "row_no"]
    )
    return joined_df.select(
        *EXAMPLE_KEYS, epochs_done, "restored_logp", "label_logp", "prediction"
    )


def compare_pooling_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per pooling mode and return validation predictions, flagging the best mode.

    The three runs share the same data, seed and initial weights. The mode with the highest final
    validation accuracy is selected; ties prefer sum, then mean.
    """
    paths = EXAMPLE_SHARDS.path_in(data_dir), MERCHANT_INDEX.path_in(data_dir)
    dataset = open_dataset(spark, *paths)
    output_path = resolve_output_dir(spark, "pooling", output_dir)
    best_mode, run_dirs = train.compare_pooling(dataset, output_path, ALL_EPOCHS_PARAMS)
    predictions = [
        run_logs.read_validation_predictions(run_dir, LAST).select(
            F.lit(mode).alias("mode"), "*", F.lit(mode == best_mode).alias("is_chosen")
        )
        for mode, run_dir in run_dirs.items()
    ]
    return reduce(DataFrame.union, predictions)


def fit_configured_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train from a model directory's JSON config files and return per-epoch validation metrics.

    The training job is configured only through the directory. Missing config files are created for
    ``DEEPER_NETWORK``, which has two hidden layers and two set features.
    """
    run_dir = ModelDirectory(spark, resolve_output_dir(spark, "model", output_dir))
    if not run_dir.has("params.json"):
        run_dir.write_params(ALL_EPOCHS_PARAMS)
    if not run_dir.has("network.json"):
        run_dir.write_network(DEEPER_NETWORK)
    trained_run_dir = _train(
        spark,
        data_dir,
        run_dir.path,
        metrics=MetricRegistry.standard().bind(TOP_K_PARAMS),
    )
    return create_small_dataframe(
        spark,
        [entry | entry["validation"] for entry in trained_run_dir.epochs()],
        "epoch int, n_rows bigint, n_known bigint, loss double, accuracy double, "
        "top_k_accuracy double, is_best boolean",
    )


def train_configured_networks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare data for, train and evaluate each configured network on a custom feature table.

    Each network gets its own dataset, since its numeric columns determine which rows are usable.
    Returns one row per network and usable example, with the best checkpoint's prediction.
    """
    paths = CUSTOM_FEATURES.path_in(data_dir), MERCHANT_INDEX.path_in(data_dir)
    output_path = resolve_output_dir(spark, "networks", output_dir)
    networks = load_networks(spark, data_dir)

    def run_pipeline(network_id: int) -> DataFrame:
        network_dir = f"{output_path}/network-{network_id}"
        network_id_col = F.expr(f"{network_id}L AS network_id")
        predictions = end_to_end.prepare_train_evaluate(
            spark, *paths, network_dir, network=networks[network_id]
        )
        return predictions.select(
            network_id_col, "idx", "label", "split", "prediction", "label_logp"
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, networks, run_pipeline).values()
    )


def prepare_train_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare, train and evaluate, then return the best model's prediction for every example.

    Each stage reads only the previous stage's output. Only rows whose ``split`` is test measure
    performance on unseen users.
    """
    paths = JOINED_FEATURES.path_in(data_dir), MERCHANT_INDEX.path_in(data_dir)
    output_path = resolve_output_dir(spark, "run", output_dir)
    predictions = end_to_end.prepare_train_evaluate(spark, *paths, output_path)
    return predictions.select("idx", "label", "split", "prediction", "label_logp")


def next_merchant_from_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train from the raw application log and return each user's actual and predicted next merchant.

    Users with no history or a missing numeric feature get no prediction. ``label_logp`` is null
    when the actual merchant is not in the dictionary.
    """
    paths = (table.path_in(data_dir) for table in (APPLICATIONS, APPLICANTS, MERCHANTS))
    output_path = resolve_output_dir(spark, "run", output_dir)
    return end_to_end.next_merchant_from_applications(spark, *paths, output_path)


def backtest_next_merchant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on data before ``NEW_DATA_START_DATE`` and return predictions with actual outcomes.

    Includes users unseen in training and users who never ``returned``. No data from the cutoff date
    onward leaks into the model or its inputs.
    """
    paths = (table.path_in(data_dir) for table in (APPLICATIONS, APPLICANTS, MERCHANTS))
    return end_to_end.backtest(
        spark, *paths, resolve_output_dir(spark, "run", output_dir), NEW_DATA_START_DATE
    )
