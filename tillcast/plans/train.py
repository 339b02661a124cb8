"""Training loop with per-epoch validation, checkpointing and metric logging."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import TRAIN, VALIDATION
from tillcast.functions.ids import is_known
from tillcast.model.checkpoint import Checkpoint, init_checkpoint
from tillcast.model.rounds import PassShape, RoundStore
from tillcast.model.spec import POOLING_MODES, Network
from tillcast.model.training import train_pass
from tillcast.operators.class_weights import attach_weights
from tillcast.parallel import map_concurrently, run_concurrently
from tillcast.params import Params
from tillcast.plans.dataset import Dataset, open_dataset
from tillcast.plans.evaluate import HoldoutEvaluator
from tillcast.plans.run_logs import log_training, log_validation
from tillcast.sources.checkpoints import BEST, LAST
from tillcast.sources.model_folder import ModelDirectory, load_checkpoints
from tillcast.sources.storage import scratch_space, write_json

logger = logging.getLogger(__name__)


def get_training_rows(
    dataset: Dataset, epoch: int, network: Network, params: Params
) -> DataFrame:
    """Return an epoch's training rows, with a loss ``weight`` column if class weighting is on."""
    train_df = dataset.one_pass(TRAIN, dataset.copy_for(epoch))
    if not params.class_weighted:
        return train_df
    return attach_weights(
        train_df, dataset.class_weights, is_known(F.col("label"), network.n_classes)
    )


def train_epoch(
    dataset: Dataset,
    epoch: int,
    start: Checkpoint,
    params: Params,
    pass_folder: str,
    store: RoundStore | None = None,
) -> Checkpoint:
    """Run one pass over an epoch's copy of the training split, or resume an interrupted pass."""
    start.network.require_classes(dataset.n_classes)
    train_df = get_training_rows(dataset, epoch, start.network, params)
    shape = dataset.epoch_shapes.get(dataset.copy_for(epoch), PassShape(0))
    return train_pass(start, train_df, shape, epoch, params, pass_folder, store)


@dataclass
class _TrainingRun:
    """The stages of a training run, orchestrated by :func:`fit`."""

    dataset: Dataset
    folder: ModelDirectory
    params: Params
    metrics: Mapping[str, Column] | None

    def starting_point(self, network: Network | None) -> Checkpoint:
        if LAST in self.folder.names():
            last_checkpoint = self.folder.checkpoint(LAST)
            if network and network.unsized() != last_checkpoint.network.unsized():
                raise ValueError(f"{self.folder.path} already holds another network")
            return last_checkpoint
        network = network or self.folder.read_network(default=self.dataset.network)
        sized_network = self.dataset.size_network(network)
        self.folder.write_network(sized_network)
        return init_checkpoint(self.folder.spark, sized_network, self.params.seed)

    def epochs_left(self) -> dict[int, str]:
        """Return the remaining epochs in order, each mapped to its pass directory."""
        stored_epochs = list(self.dataset.epoch_shapes)
        num_epochs = self.params.num_epochs
        epochs = (
            range(stored_epochs[0], num_epochs)
            if stored_epochs and num_epochs
            else stored_epochs
        )
        next_epoch = self.folder.next_epoch()
        return {
            epoch: self.folder.pass_folder(f"epoch-{epoch}")
            for epoch in epochs
            if epoch >= next_epoch
        }

    def conclude(self, epoch: int, checkpoint: Checkpoint, pass_folder: str) -> None:
        """Validate the epoch, log its metrics, then save it. A rerun overwrites the same series."""
        folder = self.folder
        summary_interval = self.params.save_summary_steps

        def validate_and_log() -> dict:
            validation_metrics = self._validate(checkpoint, pass_folder)
            log_validation(folder, epoch, validation_metrics, self.metrics)
            return validation_metrics

        log_train_metrics = partial(
            log_training, folder, epoch, pass_folder, summary_interval, self.metrics
        )
        train_metrics, validation_metrics = run_concurrently(
            folder.spark, log_train_metrics, validate_and_log
        )
        is_best = folder.save_epoch(
            epoch, checkpoint, train_metrics, validation_metrics
        )
        logger.info(
            "epoch %d%s: validation %s",
            epoch,
            " (best)" if is_best else "",
            validation_metrics,
        )

    def validate_adopted(self, checkpoint_names: Sequence[str]) -> None:
        for name in checkpoint_names:
            if name in self.folder.names() and self.folder.validation_of(name) is None:
                checkpoint = self.folder.checkpoint(name)
                pass_folder = self.folder.folder_of(name)
                self.folder.save_validation(
                    name, self._validate(checkpoint, pass_folder)
                )

    @cached_property
    def _held_out(self) -> HoldoutEvaluator:
        return HoldoutEvaluator(self.dataset.one_pass(VALIDATION), self.params)

    def _validate(self, checkpoint: Checkpoint, pass_folder: str) -> dict:
        return self._held_out.evaluate(
            checkpoint, f"{pass_folder}/{VALIDATION}", self.metrics
        )


def fit(
    dataset: Dataset,
    folder: ModelDirectory,
    params: Params,
    network: Network | None = None,
    metrics: Mapping[str, Column] | None = None,
    stop_after: int | None = None,
    store: RoundStore | None = None,
) -> ModelDirectory:
    """Train, validate, log and save each epoch not yet completed in ``folder``."""
    spark = folder.spark
    run = _TrainingRun(dataset, folder, params, metrics)
    folder.write_params(params)
    checkpoint, remaining_epochs = run_concurrently(
        spark, partial(run.starting_point, network), run.epochs_left
    )
    if not remaining_epochs and not folder.names():
        logger.warning(
            "no training rows: %s keeps its random starting weights", folder.path
        )
        folder.adopt({BEST: checkpoint, LAST: checkpoint})

    # An imported "best" checkpoint needs a baseline accuracy to compare new epochs against.
    # An imported "last" also needs validating if no further epoch will replace it.
    pending_validation = partial(
        run.validate_adopted, [BEST] if remaining_epochs else [BEST, LAST]
    )
    for epoch, pass_folder in islice(remaining_epochs.items(), stop_after):
        run_training = partial(
            train_epoch, dataset, epoch, checkpoint, params, pass_folder, store
        )
        if params.overlap_validation:
            checkpoint, _ = run_concurrently(spark, run_training, pending_validation)
        else:
            pending_validation()
            checkpoint = run_training()
        pending_validation = partial(run.conclude, epoch, checkpoint, pass_folder)
    pending_validation()
    if not run.epochs_left():
        folder.finish()
    return folder


def train_model(
    spark: SparkSession,
    data_path: str,
    model_dir: str,
    params: Params | None = None,
    *,
    dictionary_path: str | None = None,
    network: Network | None = None,
    restore: str | None = None,
    restore_from: str | None = None,
    metrics: Mapping[str, Column] | None = None,
    stop_after: int | None = None,
) -> ModelDirectory:
    """Train the classifier in ``model_dir``. Repeating the call resumes an interrupted run.

    Args:
        data_path: path to a prepared dataset or a standalone table of examples.
        params: training parameters. Defaults to ``params.json`` in ``model_dir``; raises an error
            if neither is available.
        dictionary_path: path to the merchant dictionary, required to train from scratch on a
            standalone table.
        network: the architecture to use when training from scratch. Defaults to ``network.json``
            in ``model_dir``, then to the dataset's network.
        restore: the checkpoint to resume from, including its optimiser state, instead of "last".
        restore_from: a model directory or table to import checkpoints from if ``model_dir`` has
            none.
        metrics: extra metrics for summary steps and validation, bound by a ``MetricRegistry``.
        stop_after: maximum number of epochs to train in this call. A later call trains the rest.
    """
    folder = ModelDirectory(spark, model_dir)
    params = params or folder.read_params()
    if restore_from and not folder.names():
        folder.adopt(load_checkpoints(spark, restore_from))
    if restore or restore_from:
        folder.rewind_to(restore or LAST)
    dataset = open_dataset(spark, data_path, dictionary_path)
    return fit(dataset, folder, params, network, metrics, stop_after)


def compare_pooling(
    dataset: Dataset,
    output_dir: str,
    params: Params,
    modes: Sequence[str] = POOLING_MODES,
) -> tuple[str, dict[str, ModelDirectory]]:
    """Train one model per pooling mode concurrently. Return the best mode and all model directories.

    The best mode is the one whose last checkpoint has the highest row-level validation accuracy.
    Ties go to the first mode.
    """
    spark = dataset.spark
    # Compute the network sizes and epoch shapes once so that all runs can reuse them.
    network, _ = run_concurrently(
        spark,
        lambda: dataset.size_network(dataset.network),
        lambda: dataset.epoch_shapes,
    )

    def train_with_pooling(store: RoundStore, mode: str) -> ModelDirectory:
        folder = ModelDirectory(spark, f"{output_dir}/{mode}")
        return fit(dataset, folder, params, network.with_pooling(mode), store=store)

    with scratch_space(spark, "rounds") as scratch_dir:
        folders = map_concurrently(
            spark, modes, partial(train_with_pooling, RoundStore(scratch_dir))
        )
    accuracies = {
        mode: folders[mode].validation_of(LAST)["row_accuracy"] for mode in modes
    }
    best_mode = max(modes, key=lambda mode: accuracies[mode] or 0.0)
    write_json(
        spark,
        f"{output_dir}/choice.json",
        {"chosen": best_mode, "row_accuracy": accuracies},
    )
    return best_mode, folders
