"""Fine-tune a saved model with full-batch updates or a class-weighted loss."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from tillcast.columns import TRAIN, VALIDATION
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.gradients import FullBatch, weight_distance
from tillcast.parallel import map_concurrently, run_concurrently
from tillcast.params import Params
from tillcast.plans.dataset import Dataset
from tillcast.plans.train import train_epoch
from tillcast.sources.checkpoints import LAST
from tillcast.sources.model_folder import ModelDirectory
from tillcast.sources.storage import read_json


def finetune_full_batch(
    dataset: Dataset,
    base_checkpoint: Checkpoint,
    model_dir: str,
    n_updates: int = 5,
    learning_rate: float = Params().learning_rate,
) -> list[dict]:
    """Run ``n_updates`` Adam updates, each using the exact gradient over the full training split.

    Each update is saved as the "last" checkpoint in ``model_dir``, so repeating the call resumes an
    interrupted run. Returns the training loss, validation loss and distance from the initial
    weights, for the base checkpoint and after each update.
    """
    base_checkpoint.network.require_classes(dataset.n_classes)
    spark = dataset.spark
    directory = ModelDirectory(spark, model_dir)
    directory.write_network(base_checkpoint.network)
    train, validation = map_concurrently(
        spark,
        (TRAIN, VALIDATION),
        lambda split: FullBatch(dataset.one_pass(split), base_checkpoint.network),
    ).values()
    current_checkpoint = (
        directory.checkpoint(LAST) if LAST in directory.names() else base_checkpoint
    )
    completed_updates = current_checkpoint.updates_done - base_checkpoint.updates_done
    history = read_json(spark, directory.metrics_path("updates"), default=[])[
        :completed_updates
    ]

    def run_step(
        checkpoint: Checkpoint, update_no: int
    ) -> tuple[float | None, Checkpoint]:
        """Compute the current training loss and the next update, if any, in a single pass."""
        if update_no == n_updates:
            return train.loss(checkpoint), checkpoint
        path = directory.pass_folder(f"update-{update_no + 1}") + "/weights"
        return train.update(checkpoint, learning_rate, path)

    for update_no in range(completed_updates, n_updates + 1):
        (train_loss, next_checkpoint), validation_loss, distance = run_concurrently(
            spark,
            partial(run_step, current_checkpoint, update_no),
            partial(validation.loss, current_checkpoint),
            partial(weight_distance, base_checkpoint, current_checkpoint),
        )
        losses = {"train_loss": train_loss, "validation_loss": validation_loss}
        history.append({"update_no": update_no, **losses, "distance": distance})
        directory.write_metrics("updates", history)
        if next_checkpoint is not current_checkpoint:
            directory.save_last(next_checkpoint)
        current_checkpoint = next_checkpoint
    return history


def finetune_class_weighted(
    dataset: Dataset,
    base_checkpoint: Checkpoint,
    model_dir: str,
    params: Params = Params(),
    epoch: int = 0,
) -> Checkpoint:
    """Train one more epoch with class-weighted loss and save it as "last" in ``model_dir``."""
    directory = ModelDirectory(dataset.spark, model_dir)
    params = replace(params, class_weighted=True)
    directory.write_params(params)
    directory.write_network(base_checkpoint.network)
    pass_dir = directory.pass_folder(
        f"weighted-from-update-{base_checkpoint.updates_done}"
    )
    tuned_checkpoint = train_epoch(dataset, epoch, base_checkpoint, params, pass_dir)
    directory.save_last(tuned_checkpoint)
    return tuned_checkpoint
