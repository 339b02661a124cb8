"""Parameters for data preparation, loading and training."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from tillcast.columns import SEED


@dataclass(frozen=True)
class Params:
    """Pipeline parameters, saved as JSON with every prepared dataset and model.

    Attributes:
        learning_rate: Adam learning rate.
        batch_size: rows per batch when loading or evaluating a pass.
        num_workers: number of readers that share the files of a pass.
        num_epochs: number of shuffled copies to prepare and epochs to train. Extra epochs cycle
            through the stored copies. None trains on each copy once.
        save_summary_steps: interval between the summary steps of a training epoch.
        seed: random seed for the split, weight initialization and dropout.
        update_rows: rows per Adam update on each replica. An update touches every weight of
            the linear layers, so larger batches give higher throughput.
        replicas: minimum number of model replicas trained in parallel.
        sync_rows: rows each replica trains on before all replicas are averaged, provided this
            takes no more than ``sync_rounds`` rounds.
        sync_rounds: maximum number of averaging rounds per epoch.
        slice_rows: maximum rows per replica per round when training on a plain table. For a
            prepared dataset, the limit is one file.
        class_weighted: weight each row's loss by the class weight of its label.
        keep_losses: store the loss of every training row, not just those in summary steps.
        overlap_validation: start the next epoch while the previous one is validated and logged.
    """

    learning_rate: float = 0.001
    batch_size: int = 4
    num_workers: int = 4
    num_epochs: int | None = 3
    save_summary_steps: int = 100
    seed: int = SEED
    update_rows: int = 64
    replicas: int = 4
    sync_rows: int = 65_536
    sync_rounds: int = 16
    slice_rows: int = 1_000_000
    class_weighted: bool = False
    keep_losses: bool = False
    overlap_validation: bool = True

    def __post_init__(self) -> None:
        for name, value in self.to_dict().items():
            if (
                name == "seed"
                or isinstance(value, bool)
                or (name, value) == ("num_epochs", None)
            ):
                continue
            if value is None or value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")

    def to_dict(self) -> dict:
        return asdict(self)
