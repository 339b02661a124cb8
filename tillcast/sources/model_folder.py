"""Storage for the artifacts of a single training run.

::

    params.json, network.json     hyperparameters and network spec
    checkpoints.json              pointers to the "last" and "best" states, and the epoch history
    attempt-0/epoch-0/            per pass: weights and optimiser state, log, validation
    metrics/*.json                training, validation and test results
    metric_log/epoch=0/           tagged metric series, published after each epoch

A checkpoint is a named pointer to a saved state. It is committed in one small write after the state
is complete, so an interruption at any point leaves "last" and "best" usable and consistent. Rolling
back to an earlier checkpoint starts a new attempt, so nothing is overwritten.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillcast.model.checkpoint import Checkpoint, read_state
from tillcast.model.spec import Network
from tillcast.operators.step_logs import ACCURACY_DECIMALS
from tillcast.parallel import map_concurrently
from tillcast.params import Params
from tillcast.sources.checkpoints import BEST, LAST, read_checkpoints
from tillcast.sources.storage import exists, read_json, write_json


def _validation_score(entry: Mapping) -> float:
    """Return the rounded validation accuracy, or 0 if it is unavailable.

    With no known validation labels, all epochs tie and the latest is selected as best.
    """
    return round(entry.get("validation", {}).get("accuracy") or 0.0, ACCURACY_DECIMALS)


class ModelDirectory:
    """The checkpoints, configuration and metrics of a run. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        empty_index = {"attempt": 0, "checkpoints": {}, "epochs": []}
        self._index = read_json(
            spark, f"{self.path}/checkpoints.json", default=empty_index
        )

    def has(self, filename: str) -> bool:
        return exists(self.spark, f"{self.path}/{filename}")

    def read_params(self) -> Params:
        return Params(**read_json(self.spark, f"{self.path}/params.json"))

    def write_params(self, params: Params) -> None:
        write_json(self.spark, f"{self.path}/params.json", params.to_dict())

    def read_network(self, default: Network | None = None) -> Network:
        spec = read_json(
            self.spark, f"{self.path}/network.json", default and default.to_dict()
        )
        return Network.from_dict(spec)

    def write_network(self, network: Network) -> None:
        write_json(self.spark, f"{self.path}/network.json", network.to_dict())

    def metrics_path(self, name: str) -> str:
        return f"{self.path}/metrics/{name}.json"

    def write_metrics(self, name: str, metrics: object) -> None:
        write_json(self.spark, self.metrics_path(name), metrics)

    def names(self) -> list[str]:
        return sorted(self._index["checkpoints"])

    def checkpoint(self, name: str) -> Checkpoint:
        entry = self._entry(name)
        path = f"{self.path}/{entry['state']}"
        progress = entry["epochs_done"], entry["updates_done"]
        return Checkpoint(
            self.read_network(), read_state(self.spark, path), *progress, path
        )

    def validation_of(self, name: str) -> dict | None:
        """Return a checkpoint's validation metrics, or None if not validated in this directory."""
        return self._entry(name).get("validation")

    def next_epoch(self) -> int:
        return self._entry(LAST)["next_epoch"] if LAST in self.names() else 0

    def epochs(self) -> list[dict]:
        """List trained epochs in order: ``epoch``, ``folder``, ``validation`` and ``is_best``."""
        return [
            {**e, "folder": f"{self.path}/{e['folder']}"} for e in self._index["epochs"]
        ]

    def epoch_folders(self) -> dict[int, str]:
        return {entry["epoch"]: entry["folder"] for entry in self.epochs()}

    def pass_folder(self, label: str) -> str:
        """Return the directory for a pass's state and other outputs in the current attempt."""
        return f"{self.path}/attempt-{self._index['attempt']}/{label}"

    def folder_of(self, name: str) -> str:
        """Return the directory of the pass that produced a checkpoint."""
        return posixpath.dirname(f"{self.path}/{self._entry(name)['state']}")

    def save_epoch(
        self, epoch: int, checkpoint: Checkpoint, training: dict, validation: dict
    ) -> bool:
        """Register an epoch's checkpoint as "last" and return whether it also became "best".

        It becomes "best" if its validation accuracy matches or exceeds the current best.
        """
        entry = {
            **self._describe(checkpoint),
            "next_epoch": epoch + 1,
            "validation": validation,
        }
        is_best = _validation_score(entry) >= _validation_score(
            self._index["checkpoints"].get(BEST, {})
        )
        results = {"training": training, "validation": validation, "is_best": is_best}
        epochs = self._index["epochs"]
        epochs.append(
            {"epoch": epoch, "folder": posixpath.dirname(entry["state"]), **results}
        )
        self.write_metrics(
            "train", [{"epoch": e["epoch"], **e["training"]} for e in epochs]
        )
        self._name({LAST: entry, BEST: entry} if is_best else {LAST: entry})
        return is_best

    def save_last(self, checkpoint: Checkpoint) -> None:
        """Register a checkpoint already saved in a :meth:`pass_folder` as "last"."""
        self._name({LAST: self._describe(checkpoint)})

    def save_validation(self, name: str, validation: dict) -> None:
        self._name({name: {**self._entry(name), "validation": validation}})

    def adopt(self, checkpoints: Mapping[str, Checkpoint]) -> None:
        """Import external checkpoints into this directory, preserving their names."""
        networks = {checkpoint.network for checkpoint in checkpoints.values()}
        if len(networks) != 1:
            raise ValueError(
                f"a folder holds checkpoints of one network, not of {len(networks)}"
            )

        def copy_checkpoint(name: str) -> dict:
            path = self.pass_folder(f"adopted-{name}") + "/weights"
            return self._describe(checkpoints[name].save(path))

        self.write_network(networks.pop())
        self._name(map_concurrently(self.spark, checkpoints, copy_checkpoint))

    def rewind_to(self, name: str) -> None:
        """Roll "last" back to the named checkpoint so that training resumes from it.

        Until :meth:`finish` is called, repeating the same rollback is a no-op, so an interrupted
        run resumes where it stopped.
        """
        entry = self._entry(name)
        if name in (LAST, self._index.get("rewound_to")):
            return
        if entry != self._index["checkpoints"].get(LAST):
            retained_epochs = [
                e for e in self._index["epochs"] if e["epoch"] < entry["next_epoch"]
            ]
            self._index.update(
                epochs=retained_epochs, attempt=self._index["attempt"] + 1
            )
        self._index["rewound_to"] = name
        self._name({LAST: entry})

    def finish(self) -> None:
        """Mark the requested training as complete by clearing the rollback marker."""
        if self._index.pop("rewound_to", None):
            self._name({})

    def _entry(self, name: str) -> dict:
        if name not in self._index["checkpoints"]:
            raise FileNotFoundError(f"no checkpoint {name!r} in {self.path}")
        return self._index["checkpoints"][name]

    def _describe(self, checkpoint: Checkpoint) -> dict:
        return {
            "state": checkpoint.path.removeprefix(f"{self.path}/"),
            "epochs_done": checkpoint.epochs_done,
            "updates_done": checkpoint.updates_done,
            "next_epoch": checkpoint.epochs_done,
        }

    def _name(self, entries: Mapping[str, dict]) -> None:
        for name, entry in entries.items():
            if "validation" in entry:
                self.write_metrics(f"validation_{name}", entry["validation"])
        self._index["checkpoints"].update(entries)
        write_json(self.spark, f"{self.path}/checkpoints.json", self._index)


def load_checkpoints(
    spark: SparkSession, path: str, *names: str
) -> dict[str, Checkpoint]:
    """Load the named checkpoints (all by default) from a model directory or checkpoint table."""
    if not exists(spark, f"{path}/network.json"):
        return read_checkpoints(spark, path, *names)
    run_dir = ModelDirectory(spark, path)
    return {name: run_dir.checkpoint(name) for name in names or run_dir.names()}


def load_checkpoint(spark: SparkSession, path: str, name: str) -> Checkpoint:
    return load_checkpoints(spark, path, name)[name]
