"""Independent, per-example reference implementations of the default network and data loader."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import zip_longest

import numpy as np

from tillcast.columns import CATEGORY_COLUMNS, VECTOR_COLUMNS


def build_matrices(rows: list[dict], field: str = "vec") -> dict[str, np.ndarray]:
    by_tensor = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_no"]):
        by_tensor[row["tensor"]].append(row[field])
    return {
        tensor: np.array(vectors, np.float64) for tensor, vectors in by_tensor.items()
    }


def get_valid_rows(joined_rows: list[dict]) -> dict[int, dict]:
    """Return the joined rows whose 13 numeric features are non-null and finite, keyed by id."""
    examples = {}
    for row in joined_rows:
        features = [
            row[name] and (row[name]["values"] or [0.0])[0] for name in VECTOR_COLUMNS
        ]
        if all(value is not None and math.isfinite(value) for value in features):
            examples[row["idx"]] = {**row, "numeric_features": features}
    return examples


def get_ordered_rows(rows: list[dict], split: str, epoch: int = 0) -> list[dict]:
    epoch_rows = [row for row in rows if (row["split"], row["epoch"]) == (split, epoch)]
    return sorted(epoch_rows, key=lambda row: (row["file_no"], row["row_no"]))


def build_reader_batches(
    rows: list[dict], batch_size: int, n_readers: int
) -> list[tuple[int, list]]:
    """Return the ``(reader, rows)`` batch for each step of an epoch, in round-robin order."""
    files = sorted({row["file_no"] for row in rows})
    shard_size = math.ceil(len(files) / n_readers)
    queues = []
    for reader in range(n_readers):
        shard = [
            row
            for row in rows
            if row["file_no"] in files[reader * shard_size : (reader + 1) * shard_size]
        ]
        starts = range(0, len(shard), batch_size)
        queues.append([(reader, shard[start : start + batch_size]) for start in starts])
    return [
        batch
        for round_batches in zip_longest(*queues)
        for batch in round_batches
        if batch
    ]


def _is_in_range(value: int | None, end: int) -> bool:
    return value is not None and 0 <= value < end


class ReferenceModel:
    def __init__(self, rows: list[dict], updates_done: int) -> None:
        self.weights, self.first, self.second = (
            build_matrices(rows, field) for field in ("vec", "moment1", "moment2")
        )
        self.updates_done, self.n_classes = updates_done, len(self.weights["fc1_bias"])

    @classmethod
    def named(cls, rows: list[dict], name: str) -> ReferenceModel:
        checkpoint_rows = [row for row in rows if row["checkpoint_name"] == name]
        return cls(checkpoint_rows, checkpoint_rows[0]["updates_done"])

    def known(self, examples: list[dict]) -> list[dict]:
        return [e for e in examples if _is_in_range(e["label"], self.n_classes)]

    def _rows_of(self, example: dict) -> dict[str, list[int]]:
        codes_by_column = {name: [example[name]] for name in CATEGORY_COLUMNS}
        codes_by_column["merchant_set"] = (
            (example["merchant_set"] or [])[:5] + [None] * 10
        )[:10]
        return {
            name: [
                code if _is_in_range(code, len(self.weights[name])) else -1
                for code in codes
            ]
            for name, codes in codes_by_column.items()
        }

    def _layers(self, example: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        embeddings = [
            w[name][rows].sum(axis=0) for name, rows in self._rows_of(example).items()
        ]
        inputs = np.concatenate([*embeddings, example["numeric_features"]])
        hidden = np.maximum(w["fc0_weight"] @ inputs + w["fc0_bias"][:, 0], 0)
        logits = w["fc1_weight"] @ hidden + w["fc1_bias"][:, 0]
        return inputs, hidden, logits - np.logaddexp.reduce(logits)

    def logp(self, example: dict) -> np.ndarray:
        return self._layers(example)[2]

    def loss(self, examples: list[dict]) -> float:
        return float(np.mean([-self.logp(e)[e["label"]] for e in self.known(examples)]))

    def accuracy(self, examples: list[dict]) -> float:
        return float(
            np.mean([self.logp(e).argmax() == e["label"] for e in self.known(examples)])
        )

    def gradients(self, examples: list[dict]) -> dict[str, np.ndarray]:
        w = self.weights
        valid_examples = self.known(examples)
        grads = {name: np.zeros_like(matrix) for name, matrix in w.items()}
        for example in valid_examples:
            inputs, hidden, logp = self._layers(example)
            grad_logits = np.exp(logp) - (np.arange(self.n_classes) == example["label"])
            grad_logits *= example.get("weight", 1.0) / len(valid_examples)
            grad_hidden = (w["fc1_weight"].T @ grad_logits) * (hidden > 0)
            grad_input = w["fc0_weight"].T @ grad_hidden
            grads["fc1_weight"] += np.outer(grad_logits, hidden)
            grads["fc1_bias"][:, 0] += grad_logits
            grads["fc0_weight"] += np.outer(grad_hidden, inputs)
            grads["fc0_bias"][:, 0] += grad_hidden
            for name, rows in self._rows_of(example).items():
                grad_embedding, grad_input = np.split(grad_input, [w[name].shape[1]])
                for row in rows:
                    grads[name][row] += grad_embedding
        for name in CATEGORY_COLUMNS:
            grads[name][-1] = 0
        return grads

    def update(self, examples: list[dict]) -> None:
        if not self.known(examples):
            return
        self.updates_done += 1
        for name, gradient in self.gradients(examples).items():
            self.first[name] = 0.9 * self.first[name] + 0.1 * gradient
            self.second[name] = 0.999 * self.second[name] + 0.001 * gradient**2
            mean = self.first[name] / (1 - 0.9**self.updates_done)
            rms = np.sqrt(self.second[name] / (1 - 0.999**self.updates_done))
            trainable = slice(-1 if name in CATEGORY_COLUMNS else None)
            self.weights[name][trainable] -= (0.001 * mean / (rms + 1e-8))[trainable]
