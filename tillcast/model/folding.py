"""Per-task models with fixed weights, used for scoring and exact gradients.

Embedding lookup, sum and mean pooling, and the first layer are all linear, so the first layer can
be folded (premultiplied) into the embedding tables once per task. Each example then sums a few
folded rows instead of being multiplied by the full weight matrix. This halves the computation for
the default network and affects results only through floating-point rounding.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tillcast.model.arithmetic import (
    Batch,
    Tensors,
    ClassificationResult,
    add_gradients,
    scatter_add,
    backward_layers,
    class_scores,
    compute_loss_gradient,
    get_weighted_set_entries,
    split_inputs,
    forward_layers,
)
from tillcast.model.spec import Network

# Folded tables are as wide as the first layer, so skip folding above this total element count.
MOST_FOLDED_VALUES = 1 << 23


class PlainModel:
    """Computes class scores without dropout and accumulates gradients across batches."""

    def __init__(self, network: Network, weights: Tensors) -> None:
        self.network, self.weights = network, weights

    def scores(self, batch: Batch) -> np.ndarray:
        return class_scores(self.network, self.weights, batch)[0]

    def add_gradients(
        self, batch: Batch, sample_weights: np.ndarray
    ) -> ClassificationResult:
        return add_gradients(
            self.network, self.weights, batch, sample_weights, self._sums
        )

    def gradients(self) -> Tensors:
        return self._sums

    @cached_property
    def _sums(self) -> Tensors:
        return {name: np.zeros(matrix.shape) for name, matrix in self.weights.items()}


class FoldedModel(PlainModel):
    """Equivalent model with folded embeddings. The first layer multiplies only numeric features."""

    def __init__(self, network: Network, weights: Tensors) -> None:
        self._unfolded = weights
        self._layer = f"{network.layers[0].name}_weight"
        *blocks, numeric_block = split_inputs(network, weights[self._layer])
        self._parts = {
            feature.name: block for feature, block in zip(network.embeddings, blocks)
        }
        folded = {name: weights[name] @ block.T for name, block in self._parts.items()}
        super().__init__(network, weights | folded | {self._layer: numeric_block})

    def scores(self, batch: Batch) -> np.ndarray:
        return self._forward(batch, self._entries(batch))[0]

    def add_gradients(
        self, batch: Batch, sample_weights: np.ndarray
    ) -> ClassificationResult:
        first_layer, *later_layers = self.network.layers
        lookups = self._entries(batch)
        scores, activations = self._forward(batch, lookups)
        result, grad = compute_loss_gradient(scores, batch.labels, sample_weights)
        grad = backward_layers(
            later_layers, self.weights, activations, grad, self._sums
        )
        backward_layers([first_layer], self.weights, [batch.numbers], grad, self._sums)
        for name, ids, pooling_weights in lookups:
            scatter_add(self._sums[name], ids[:, None], grad * pooling_weights)
        return result

    def gradients(self) -> Tensors:
        """Backpropagate the folded tables' gradients to the embeddings and the first layer."""
        grads = self._sums
        embedding_grads = {
            name: grads[name] @ block for name, block in self._parts.items()
        }
        for feature in self.network.categories:
            embedding_grads[feature.name][-1] = 0
        blocks = [grads[name].T @ self._unfolded[name] for name in self._parts]
        return (
            grads
            | embedding_grads
            | {self._layer: np.hstack([*blocks, grads[self._layer]])}
        )

    def _entries(self, batch: Batch) -> list[tuple]:
        """Return the batch's embedding lookups as (table name, row IDs, pooling weights)."""
        lookups = [
            (f.name, batch.ids[f.name][:, 0], 1) for f in self.network.categories
        ]
        for f in self.network.sets:
            set_entries = get_weighted_set_entries(
                f, self.weights[f.name], batch.ids[f.name]
            )
            lookups += [
                (f.name, ids, pooling_weights) for ids, pooling_weights in set_entries
            ]
        return lookups

    def _forward(self, batch: Batch, lookups: list[tuple]) -> tuple[np.ndarray, list]:
        first_layer, *later_layers = self.network.layers
        outputs, _ = forward_layers([first_layer], self.weights, batch.numbers)
        for name, ids, pooling_weights in lookups:
            outputs += self.weights[name][ids] * pooling_weights
        return forward_layers(later_layers, self.weights, outputs)


def fixed_model(network: Network, weights: Tensors) -> PlainModel:
    """Return a FoldedModel if the network is foldable within the size limit, else a PlainModel."""
    first_layer = network.layers[0]
    is_linear = first_layer.kind == "linear" and all(
        f.pooling != "max" for f in network.sets
    )
    n_rows = sum(len(weights[feature.name]) for feature in network.embeddings)
    can_fold = is_linear and n_rows * first_layer.width <= MOST_FOLDED_VALUES
    return (FoldedModel if can_fold else PlainModel)(network, weights)
