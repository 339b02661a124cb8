"""Per-batch matrix operations, implemented in NumPy because Spark has no equivalent expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from tillcast.model.spec import Layer, Network, SetFeature

# Adam's decay rates and numerical stability term (Kingma and Ba, 2015).
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8

# After this many zero-gradient updates, momentum is negligible in single precision.
MAX_CATCH_UP_STEPS = 160

# (function, derivative) pairs. Each derivative is expressed in terms of the activation's output.
ACTIVATIONS = {
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "sigmoid": (lambda x: (1 + np.tanh(x / 2)) / 2, lambda y: y * (1 - y)),
}

Tensors = dict[str, np.ndarray]


class Batch(NamedTuple):
    """A batch of examples: embedding ids by feature, numeric inputs and labels (-1 if unknown)."""

    ids: Tensors
    numbers: np.ndarray
    labels: np.ndarray

    def cut(self, rows: slice | np.ndarray) -> Batch:
        ids = {name: values[rows] for name, values in self.ids.items()}
        return Batch(ids, self.numbers[rows], self.labels[rows])


class ClassificationResult(NamedTuple):
    """Each example's predicted class, with the log-probabilities of the prediction and the label.

    Ties are broken by the lowest class index.
    """

    prediction: np.ndarray
    prediction_logp: np.ndarray
    label_logp: np.ndarray


def _pooling_weights(
    feature: SetFeature, table: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the weight of each entry of a padded set for sum or mean pooling."""
    weights = (ids < len(table) - feature.skip_padding).astype(table.dtype)
    if feature.pooling == "mean":
        weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1)
    return weights


def get_weighted_set_entries(
    feature: SetFeature, table: np.ndarray, ids: np.ndarray
) -> list[tuple]:
    """Return the ids and pooling weights at each set position, merging padding-only positions."""
    positions = range(min(feature.kept + 1, ids.shape[1]))
    weights = np.add.reduceat(_pooling_weights(feature, table, ids), positions, axis=1)
    return [(ids[:, position], weights[:, position, None]) for position in positions]


def _build_pooling_matrix(
    feature: SetFeature, table: np.ndarray, ids: np.ndarray
) -> tuple:
    """Return the distinct embedding ids in a batch and their pooling weights per example."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    flat_indices = (
        inverse.reshape(ids.shape) + len(unique_ids) * np.arange(len(ids))[:, None]
    )
    matrix = np.zeros((len(ids), len(unique_ids)), table.dtype)
    np.add.at(
        matrix.ravel(),
        flat_indices.ravel(),
        _pooling_weights(feature, table, ids).ravel(),
    )
    return unique_ids, matrix


def _get_max_pool_candidates(
    feature: SetFeature, table: np.ndarray, ids: np.ndarray
) -> tuple:
    """Return the ids to max-pool, with redundant padding trimmed, and a mask of non-empty sets."""
    ids = ids[:, : feature.kept + 1]
    is_valid = ids < len(table) - feature.skip_padding
    fallback_ids = ids.min(axis=1, keepdims=True)
    return np.where(is_valid, ids, fallback_ids), is_valid.any(axis=1, keepdims=True)


def pool_embeddings(
    feature: SetFeature, table: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Pool each example's set embeddings into one vector. The last row of ``table`` is padding."""
    if feature.pooling == "max":
        ids, has_entries = _get_max_pool_candidates(feature, table, ids)
        return (
            reduce(np.maximum, (table.take(entry, axis=0) for entry in ids.T))
            * has_entries
        )
    pooled = np.zeros((len(ids), table.shape[1]), table.dtype)
    for entry, weights in get_weighted_set_entries(feature, table, ids):
        pooled += table[entry] * weights
    return pooled


def scatter_add(
    gradient: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add each element of ``values`` to ``gradient`` in place, at its row index and own column."""
    flat_indices = row_indices * gradient.shape[1] + np.arange(gradient.shape[1])
    np.add.at(gradient.ravel(), flat_indices.ravel(), values.ravel())


def _add_set_gradient(
    feature: SetFeature,
    table: np.ndarray,
    ids: np.ndarray,
    grad_output: np.ndarray,
    gradient: np.ndarray,
) -> None:
    if feature.pooling != "max":
        unique_ids, pooling_matrix = _build_pooling_matrix(feature, table, ids)
        gradient[unique_ids if len(unique_ids) < len(gradient) else ...] += (
            pooling_matrix.T @ grad_output
        )
        return
    ids, has_entries = _get_max_pool_candidates(feature, table, ids)
    vectors = table.take(ids.T, axis=0)
    row_indices = ids.T.astype(np.min_scalar_type(len(table)))
    argmax_ids = (row_indices[:, :, None] * (vectors == vectors.max(axis=0))).max(
        axis=0
    )
    scatter_add(gradient, argmax_ids.astype(np.intp), grad_output * has_entries)


def embed(network: Network, weights: Tensors, batch: Batch) -> np.ndarray:
    """Build the first layer's input from category embeddings, pooled sets and numeric features."""
    categorical = [weights[f.name][batch.ids[f.name][:, 0]] for f in network.categories]
    pooled = [
        pool_embeddings(f, weights[f.name], batch.ids[f.name]) for f in network.sets
    ]
    return np.hstack([*categorical, *pooled, batch.numbers])


def split_inputs(network: Network, matrix: np.ndarray) -> list[np.ndarray]:
    """Split the input columns into one block per embedding and one for the numeric features."""
    return np.hsplit(
        matrix, np.cumsum([f.width for f in network.embeddings], dtype=int)
    )


def forward_layers(
    layers: Sequence[Layer],
    weights: Tensors,
    values: np.ndarray,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, list]:
    """Return the last layer's output and a cache for the backward pass. ``rng`` enables dropout."""
    cache = []
    for layer in layers:
        if layer.kind == "linear":
            cache.append(values)
            values = values @ weights[f"{layer.name}_weight"].T
            if layer.bias:
                values += weights[f"{layer.name}_bias"].T
        elif layer.kind != "dropout":
            values = ACTIVATIONS[layer.kind][0](values)
            cache.append(values)
        elif rng is None:
            cache.append(1)
        else:
            keep_mask = rng.random(values.shape) >= layer.rate
            cache.append(keep_mask.astype(values.dtype) / (1 - layer.rate))
            values = values * cache[-1]
    return values, cache


def backward_layers(
    layers: Sequence[Layer],
    weights: Tensors,
    cache: list,
    grad: np.ndarray,
    gradients: Tensors,
    overwrite: bool = False,
) -> np.ndarray:
    """Accumulate layer ``gradients`` from the output gradient and return the input gradient.

    With ``overwrite`` they are replaced in place, which avoids a temporary matrix of the same size.
    """
    for layer, cached in zip(reversed(layers), reversed(cache)):
        if layer.kind == "linear":
            if overwrite:
                np.matmul(grad.T, cached, out=gradients[f"{layer.name}_weight"])
            else:
                gradients[f"{layer.name}_weight"] += grad.T @ cached
            if layer.bias:
                bias_grad = gradients[f"{layer.name}_bias"]
                np.add(
                    0 if overwrite else bias_grad,
                    grad.sum(axis=0)[:, None],
                    out=bias_grad,
                )
            grad = grad @ weights[f"{layer.name}_weight"]
        else:
            grad *= (
                cached
                if layer.kind == "dropout"
                else ACTIVATIONS[layer.kind][1](cached)
            )
    return grad


def class_scores(
    network: Network,
    weights: Tensors,
    batch: Batch,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, list]:
    """Return the logits and the cache for the backward pass.

    The logits are the largest matrix in a batch, so downstream functions modify them in place.
    """
    return forward_layers(network.layers, weights, embed(network, weights, batch), rng)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


def gather_label_values(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's value at its label index. The result is meaningless for unknown labels."""
    return values[np.arange(len(values)), labels]


def label_ranks(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each label's one-based rank by score, breaking ties by the lowest class index."""
    label_scores = gather_label_values(scores, labels)[:, None]
    is_lower = np.arange(scores.shape[1]) < labels[:, None]
    return (
        np.where(is_lower, scores >= label_scores, scores > label_scores).sum(axis=1)
        + 1
    )


def classify(logits: np.ndarray, labels: np.ndarray) -> ClassificationResult:
    """Classify each example, overwriting ``logits`` with ``exp(logit - max_logit)``."""
    predictions = logits.argmax(axis=1)
    logits -= gather_label_values(logits, predictions)[:, None]
    label_logits = gather_label_values(logits, labels)
    log_sum_exp = np.log(np.exp(logits, out=logits).sum(axis=1))
    return ClassificationResult(
        predictions, 0 - log_sum_exp, label_logits - log_sum_exp
    )


def compute_loss_gradient(
    logits: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
) -> tuple[ClassificationResult, np.ndarray]:
    """Return the classification result and the logit gradient of ``sum(row_weights * loss)``."""
    result = classify(logits, labels)
    logits *= (row_weights * np.exp(result.prediction_logp))[:, None]
    logits[np.arange(len(logits)), labels] -= row_weights
    return result, logits


def add_gradients(
    network: Network,
    weights: Tensors,
    batch: Batch,
    row_weights: np.ndarray,
    gradients: Tensors,
    rng: np.random.Generator | None = None,
) -> ClassificationResult:
    """Add the gradient of ``sum(row_weights * loss)`` to ``gradients``.

    Rows with an unknown label must have weight 0.
    """
    logits, cache = class_scores(network, weights, batch, rng)
    result, grad = compute_loss_gradient(logits, batch.labels, row_weights)
    backpropagate(network, weights, batch, cache, grad, gradients)
    return result


def backpropagate(
    network: Network,
    weights: Tensors,
    batch: Batch,
    cache: list,
    grad: np.ndarray,
    gradients: Tensors,
    overwrite_layers: bool = False,
) -> None:
    """Accumulate the ``gradients`` of all tensors from the logit gradient ``grad``."""
    grad = backward_layers(
        network.layers, weights, cache, grad, gradients, overwrite_layers
    )
    for feature, feature_grad in zip(network.embeddings, split_inputs(network, grad)):
        table = weights[feature.name]
        ids = batch.ids[feature.name]
        if isinstance(feature, SetFeature):
            _add_set_gradient(
                feature, table, ids, feature_grad, gradients[feature.name]
            )
        else:
            scatter_add(
                gradients[feature.name], ids, feature_grad * (ids < len(table) - 1)
            )


def adam_update(
    weight: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    gradient: np.ndarray,
    update_no: int,
    learning_rate: float,
) -> None:
    """Apply Adam update ``update_no`` (one-based) in place, using ``gradient`` as scratch space."""
    correction = (1 - BETA2**update_no) ** 0.5
    gradient *= 1 - BETA1
    moment1 *= BETA1
    moment1 += gradient
    gradient *= gradient
    gradient *= (1 - BETA2) / (1 - BETA1) ** 2
    moment2 *= BETA2
    moment2 += gradient
    step = np.sqrt(moment2, out=gradient)
    step += EPSILON * correction
    np.divide(moment1, step, out=step)
    step *= learning_rate * correction / (1 - BETA1**update_no)
    weight -= step


def catch_up_step_size(lag: np.ndarray, update_no: np.ndarray | int) -> np.ndarray:
    """Return the relative step size at ``update_no``, ``lag`` updates after the last gradient."""
    return (
        (BETA1 / BETA2**0.5) ** lag
        * (1 - BETA2**update_no) ** 0.5
        / (1 - BETA1**update_no)
    )


def _compute_catch_up_factors(
    step_scale: np.ndarray, last_update: np.ndarray, update_no: int
) -> np.ndarray:
    epsilon = EPSILON * (1 - BETA2 ** (last_update + 1)) ** 0.5
    n_skipped = update_no - last_update
    return np.array([step_scale, epsilon, BETA1**n_skipped, BETA2**n_skipped])


def apply_catch_up_factors(
    weight: np.ndarray, moment1: np.ndarray, moment2: np.ndarray, factors: np.ndarray
) -> None:
    """Apply the momentum step and moment decay in place, with one ``factors`` column per row."""
    step_scale, epsilon, decay1, decay2 = factors.astype(weight.dtype)[:, :, None]
    step = np.sqrt(moment2)
    step += epsilon
    weight -= np.divide(step_scale * moment1, step, out=step)
    moment1 *= decay1
    moment2 *= decay2


def adam_catch_up(
    weight: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    last_update: np.ndarray,
    update_no: int,
    learning_rate: float,
) -> None:
    """Apply each row's skipped zero-gradient updates, after ``last_update`` through ``update_no``.

    Both moments only decay in these updates, so the steps are proportional and are applied at once.
    """
    starts, inverse = np.unique(last_update, return_inverse=True)
    lags = np.arange(
        1, min(update_no - starts.min(initial=update_no), MAX_CATCH_UP_STEPS) + 1
    )
    updates = starts[:, None] + lags
    step_scale = learning_rate * catch_up_step_size(lags, updates).sum(
        axis=1, where=updates <= update_no
    )
    apply_catch_up_factors(
        weight,
        moment1,
        moment2,
        _compute_catch_up_factors(step_scale, starts, update_no)[:, inverse],
    )


class CatchUpFactors:
    """Tracks the :func:`adam_catch_up` factors incrementally over a sequence of updates.

    The step sizes since each earlier update are kept as running sums, so computing a row's factors
    takes constant time regardless of how many updates it skipped.
    """

    def __init__(self, updates_done: int, learning_rate: float) -> None:
        self._first = updates_done
        self._update_no = updates_done
        self._rate = learning_rate
        self._sums = np.zeros(MAX_CATCH_UP_STEPS)

    def advance(self) -> None:
        """Advance the running sums by one update."""
        self._update_no += 1
        n_updates = self._update_no - self._first
        if n_updates == len(self._sums):
            self._sums = np.pad(self._sums, (0, n_updates))
        lags = np.arange(min(n_updates, MAX_CATCH_UP_STEPS), 0, -1)
        self._sums[n_updates - len(lags) : n_updates] += catch_up_step_size(
            lags, self._update_no
        )

    def factors(self, last_update: np.ndarray) -> np.ndarray:
        """Return the factors for :func:`apply_catch_up_factors`, given each row's last update."""
        step_scale = self._rate * self._sums[last_update - self._first]
        return _compute_catch_up_factors(step_scale, last_update, self._update_no)
