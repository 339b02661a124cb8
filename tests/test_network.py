"""Test network specs and single-batch forward, backward and optimizer computations."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tillcast.model.arithmetic import (
    Batch,
    adam_catch_up,
    adam_update,
    add_gradients,
    class_scores,
    log_softmax,
    pool_embeddings,
)
from tillcast.model.spec import (
    CategoryFeature,
    Layer,
    Network,
    NumberFeature,
    SetFeature,
)
from tillcast.params import Params

ALL_FEATURE_TYPES_NETWORK = Network(
    categories=(CategoryFeature("colour", 3),),
    sets=tuple(
        SetFeature(
            f"{mode}_{skip}", 2, pooling=mode, kept=3, padded=4, skip_padding=skip
        )
        for mode in ("sum", "mean", "max")
        for skip in (False, True)
    ),
    numbers=(NumberFeature("size", 2),),
    layers=(
        Layer("dropout", rate=0.1),
        Layer("linear", "a", 7),
        Layer("relu"),
        Layer("dropout", rate=0.3),
        Layer("linear", "b", 5, bias=False),
        Layer("tanh"),
        Layer("linear", "c", 4),
        Layer("sigmoid"),
        Layer("linear", "out"),
    ),
).sized({"colour": 3}, n_classes=4)


def forward(*args):
    return log_softmax(class_scores(*args)[0])


def test_default_network_has_645_inputs():
    assert Network().input_size == 645
    assert Network().layer_shapes()["fc0_weight"] == (128, 645)


def test_network_json_round_trip():
    assert (
        Network.from_dict(json.loads(json.dumps(ALL_FEATURE_TYPES_NETWORK.to_dict())))
        == ALL_FEATURE_TYPES_NETWORK
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Network(layers=(Layer("relu"),)),
        lambda: Network(layers=(Layer("linear", "a"), Layer("linear", "b"))),
        lambda: Network(sets=(SetFeature(), SetFeature())),
        lambda: Layer("convolution"),
        lambda: Layer("dropout", rate=1),
        lambda: SetFeature(pooling="median"),
        lambda: Params(batch_size=0),
    ],
)
def test_invalid_config_raises(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    "mode, with_padding, without_padding",
    [
        ("sum", [-3.5, 1.5], [-4, 0]),
        ("mean", [-3.5 / 3, 0.5], [-2, 0]),
        ("max", [0.5, 0.5], [-2, 0]),
    ],
)
def test_pooling_handles_duplicate_ids_and_padding(mode, with_padding, without_padding):
    embeddings = np.array([[-2.0], [0.5]])
    ids = np.array([[0, 0, 1], [1, 1, 1]])
    for skip, expected in ((False, with_padding), (True, without_padding)):
        pooled = pool_embeddings(
            SetFeature(pooling=mode, skip_padding=skip), embeddings, ids
        )
        assert pooled[:, 0] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng, n = np.random.default_rng(3), 9
    weights = {
        name: rng.normal(size=shape) / 2
        for name, shape in ALL_FEATURE_TYPES_NETWORK.shapes().items()
    }
    sets = np.minimum(rng.integers(0, 6, (n, 4)), 4)
    sets[0] = 4
    ids = {"colour": np.arange(n)[:, None] % 3} | {
        f.name: sets for f in ALL_FEATURE_TYPES_NETWORK.sets
    }
    batch = Batch(ids, rng.normal(size=(n, 2)), np.arange(n) % 5 - 1)
    row_weights = rng.random(n) * (batch.labels >= 0)

    def compute_loss():
        logp = forward(
            ALL_FEATURE_TYPES_NETWORK, weights, batch, np.random.default_rng(0)
        )
        return -(row_weights * logp[np.arange(n), batch.labels]).sum()

    gradients = {name: np.zeros_like(matrix) for name, matrix in weights.items()}
    add_gradients(
        ALL_FEATURE_TYPES_NETWORK,
        weights,
        batch,
        row_weights,
        gradients,
        np.random.default_rng(0),
    )
    for name, matrix in weights.items():
        expected = np.zeros_like(matrix)
        for index in np.ndindex(matrix.shape):
            value = matrix[index]
            matrix[index] = value + 1e-6
            loss_plus = compute_loss()
            matrix[index] = value - 1e-6
            expected[index] = (loss_plus - compute_loss()) / 2e-6
            matrix[index] = value
        if name == "colour":
            expected[-1] = 0
        assert expected.any()
        np.testing.assert_allclose(gradients[name], expected, atol=1e-8, err_msg=name)


def test_dropout_preserves_mean_and_applies_only_in_training():
    layers = (Layer("dropout", rate=0.25), Layer("linear", "out", 2, bias=False))
    network = Network(
        categories=(), sets=(), numbers=(NumberFeature("size"),), layers=layers
    )
    weights = {"out_weight": np.array([[1.0], [0.0]])}
    batch = Batch({}, np.ones((20_000, 1)), np.zeros(20_000, int))
    train_outputs = -np.diff(forward(network, weights, batch, np.random.default_rng(0)))
    assert np.unique(train_outputs) == pytest.approx([0, 4 / 3])
    assert train_outputs.mean() == pytest.approx(1, abs=0.02)
    assert np.unique(-np.diff(forward(network, weights, batch))) == pytest.approx([1])


def test_first_adam_step_size_equals_learning_rate():
    weight = np.ones(1)
    first_moment = np.zeros(1)
    second_moment = np.zeros(1)
    adam_update(weight, first_moment, second_moment, np.array([0.5]), 1, 0.001)
    assert [*weight, *first_moment, *second_moment] == pytest.approx(
        [0.999, 0.05, 0.00025]
    )


def test_adam_catch_up_matches_zero_gradient_updates():
    rng = np.random.default_rng(0)
    last_updates = np.array([400, 399, 390, 3, 1])
    state = np.stack([*rng.normal(size=(2, 5, 4)) / 100, rng.random((5, 4)) / 1e4])
    expected = state.copy()
    for row, last_update in enumerate(last_updates):
        for update_no in range(last_update + 1, 401):
            adam_update(*expected[:, row], np.zeros(4), update_no, 0.001)
    adam_catch_up(*state, last_updates, 400, 0.001)
    np.testing.assert_allclose(state, expected, rtol=0, atol=1e-8)
