"""Test that folding the first layer into the embeddings preserves scores and gradients."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tillcast.model import folding
from tillcast.model.arithmetic import Batch
from tillcast.model.folding import FoldedModel, PlainModel, fixed_model
from tillcast.model.spec import (
    CategoryFeature,
    Layer,
    Network,
    SetFeature,
    build_mlp_layers,
)

N_CLASSES = 6
FOLDABLE_NETWORK = Network(
    categories=(CategoryFeature("colour", 3), CategoryFeature("shape", 2)),
    sets=tuple(
        SetFeature(
            f"{mode}_{skip}_{n}", 2, pooling=mode, kept=3, padded=n, skip_padding=skip
        )
        for mode in ("sum", "mean")
        for skip in (False, True)
        for n in (3, 7)
    ),
    numbers=Network.numbers[:2],
    layers=build_mlp_layers(hidden=(9, 5)),
)


def random_model(network, rng):
    network = network.sized({"colour": 4, "shape": 1}, N_CLASSES)
    return network, {
        name: rng.normal(size=shape) for name, shape in network.shapes().items()
    }


def random_batch(network, rng, n_rows=40):
    ids = {f.name: rng.integers(f.size, size=(n_rows, 1)) for f in network.categories}
    for f in network.sets:
        ids[f.name] = np.full((n_rows, f.padded), N_CLASSES)
        # Leave the first example's sets empty (all padding).
        ids[f.name][1:, : f.kept] = rng.integers(1, f.size, size=(n_rows - 1, f.kept))
    numeric_features = rng.random((n_rows, network.n_numbers))
    return Batch(ids, numeric_features, rng.integers(-1, N_CLASSES, size=n_rows))


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"numbers": ()},
        {"categories": (), "sets": ()},
        {"layers": (Layer("linear", "only", bias=False),)},
    ],
)
def test_folded_model_matches_plain_model(changes):
    rng = np.random.default_rng(0)
    network, weights = random_model(replace(FOLDABLE_NETWORK, **changes), rng)
    plain = PlainModel(network, weights)
    folded = fixed_model(network, weights)
    assert isinstance(folded, FoldedModel)
    for _ in range(2):
        batch = random_batch(network, rng)
        np.testing.assert_allclose(
            folded.scores(batch), plain.scores(batch), atol=1e-11
        )
        row_weights = rng.random(len(batch.labels)) * (batch.labels >= 0)
        outputs = [model.add_gradients(batch, row_weights) for model in (folded, plain)]
        np.testing.assert_allclose(*outputs, atol=1e-11)

    actual = folded.gradients()
    assert actual.keys() == weights.keys()
    for name, expected in plain.gradients().items():
        np.testing.assert_allclose(actual[name], expected, atol=1e-10, err_msg=name)
    assert not any(actual[f.name][-1].any() for f in network.categories)
    assert not any(actual[f.name][0].any() for f in network.sets)


@pytest.mark.parametrize(
    "network",
    [
        FOLDABLE_NETWORK.with_pooling("max"),
        replace(FOLDABLE_NETWORK, layers=(Layer("tanh"), *FOLDABLE_NETWORK.layers)),
    ],
)
def test_skips_folding_for_nonlinear_pooling_or_first_layer(network):
    assert (
        type(fixed_model(*random_model(network, np.random.default_rng(0))))
        is PlainModel
    )


def test_skips_folding_for_large_embedding_tables(monkeypatch):
    monkeypatch.setattr(folding, "MOST_FOLDED_VALUES", 100)
    assert (
        type(fixed_model(*random_model(FOLDABLE_NETWORK, np.random.default_rng(0))))
        is PlainModel
    )
