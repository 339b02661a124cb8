"""Optimizations that reduce the cost of updates and rounds without changing training results."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tillcast.model.arithmetic import (
    Batch,
    CatchUpFactors,
    adam_catch_up,
    apply_catch_up_factors,
)
from tillcast.model.replica import Replica
from tillcast.model.rounds import HashPartitioner
from tillcast.model.spec import CategoryFeature, Network
from tillcast.model.supply import Tensor


def make_replica(n_categories, n_classes):
    """Return a replica with random weights and the arguments for an update on four examples."""
    rng = np.random.default_rng(0)
    vocab_sizes = {f"code{i}": 5 + i for i in range(n_categories)}
    categories = tuple(CategoryFeature(name, 2) for name in vocab_sizes)
    network = Network(categories, sets=()).sized(vocab_sizes, n_classes)
    tensors = {
        name: Tensor(np.arange(shape[0]), rng.random((3, *shape), np.float32) / 100)
        for name, shape in network.shapes().items()
    }
    ids = {
        name: np.array([[2], [0], [2], [size - 2]])
        for name, size in vocab_sizes.items()
    }
    batch = Batch(ids, rng.random((4, network.n_numbers)), np.arange(4))
    return Replica(network, tensors, 0, 0.001), (
        batch,
        np.full(4, 0.25, np.float32),
        rng,
        False,
    )


@pytest.mark.parametrize("first", [0, 50, 20_000])
def test_incremental_catch_up_matches_closed_form(first):
    rng = np.random.default_rng(0)
    catch_up = CatchUpFactors(first, 0.001)
    for n_updates in range(400):
        last_updated = first + np.array(
            [0, n_updates // 2, max(n_updates - 1, 0), n_updates]
        )
        state = np.stack([*rng.normal(size=(2, 4, 3)) / 100, rng.random((4, 3)) / 1e4])
        expected = state.copy()
        adam_catch_up(*expected, last_updated, first + n_updates, 0.001)
        apply_catch_up_factors(*state, catch_up.factors(last_updated))
        np.testing.assert_allclose(state, expected, rtol=0, atol=1e-14)
        catch_up.advance()


def test_hash_partitioner_writes_one_file_per_round_and_slice(spark, tmp_path):
    df = spark.range(600).selectExpr("id % 6 AS file_no", "id div 6 AS row_no")
    assert HashPartitioner(rounds=3, slices=4).assign(df, str(tmp_path)).count() == 600
    assert [len(list(tmp_path.glob(f"rows/round={i}/part-*"))) for i in range(3)] == [
        4,
        4,
        4,
    ]


@pytest.mark.parametrize("n_categories", [0, 9])
def test_catch_up_factors_are_computed_once_for_all_embeddings(
    n_categories, monkeypatch
):
    replica, update_args = make_replica(n_categories, n_classes=4)
    original, call_sizes = CatchUpFactors.factors, []

    def spy_factors(catch_up, last_updated):
        call_sizes.append(len(last_updated))
        return original(catch_up, last_updated)

    monkeypatch.setattr(CatchUpFactors, "factors", spy_factors)
    replica.update(*update_args)
    assert call_sizes == [4 * n_categories]
    for feature in replica.network.categories:
        assert replica.trained()[feature.name].row_no.tolist() == [
            0,
            2,
            feature.size - 2,
            feature.size - 1,
        ]


def test_update_peak_allocation_is_smaller_than_a_layer():
    replica, update_args = make_replica(n_categories=2, n_classes=2000)
    tracemalloc.start()
    try:
        replica.update(*update_args)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < replica.trained()["fc1_weight"].values[0].nbytes / 2
