"""Test custom networks and joined feature tables with user-defined schemas."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import N_CLASSES, NAN, NETWORK, read_rows
from tillcast.functions.vectors import VECTOR_TYPE
from tillcast.model.checkpoint import init_checkpoint
from tillcast.model.scoring import Scorer
from tillcast.model.spec import Layer, Network, NumberFeature
from tillcast.operators.assembly import assemble_numeric
from tillcast.params import Params
from tillcast.plans.predict import score_table
from tillcast.plans.prepare import prepare_dataset
from tillcast.plans.train import train_model
from tillcast.queries import inference, training
from tillcast.sources import tables
from tillcast.sources.checkpoints import write_checkpoints
from tillcast.sources.model_folder import load_checkpoint
from tillcast.sources.networks import load_networks
from tillcast.sources.storage import create_small_dataframe

POOLING_FUNCTIONS = {"sum": np.sum, "mean": np.mean, "max": np.max}


def vector_to_list(value):
    if not isinstance(value, dict):
        return [value]
    if value["type"] == 1:
        return value["values"]
    values_by_index = dict(zip(value["indices"], value["values"]))
    return [values_by_index.get(index, 0.0) for index in range(value["size"])]


def reference_log_probs(example, features, layers, tensors):
    """Return class log-probabilities from the raw spec and weights, or None for an invalid row."""

    def lookup_embeddings(name, codes):
        return tensors[name][
            [c if c in range(len(tensors[name])) else -1 for c in codes]
        ]

    inputs = []
    for feature in features:
        name, value = feature["feature"], example[feature["feature"]]
        if feature["kind"] == "categorical":
            inputs.append(lookup_embeddings(name, [value])[0])
        elif feature["kind"] == "set":
            padded = ((value or [])[:5] + [None] * 10)[:10]
            inputs.append(
                POOLING_FUNCTIONS[feature["pooling"]](
                    lookup_embeddings(name, padded), axis=0
                )
            )
        else:
            inputs.append(np.array(vector_to_list(value), float))
            if len(inputs[-1]) != feature["width"] or not np.isfinite(inputs[-1]).all():
                return None
    x = np.concatenate(inputs)
    for layer in layers:
        if layer["kind"] == "linear":
            x = tensors[f"{layer['layer']}_weight"] @ x
            x = x + tensors[f"{layer['layer']}_bias"][:, 0] if layer["bias"] else x
        elif layer["kind"] == "relu":
            x = np.maximum(x, 0)
    return x - np.logaddexp.reduce(x)


def read_network_spec(data_dir, network_id):
    return [
        sorted(
            (
                row
                for row in read_rows(table, data_dir)
                if row["network_id"] == network_id
            ),
            key=lambda row: row["position"],
        )
        for table in (tables.NETWORK_FEATURES, tables.NETWORK_LAYERS)
    ]


def assert_scores_match_spec(actual, data_dir, network_id, weight_rows):
    spec = read_network_spec(data_dir, network_id)
    tensors = brute_force.build_matrices(weight_rows)
    examples = read_rows(tables.CUSTOM_FEATURES, data_dir)
    logps = {
        example["idx"]: reference_log_probs(example, *spec, tensors)
        for example in examples
    }
    assert sorted(row.idx for row in actual) == sorted(
        i for i, x in logps.items() if x is not None
    )
    for row in actual:
        logp = logps[row.idx]
        assert row.prediction == logp.argmax()
        is_known = row.label in range(len(logp))
        assert row.label_logp == (pytest.approx(logp[row.label]) if is_known else None)


def test_vector_size_must_match_feature_width(spark):
    rows = [
        {"week": {"type": 0, "size": 3, "indices": [2], "values": [5.0]}, "one": [1.0]},
        {"week": {"type": 1, "values": [1.0, 2.0, 3.0]}, "one": []},
        {"week": {"type": 1, "values": [1.0, 2.0]}, "one": [1.0, 2.0]},
        {"week": {"type": 0, "size": 2**30, "indices": [], "values": []}, "one": [1.0]},
        {"week": {"type": 1, "values": [1.0, None, NAN]}, "one": [1.0]},
        {"week": None, "one": [1.0]},
    ]
    df = create_small_dataframe(spark, rows, f"week {VECTOR_TYPE}, one array<double>")
    assembled_df = assemble_numeric(
        df, [NumberFeature("week", 3), NumberFeature("one")]
    )
    assert [tuple(row) for row in assembled_df.drop("week", "one").collect()] == [
        ([0.0, 0.0, 5.0, 1.0], []),
        ([1.0, 2.0, 3.0, 0.0], []),
        (None, ["week", "one"]),
        *[(None, ["week"])] * 3,
    ]


def test_saved_network_scores_match_spec(spark, small_dir):
    actual = inference.score_configured_networks(spark, small_dir).collect()
    weights = read_rows(tables.NETWORK_WEIGHTS, small_dir)
    for key in {(row["network_id"], row["checkpoint_name"]) for row in weights}:
        checkpoint_weights = [
            row for row in weights if (row["network_id"], row["checkpoint_name"]) == key
        ]
        assert_scores_match_spec(
            [row for row in actual if row[:2] == key],
            small_dir,
            key[0],
            checkpoint_weights,
        )


def test_custom_columns_propagate_from_preparation_to_scoring(
    spark, small_dir, tmp_path
):
    network_id, network = max(
        load_networks(spark, small_dir).items(), key=lambda e: len(e[1].sets)
    )
    assert len(network.sets) == 2 and network.n_numbers > len(network.numbers)
    input_paths = tables.CUSTOM_FEATURES.path_in(
        small_dir
    ), tables.MERCHANT_INDEX.path_in(small_dir)
    data_path, model_path, scores_path = (
        str(tmp_path / name) for name in ("data", "model", "scored")
    )
    params = Params(num_epochs=1)
    prepare_dataset(spark, *input_paths, data_path, params, network=network)
    checkpoint = train_model(spark, data_path, model_path, params).checkpoint("best")
    actual = score_table(spark, *input_paths, model_path, scores_path).collect()
    assert_scores_match_spec(
        actual, small_dir, network_id, checkpoint.vectors().toArrow().to_pylist()
    )
    with pytest.raises(ValueError, match="other numeric columns"):
        train_model(
            spark, data_path, str(tmp_path / "other"), params, network=Network()
        )


@pytest.mark.parametrize(
    "network",
    [
        *[NETWORK.with_pooling(mode) for mode in POOLING_FUNCTIONS],
        training.DEEPER_NETWORK.sized(
            {f.name: f.size for f in NETWORK.categories}, N_CLASSES
        ),
    ],
)
def test_export_round_trip_preserves_predictions(spark, odd_dir, tmp_path, network):
    test_df = tables.EXAMPLE_SHARDS.load(spark, odd_dir).filter("split = 'test'")
    original = init_checkpoint(spark, network, seed=1)
    write_checkpoints({"best": original}, str(tmp_path))
    reloaded = load_checkpoint(spark, str(tmp_path), "best")
    assert reloaded.network == network
    assert_same_rows(
        *(Scorer(model).predict(test_df, ["idx"]) for model in (reloaded, original))
    )


def test_training_uses_and_preserves_custom_config(spark, odd_dir, tmp_path):
    custom_network = replace(
        Network(), numbers=(), layers=(Layer("linear", "only", bias=False),)
    )
    (tmp_path / "model").mkdir()
    (tmp_path / "model/network.json").write_text(json.dumps(custom_network.to_dict()))
    (tmp_path / "model/params.json").write_text('{"num_epochs": 1}')
    assert training.fit_configured_network(spark, odd_dir, str(tmp_path)).count() == 1
    assert (
        load_checkpoint(spark, str(tmp_path / "model"), "last").network.unsized()
        == custom_network
    )
