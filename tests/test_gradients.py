"""Test checkpoints, exact gradients and full-batch updates against the reference model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.conftest import TINY_LIMITS, limited
from tests.made_up import read_rows
from tests.stopping import stopped_at
from tillcast.model.scoring import Scorer
from tillcast.plans import finetune
from tillcast.plans.dataset import Dataset
from tillcast.plans.predict import score_table
from tillcast.queries import training
from tillcast.sources.checkpoints import write_checkpoints
from tillcast.sources.model_folder import (
    ModelDirectory,
    load_checkpoint,
    load_checkpoints,
)
from tillcast.sources.tables import (
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MERCHANT_INDEX,
    MODEL_WEIGHTS,
)


def load_last_model(data_dir):
    return brute_force.ReferenceModel.named(read_rows(MODEL_WEIGHTS, data_dir), "last")


def expected_trace(data_dir, n_updates):
    model = load_last_model(data_dir)
    initial = load_last_model(data_dir)
    rows = read_rows(EXAMPLE_SHARDS, data_dir)
    train, validation = (
        brute_force.get_ordered_rows(rows, split) for split in ("train", "validation")
    )
    trace = []
    for update_no in range(n_updates + 1):
        squared_distance = sum(
            ((model.weights[name] - w) ** 2).sum()
            for name, w in initial.weights.items()
        )
        trace.append(
            [
                update_no,
                model.loss(train),
                model.loss(validation),
                squared_distance**0.5,
            ]
        )
        model.update(train)
    return trace


@pytest.mark.parametrize(
    "tables, sizes", [("small_dir", {}), ("odd_dir", TINY_LIMITS), ("empty_dir", {})]
)
def test_all_gradients_match_reference(spark, request, tables, sizes):
    data_dir = request.getfixturevalue(tables)
    train = brute_force.get_ordered_rows(read_rows(EXAMPLE_SHARDS, data_dir), "train")
    expected = load_last_model(data_dir).gradients(train)
    with limited(spark, sizes):
        rows = training.compute_batch_gradients(spark, data_dir).toArrow().to_pylist()
    actual = brute_force.build_matrices(rows, "grad")
    assert actual.keys() == expected.keys()
    for name, gradient in expected.items():
        np.testing.assert_allclose(
            actual[name], gradient, rtol=1e-9, atol=1e-14, err_msg=name
        )


def test_full_batch_updates_match_reference(spark, odd_dir):
    trace = training.finetune_full_batch(spark, odd_dir).collect()
    np.testing.assert_allclose(trace, expected_trace(odd_dir, 5), rtol=1e-10)


def test_interrupted_finetuning_resumes_with_same_result(spark, odd_dir, tmp_path):
    initial = load_checkpoint(spark, MODEL_WEIGHTS.path_in(odd_dir), "last")
    args = Dataset(EXAMPLE_SHARDS.load(spark, odd_dir)), initial, str(tmp_path), 2
    with stopped_at(ModelDirectory, "save_last", call=2):
        finetune.finetune_full_batch(*args)
    assert (
        load_checkpoint(spark, str(tmp_path), "last").updates_done
        == initial.updates_done + 1
    )
    trace = [list(entry.values()) for entry in finetune.finetune_full_batch(*args)]
    np.testing.assert_allclose(trace, expected_trace(odd_dir, 2), rtol=1e-10)


def test_weights_are_unchanged_without_known_training_labels(spark, odd_dir, tmp_path):
    initial = load_checkpoint(spark, MODEL_WEIGHTS.path_in(odd_dir), "last")
    label = F.when(F.col("split") != "train", F.col("label"))
    dataset = Dataset(EXAMPLE_SHARDS.load(spark, odd_dir).withColumn("label", label))
    before, after = finetune.finetune_full_batch(
        dataset, initial, str(tmp_path), n_updates=1
    )
    assert after == pytest.approx({**before, "update_no": 1})
    assert (after["train_loss"], after["distance"]) == (None, 0)


def test_label_ranks_and_unlabeled_log_probabilities_match_reference(spark, odd_dir):
    model = load_last_model(odd_dir)
    rows = brute_force.get_ordered_rows(read_rows(EXAMPLE_SHARDS, odd_dir), "test")
    test_df = EXAMPLE_SHARDS.load(spark, odd_dir).filter("split = 'test'")
    scorer = Scorer(load_checkpoint(spark, MODEL_WEIGHTS.path_in(odd_dir), "last"))
    scores = dict(scorer.log_probabilities(test_df.drop("label"), ["idx"]).collect())
    ranks = dict(
        scorer.predict(test_df, ["idx"], rank=True)
        .select("idx", "label_rank")
        .collect()
    )
    for row in rows:
        logp = model.logp(row)
        np.testing.assert_allclose(scores[row["idx"]], logp, rtol=1e-10)
        expected_ranks = {
            label: rank for rank, label in enumerate(np.argsort(-logp), start=1)
        }
        assert ranks[row["idx"]] == expected_ranks.get(row["label"])


def test_checkpoint_import_export_round_trip_is_exact(spark, odd_dir, tmp_path):
    model_dir = ModelDirectory(spark, str(tmp_path / "model"))
    model_dir.adopt(load_checkpoints(spark, MODEL_WEIGHTS.path_in(odd_dir)))
    exported_df = write_checkpoints(
        load_checkpoints(spark, model_dir.path), str(tmp_path / "table")
    )
    assert_same_rows(
        exported_df.drop("network"), MODEL_WEIGHTS.load(spark, odd_dir), tolerance=0
    )


def test_missing_checkpoint_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no checkpoint 'final'"):
        load_checkpoint(spark, MODEL_WEIGHTS.path_in(odd_dir), "final")
    with pytest.raises(FileNotFoundError, match="no checkpoints"):
        load_checkpoint(spark, str(tmp_path / "nowhere"), "best")


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda df: df.filter("tensor <> 'fc0_bias'"), "lacks the tensors fc0_bias"),
        (
            lambda df: df.filter("tensor <> 'merchant_set' OR row_no <> 2"),
            "merchant_set should",
        ),
        (lambda df: df.withColumn("vec", F.slice("vec", 1, 644)), "fc0_weight should"),
    ],
)
def test_checkpoint_with_missing_tensor_or_shape_mismatch_raises(
    spark, odd_dir, tmp_path, damage, message
):
    damage(MODEL_WEIGHTS.load(spark, odd_dir)).write.parquet(str(tmp_path / "weights"))
    with pytest.raises(ValueError, match=message):
        load_checkpoint(spark, str(tmp_path / "weights"), "best")


def test_scoring_with_mismatched_merchant_index_raises(
    spark, odd_dir, small_dir, tmp_path
):
    paths = JOINED_FEATURES.path_in(odd_dir), MERCHANT_INDEX.path_in(small_dir)
    with pytest.raises(ValueError, match="the model has 7 classes"):
        score_table(spark, *paths, MODEL_WEIGHTS.path_in(odd_dir), str(tmp_path))
