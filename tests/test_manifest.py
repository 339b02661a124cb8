"""Test that a stored dataset is read using its saved manifest and parameters."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from tests import brute_force
from tests.made_up import N_CLASSES, read_rows
from tillcast.params import Params
from tillcast.plans.dataset import open_dataset
from tillcast.plans.evaluate import evaluate_complete_passes, evaluate_model
from tillcast.plans.prepare import store_dataset
from tillcast.sources.tables import EXAMPLE_SHARDS, MODEL_WEIGHTS

SAVED_PARAMS = Params(batch_size=6, num_workers=1)


@pytest.fixture(scope="module")
def damaged(spark, odd_dir, tmp_path_factory):
    """Return the path of a dataset copy with epoch 2's only file missing and two unlisted files."""
    source_dir = tmp_path_factory.mktemp("first")
    store_dataset(
        EXAMPLE_SHARDS.load(spark, odd_dir), N_CLASSES, str(source_dir), SAVED_PARAMS
    )
    target_dir = tmp_path_factory.mktemp("moved") / "a b+c"
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=lambda path, names: names * ("epoch=2/file_no" in path),
    )
    listed_file = next(target_dir.glob("examples/split=test/*/file_no=0/*.parquet"))
    shutil.copy(listed_file, listed_file.with_name("stray.parquet"))
    shutil.copy(listed_file, listed_file.parent.with_name("stray.parquet"))
    return str(target_dir)


def expected_metrics(data_dir, split, epoch):
    model = brute_force.ReferenceModel.named(read_rows(MODEL_WEIGHTS, data_dir), "best")
    rows = brute_force.get_ordered_rows(
        read_rows(EXAMPLE_SHARDS, data_dir), split, epoch
    )
    n_steps = len(rows) // SAVED_PARAMS.batch_size
    batches = brute_force.build_reader_batches(
        rows, SAVED_PARAMS.batch_size, SAVED_PARAMS.num_workers
    )[:n_steps]
    metrics = [(model.loss(b), model.accuracy(b)) for _, b in batches if model.known(b)]
    return len(rows), n_steps, *map(pytest.approx, np.mean(metrics, axis=0))


def test_reports_missing_and_unlisted_files_and_evaluates_complete_passes(
    spark, odd_dir, damaged
):
    actual_df = evaluate_complete_passes(spark, damaged, MODEL_WEIGHTS.path_in(odd_dir))
    assert sorted(map(tuple, actual_df.collect())) == [
        ("test", 0, 3, 0, 2, *expected_metrics(odd_dir, "test", 0)),
        ("train", 0, 6, 0, 0, *expected_metrics(odd_dir, "train", 0)),
        ("train", 1, 5, 0, 0, *expected_metrics(odd_dir, "train", 1)),
        ("train", 2, 1, 1, 0, None, None, None, None),
        ("validation", 0, 2, 0, 0, *expected_metrics(odd_dir, "validation", 0)),
    ]


def test_evaluation_uses_saved_batch_params_and_manifest(
    spark, odd_dir, damaged, tmp_path
):
    actual = evaluate_model(
        spark, damaged, MODEL_WEIGHTS.path_in(odd_dir), str(tmp_path), ["best"]
    )
    names = "n_rows", "n_steps", "loss", "accuracy"
    assert tuple(actual["best"][name] for name in names) == expected_metrics(
        odd_dir, "test", 0
    )


def test_opening_pass_with_missing_file_raises(spark, damaged):
    dataset = open_dataset(spark, damaged)
    assert len(dataset.one_pass("train", 1).inputFiles()) == 5
    with pytest.raises(FileNotFoundError, match="epoch=2/file_no=3"):
        dataset.one_pass("train", 2)


def test_empty_dataset_has_no_passes(spark, empty_dir, tmp_path):
    store_dataset(EXAMPLE_SHARDS.load(spark, empty_dir), N_CLASSES, str(tmp_path))
    model_path = MODEL_WEIGHTS.path_in(empty_dir)
    assert evaluate_complete_passes(spark, str(tmp_path), model_path).isEmpty()
