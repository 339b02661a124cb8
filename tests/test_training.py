"""Mini-batch training: parity with sequential Adam, restarts, and checkpoint management."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.conftest import TINY_LIMITS, limited
from tests.made_up import N_CLASSES, NETWORK, read_rows
from tests.stopping import stopped_at
from tillcast.columns import CATEGORY_COLUMNS
from tillcast.functions.draws import assign_bucket, hash_uniform
from tillcast.limits import Limit
from tillcast.ml import NextMerchantClassifier, NextMerchantModel
from tillcast.model import rounds, training
from tillcast.model.checkpoint import STATE_FIELDS, init_checkpoint
from tillcast.model.rounds import PassShape, choose_partitioner
from tillcast.model.spec import build_mlp_layers
from tillcast.model.training import (
    read_training_outcomes,
    read_step_metrics,
    train_pass,
)
from tillcast.operators.splits import one_pass
from tillcast.params import Params
from tillcast.plans import run_logs, train
from tillcast.plans.dataset import Dataset
from tillcast.plans.prepare import prepare_dataset
from tillcast.queries.training import monitor_training
from tillcast.sources.model_folder import ModelDirectory
from tillcast.sources.shards import copy_shards
from tillcast.sources.tables import (
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MERCHANT_INDEX,
    MODEL_WEIGHTS,
)

NO_DROPOUT_NETWORK = replace(
    NETWORK, layers=(*build_mlp_layers(dropout=0)[:-1], NETWORK.layers[-1])
)
TWO_EPOCH_PARAMS = Params(
    num_epochs=2, update_rows=8, replicas=2, save_summary_steps=2, keep_losses=True
)
FIRST_EPOCH_SHAPE = PassShape(n_rows=83)


def collect_weights(checkpoint):
    return brute_force.build_matrices(checkpoint.vectors(["vec"]).toArrow().to_pylist())


def assert_same_weights(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    for name, matrix in expected.items():
        np.testing.assert_allclose(
            actual[name], matrix, rtol=0, atol=tolerance, err_msg=name
        )


def train_from_scratch(spark, data_dir, model_dir, params=TWO_EPOCH_PARAMS, **options):
    examples_path = EXAMPLE_SHARDS.path_in(data_dir)
    dictionary_path = MERCHANT_INDEX.path_in(data_dir)
    return train.train_model(
        spark,
        examples_path,
        str(model_dir),
        params,
        dictionary_path=dictionary_path,
        **options,
    )


@pytest.fixture(scope="module")
def start(spark, tmp_path_factory):
    """Initial checkpoint with random weights, momentum, and second moments that damp gradient noise."""
    checkpoint = init_checkpoint(spark, NO_DROPOUT_NETWORK, seed=5)
    state_df = checkpoint.vectors().withColumn(
        "moment2", F.expr("array_repeat(float(1e-4), size(vec))")
    )
    state_df = state_df.withColumn(
        "moment1", F.expr("array_repeat(float(1e-3), size(vec))")
    )
    return replace(checkpoint, table=state_df, updates_done=50).save(
        str(tmp_path_factory.mktemp("start"))
    )


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    return train_from_scratch(spark, odd_dir, tmp_path_factory.mktemp("model"))


def test_initial_weights_are_determined_by_seed(spark):
    weights = collect_weights(init_checkpoint(spark, NETWORK, seed=5))
    assert {name: matrix.shape for name, matrix in weights.items()} == NETWORK.shapes()
    assert not any(
        weights[name][-1].any() for name in (*CATEGORY_COLUMNS, "merchant_set")
    )
    assert weights["merchant_set"][:-1].std() == pytest.approx(1, abs=0.1)
    assert np.abs(weights["fc0_weight"]).max() == pytest.approx(645**-0.5, rel=0.01)
    assert_same_weights(
        collect_weights(init_checkpoint(spark, NETWORK, seed=5)), weights, 0
    )
    other_weights = collect_weights(init_checkpoint(spark, NETWORK, seed=6))
    assert not np.array_equal(other_weights["fc1_weight"], weights["fc1_weight"])


def test_single_replica_matches_sequential_adam_with_sample_weights(
    spark, odd_dir, start, tmp_path
):
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir)).withColumn(
        "weight", F.col("idx") % 3 / 2
    )
    ordered_rows = brute_force.get_ordered_rows(train_df.toArrow().to_pylist(), "train")
    model = brute_force.ReferenceModel(start.vectors().toArrow().to_pylist(), 50)
    expected = {}
    for step, (_, batch) in enumerate(
        brute_force.build_reader_batches(ordered_rows, 2, 1)
    ):
        for row in batch:
            loss = (
                pytest.approx(model.loss([row]), abs=1e-4)
                if model.known([row])
                else None
            )
            expected[row["file_no"], row["row_no"]] = (step, loss)
        model.update(batch)

    params = Params(update_rows=2, replicas=1, keep_losses=True)
    trained = train_pass(start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path))
    assert_same_weights(collect_weights(trained), model.weights, 1e-5)
    assert (trained.epochs_done, trained.updates_done) == (1, model.updates_done)
    losses = read_training_outcomes(spark, str(tmp_path)).collect()
    assert len(losses) == len(expected)
    assert {
        (row.file_no, row.row_no): (row.step, row.loss) for row in losses
    } == expected


def test_replica_average_is_weighted_by_known_label_count(
    spark, odd_dir, start, tmp_path
):
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    assigned_df = train_df.withColumn(
        "replica", assign_bucket(hash_uniform("slice", 0, "file_no", "row_no"), 3)
    )
    ordered_rows = brute_force.get_ordered_rows(
        assigned_df.toArrow().to_pylist(), "train"
    )
    models, known_counts = [], []
    for replica in range(3):
        replica_rows = [row for row in ordered_rows if row["replica"] == replica]
        models.append(
            brute_force.ReferenceModel(start.vectors().toArrow().to_pylist(), 50)
        )
        known_counts.append(len(models[-1].known(replica_rows)))
        for _, batch in brute_force.build_reader_batches(replica_rows, 8, 1):
            models[-1].update(batch)

    params = Params(update_rows=8, replicas=3)
    actual = collect_weights(
        train_pass(start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path))
    )
    for name in NETWORK.layer_shapes():
        expected = np.average(
            [model.weights[name] for model in models], axis=0, weights=known_counts
        )
        np.testing.assert_allclose(
            actual[name], expected, rtol=0, atol=1e-6, err_msg=name
        )


def test_embedding_seen_by_one_replica_keeps_full_update(
    spark, odd_dir, start, tmp_path
):
    city_col = CATEGORY_COLUMNS[4]
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir), epoch=2).withColumns(
        {
            city_col: F.when(F.col("idx") == 9, 3).otherwise(0),
            "label": F.col("idx") % N_CLASSES,
        }
    )
    initial = init_checkpoint(spark, NO_DROPOUT_NETWORK, 5)
    params = Params(update_rows=99, replicas=4)
    trained = train_pass(initial, train_df, PassShape(80), 0, params, str(tmp_path))
    deltas = np.abs(
        collect_weights(trained)[city_col] - collect_weights(start)[city_col]
    )
    assert np.median(deltas[3]) == pytest.approx(params.learning_rate, rel=0.01)
    assert not deltas[[1, 2, *range(4, 9)]].any()


def test_pass_resumed_with_joined_weights_matches_uninterrupted_pass(
    spark, odd_dir, start, tmp_path
):
    start = replace(start, network=NETWORK)
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    params = Params(update_rows=4, replicas=2, sync_rows=14, keep_losses=True)
    baseline = train_pass(
        start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path / "straight")
    )

    pass_dir = str(tmp_path / "stopped")
    with stopped_at(training, "write_json", call=2):
        train_pass(start, train_df, FIRST_EPOCH_SHAPE, 0, params, pass_dir)
    with limited(spark, TINY_LIMITS):
        new_params = replace(params, replicas=7)
        resumed = train_pass(
            start, train_df.repartition(5), FIRST_EPOCH_SHAPE, 0, new_params, pass_dir
        )
    assert_same_weights(collect_weights(resumed), collect_weights(baseline), 1e-7)
    assert resumed.updates_done == baseline.updates_done
    processed_df = read_training_outcomes(spark, pass_dir).select("file_no", "row_no")
    assert sorted(processed_df.collect()) == sorted(
        train_df.select("file_no", "row_no").collect()
    )


def test_retrying_crashed_tasks_gives_same_result(spark, odd_dir, start, tmp_path):
    start = replace(start, network=NETWORK)
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    params = Params(update_rows=4, replicas=3, keep_losses=True)
    crash_marker_dir = tmp_path / "deaths"
    baseline = train_pass(
        start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path / "straight")
    )
    crash_marker_dir.mkdir()

    class CrashOnceTask(training.SliceTask):
        def __call__(self, *args):
            yield from super().__call__(*args)
            context = TaskContext.get()
            if context.attemptNumber() == 0:
                (crash_marker_dir / str(context.partitionId())).touch()
                os._exit(1)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "SliceTask", CrashOnceTask)
        retried = train_pass(
            start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path / "retried")
        )
    assert len(list(crash_marker_dir.iterdir())) == 3
    assert_same_weights(collect_weights(retried), collect_weights(baseline), 0)
    assert read_training_outcomes(spark, str(tmp_path / "retried")).count() == 83


def test_prepared_epoch_rounds_use_consecutive_files(spark, odd_dir, tmp_path):
    paths = JOINED_FEATURES.path_in(odd_dir), MERCHANT_INDEX.path_in(odd_dir)
    params = Params(
        num_epochs=1, update_rows=500, replicas=2, sync_rows=18, keep_losses=True
    )
    dataset = prepare_dataset(spark, *paths, str(tmp_path / "dataset"), params)
    model_dir = train.fit(
        dataset, ModelDirectory(spark, str(tmp_path / "model")), params
    )
    losses_df = run_logs.read_training_losses(model_dir)
    assert_same_rows(losses_df.select("idx"), one_pass(dataset.examples).select("idx"))
    steps = losses_df.select("file_no", "step").distinct().collect()
    assert sorted(steps) == [(file_no, file_no // 2) for file_no in range(6)]


def test_gap_in_file_numbers_does_not_skip_rows(spark, odd_dir, start, tmp_path):
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir), epoch=1).where(
        "file_no <> 1"
    )
    sharded_df = copy_shards(train_df, str(tmp_path / "rows"))
    params = Params(keep_losses=True)
    train_pass(
        start,
        sharded_df,
        PassShape(train_df.count(), n_files=5),
        0,
        params,
        str(tmp_path),
    )
    assert_same_rows(
        read_training_outcomes(spark, str(tmp_path)).select("idx"),
        train_df.select("idx"),
    )


def write_sharded_examples(spark, data_dir, n_copies, n_files, path):
    """Write copies of 80 examples round-robin to shards with contiguous row numbers."""
    df = one_pass(EXAMPLE_SHARDS.load(spark, data_dir), epoch=2)
    df = df.withColumn(
        "idx", F.expr(f"explode(sequence(idx, idx + 80 * {n_copies - 1}, 80))")
    )
    position_cols = {
        "file_no": F.col("idx") % n_files,
        "row_no": F.expr(f"idx div {n_files}"),
    }
    return copy_shards(df.withColumns(position_cols), str(path))


def get_total_job_count(spark):
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


@pytest.mark.parametrize("n_files", [0, 3])
def test_job_count_is_constant_and_each_row_is_used_once(
    spark, odd_dir, start, tmp_path, n_files
):
    params = Params(
        replicas=2, sync_rows=10, sync_rounds=2, slice_rows=400, keep_losses=True
    )
    job_counts = []
    for n_copies in (1, 40):
        train_df = write_sharded_examples(
            spark, odd_dir, n_copies, 3, tmp_path / f"rows-{n_copies}"
        )
        pass_dir = str(tmp_path / f"pass-{n_copies}")
        jobs_before = get_total_job_count(spark)
        train_pass(
            start, train_df, PassShape(80 * n_copies, n_files), 0, params, pass_dir
        )
        job_counts.append(get_total_job_count(spark) - jobs_before)
        assert_same_rows(
            read_training_outcomes(spark, pass_dir).select("idx"),
            train_df.select("idx"),
        )
    assert job_counts[0] == job_counts[1]


def test_large_pass_uses_few_rounds_with_many_slices():
    unprepared, prepared = (
        choose_partitioner(PassShape(10**11, n_files), Params())
        for n_files in (0, 100_000)
    )
    assert (unprepared.rounds, unprepared.slices) == (16, 6250)
    assert (prepared.rounds, prepared.parts) == (16, 1)


def test_prepared_files_are_assigned_to_replicas_without_shuffle(
    spark, odd_dir, tmp_path
):
    train_df = write_sharded_examples(spark, odd_dir, 1, 8, tmp_path)
    partitioner = choose_partitioner(PassShape(80, 8), Params(sync_rows=10))
    second_round_df = partitioner.slices_of(
        partitioner.assign(train_df, ""), 1, is_in_order=True
    )
    assert (
        "Exchange"
        not in second_round_df._jdf.queryExecution().executedPlan().toString()
    )
    assert {row.file_no for row in second_round_df.collect()} == {4, 5, 6, 7}


@pytest.mark.parametrize("n_files", [0, 3])
def test_weights_are_independent_of_core_count_and_arrow_batch_size(
    spark, odd_dir, start, tmp_path, monkeypatch, n_files
):
    start = replace(start, network=NETWORK)
    train_df = write_sharded_examples(spark, odd_dir, 5, 3, tmp_path / "rows")
    shape = PassShape(400, n_files)
    params = Params(update_rows=16)
    baseline = train_pass(start, train_df, shape, 0, params, str(tmp_path / "usual"))
    monkeypatch.setattr(training, "core_count", lambda _: 1)
    with limited(spark, {Limit("spark.sql.execution.arrow.maxRecordsPerBatch", 0): 7}):
        single_core = train_pass(
            start, train_df.coalesce(1), shape, 0, params, str(tmp_path / "alone")
        )
    assert_same_weights(collect_weights(single_core), collect_weights(baseline), 1e-7)


def test_row_outcomes_are_saved_only_for_summary_steps_by_default(
    spark, odd_dir, start, tmp_path
):
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    params = Params(update_rows=4, replicas=1, save_summary_steps=10)
    train_pass(start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path))
    counts_df = read_training_outcomes(spark, str(tmp_path)).groupBy("step").count()
    assert dict(counts_df.collect()) == {0: 4, 10: 4, 20: 3}
    steps = read_step_metrics(spark, str(tmp_path)).collect()
    assert sorted(row.step for row in steps) == list(range(21))
    assert (
        sum(row.n_known for row in steps)
        == train_df.where("label BETWEEN 0 AND 6").count()
    )


@pytest.mark.parametrize("number", [1e25, 1e39, -1.7e308])
def test_extreme_feature_values_give_finite_losses_and_state(
    spark, odd_dir, start, tmp_path, number
):
    extreme_features = F.when(F.col("idx") % 9 == 0, F.array_repeat(F.lit(number), 13))
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    train_df = train_df.withColumn(
        "numeric_features", F.coalesce(extreme_features, "numeric_features")
    )
    params = Params(update_rows=8, replicas=2, keep_losses=True)
    state = (
        train_pass(start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path))
        .vectors()
        .toArrow()
    )
    losses = (
        read_training_outcomes(spark, str(tmp_path))
        .toArrow()["loss"]
        .drop_null()
        .to_numpy()
    )
    assert np.isfinite(losses).all() and losses.min() >= 0 and losses.max() > 1e20
    for field in STATE_FIELDS:
        assert np.isfinite(state[field].combine_chunks().flatten()).all()


def test_diverged_training_saves_nothing(spark, odd_dir, start, tmp_path):
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    params = Params(learning_rate=1e30, update_rows=4)
    with pytest.raises(FloatingPointError):
        train_pass(start, train_df, FIRST_EPOCH_SHAPE, 0, params, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_trains_more_epochs_than_stored_copies(spark, odd_dir, tmp_path):
    dataset = Dataset(EXAMPLE_SHARDS.load(spark, odd_dir).where("epoch = 0"), N_CLASSES)
    model_dir = train.fit(
        dataset, ModelDirectory(spark, str(tmp_path)), TWO_EPOCH_PARAMS
    )
    counts_df = run_logs.read_training_losses(model_dir).groupBy("epoch").count()
    assert dict(counts_df.collect()) == {0: 83, 1: 83}
    assert model_dir.checkpoint("last").epochs_done == 2


def test_pooling_modes_reuse_rows_partitioned_by_round(
    spark, odd_dir, tmp_path, monkeypatch
):
    original = rounds.replace_table
    written_counts = []

    def spy_replace_table(*args):
        df = original(*args)
        written_counts.append(df.count())
        return df

    monkeypatch.setattr(rounds, "replace_table", spy_replace_table)
    dataset = Dataset(EXAMPLE_SHARDS.load(spark, odd_dir), N_CLASSES)
    params = replace(TWO_EPOCH_PARAMS, sync_rows=10, sync_rounds=2)
    _, model_dirs = train.compare_pooling(
        dataset, str(tmp_path), params, ["sum", "max"]
    )
    assert written_counts == [
        dataset.one_pass(epoch=epoch).count() for epoch in range(2)
    ]
    keys = "epoch", "file_no", "row_no", "idx"
    expected = (
        dataset.examples.where("split = 'train' AND epoch < 2").select(*keys).collect()
    )
    for model_dir in model_dirs.values():
        assert sorted(
            run_logs.read_training_losses(model_dir).select(*keys).collect()
        ) == sorted(expected)


def test_validation_accuracy_selects_best_checkpoint(spark, odd_dir, finished):
    rows = brute_force.get_ordered_rows(
        read_rows(EXAMPLE_SHARDS, odd_dir), "validation"
    )
    model = brute_force.ReferenceModel(
        finished.checkpoint("last").vectors().toArrow().to_pylist(), 0
    )
    batches = [
        batch
        for _, batch in brute_force.build_reader_batches(rows, 4, 4)[: len(rows) // 4]
    ]
    expected = np.mean(
        [model.accuracy(batch) for batch in batches if model.known(batch)]
    )
    first_accuracy, second_accuracy = (
        entry["validation"]["accuracy"] for entry in finished.epochs()
    )
    assert second_accuracy == pytest.approx(expected)
    assert [entry["is_best"] for entry in finished.epochs()] == [
        True,
        second_accuracy >= first_accuracy,
    ]
    assert finished.checkpoint("last").epochs_done == 2
    assert finished.checkpoint("best").epochs_done == 1 + (
        second_accuracy >= first_accuracy
    )
    for name, accuracy in (
        ("best", max(first_accuracy, second_accuracy)),
        ("last", second_accuracy),
    ):
        with open(finished.metrics_path(f"validation_{name}")) as file:
            assert json.load(file)["accuracy"] == accuracy

    history = run_logs.read_validation_history(finished).where("epoch = 1").collect()
    predictions = {(row.file_no, row.row_no): row.prediction for row in history}
    assert predictions == {
        (row["file_no"], row["row_no"]): model.logp(row).argmax() for row in rows
    }


def test_run_logs_metric_series_and_summary(spark, finished):
    losses_pdf = (
        run_logs.read_training_losses(finished).where("epoch = 1").toArrow().to_pandas()
    )
    step_losses = losses_pdf.groupby("step").loss.mean()
    log_pdf = (
        spark.read.parquet(f"{finished.path}/metric_log")
        .where("epoch = 1")
        .toArrow()
        .to_pandas()
    )
    series = {
        tag: group.sort_values("step").value for tag, group in log_pdf.groupby("tag")
    }
    assert len(series) == 6
    np.testing.assert_allclose(series["Loss/train_batch"], step_losses)
    np.testing.assert_allclose(
        series["Loss/train_running_average"], step_losses.expanding().mean()
    )
    assert series["Loss/validation"].item() == finished.validation_of("last")["loss"]
    with open(finished.metrics_path("train")) as file:
        assert json.load(file)[1]["loss"] == pytest.approx(step_losses[::2].mean())


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, finished, tmp_path):
    with stopped_at(train, "train_pass", call=2):
        train_from_scratch(spark, odd_dir, tmp_path)
    assert ModelDirectory(spark, str(tmp_path)).checkpoint("last").epochs_done == 1
    published_df = (
        spark.read.parquet(str(tmp_path / "metric_log"))
        .select("epoch", "tag")
        .distinct()
    )
    assert [row.epoch for row in published_df.collect()] == [0] * 6
    resumed = train_from_scratch(spark, odd_dir, tmp_path, params=None)
    assert_same_rows(
        *map(run_logs.read_metric_log, (resumed, finished)), tolerance=1e-5
    )
    for name in ("best", "last"):
        actual, expected = (
            collect_weights(run.checkpoint(name)) for run in (resumed, finished)
        )
        assert_same_weights(actual, expected, 1e-7)


def test_paused_run_logs_series_and_registered_metrics(
    spark, odd_dir, tmp_path, monkeypatch
):
    original, published_counts = train.train_pass, []

    def spy_train_pass(*args):
        published_counts.append(
            len(list(tmp_path.glob("model/metric_log/*/*/_SUCCESS")))
        )
        return original(*args)

    monkeypatch.setattr(train, "train_pass", spy_train_pass)
    log_pdf = monitor_training(spark, odd_dir, str(tmp_path)).toArrow().to_pandas()
    assert published_counts == [0, 2, 4]
    assert not log_pdf.duplicated(["tag", "epoch", "step"]).any()
    assert (log_pdf.before_stop == (log_pdf.epoch == 0)).all()
    assert (log_pdf.n_known.notna() == (log_pdf.tag == "Loss/train_batch")).all()
    for epoch, epoch_pdf in log_pdf.groupby("epoch"):
        rows = brute_force.get_ordered_rows(
            read_rows(EXAMPLE_SHARDS, odd_dir), "train", epoch
        )
        assert epoch_pdf.n_known.sum() == sum(
            row["label"] in range(N_CLASSES) for row in rows
        )
        means = epoch_pdf[epoch_pdf.step == -1].set_index("tag").value
        assert (epoch_pdf.tag.nunique(), len(means)) == (8, 5)
        for phase in ("train_average_for_epoch", "validation"):
            assert 1 >= means[f"top_k_accuracy/{phase}"] > means[f"Accuracy/{phase}"]


def test_rewind_to_best_is_not_repeated_after_interruption(spark, start, tmp_path):
    def save_epoch(epoch, accuracy):
        model_dir = ModelDirectory(spark, str(tmp_path))
        checkpoint = replace(
            start, path=model_dir.pass_folder(f"epoch-{epoch}/weights")
        )
        model_dir.save_epoch(epoch, checkpoint, {}, {"accuracy": accuracy})

    def rewind_and_get_next_epoch():
        ModelDirectory(spark, str(tmp_path)).rewind_to("best")
        return ModelDirectory(spark, str(tmp_path)).next_epoch()

    save_epoch(0, 0.9)
    save_epoch(1, 0.1)
    assert rewind_and_get_next_epoch() == 1
    save_epoch(1, 0.2)
    assert rewind_and_get_next_epoch() == 2
    ModelDirectory(spark, str(tmp_path)).finish()
    assert rewind_and_get_next_epoch() == 1


def test_holdout_labels_do_not_affect_weights(spark, odd_dir, finished, tmp_path):
    label = F.when(F.col("split") == "train", F.col("label")).otherwise(3)
    examples_df = EXAMPLE_SHARDS.load(spark, odd_dir).withColumn("label", label)
    model = NextMerchantClassifier(str(tmp_path), N_CLASSES, TWO_EPOCH_PARAMS).fit(
        examples_df
    )
    last_checkpoint = ModelDirectory(spark, str(tmp_path)).checkpoint("last")
    assert_same_weights(
        collect_weights(last_checkpoint),
        collect_weights(finished.checkpoint("last")),
        1e-7,
    )
    assert (
        model.transform(examples_df).where("prediction BETWEEN 0 AND 6").count()
        == examples_df.count()
    )
    reloaded = NextMerchantModel.from_saved(spark, str(tmp_path))
    assert_same_rows(reloaded.transform(examples_df), model.transform(examples_df))


def test_restore_imports_run_and_keeps_best_unless_matched_or_exceeded(
    spark, odd_dir, tmp_path
):
    weights_path = MODEL_WEIGHTS.path_in(odd_dir)
    model_dir = train_from_scratch(
        spark, odd_dir, tmp_path, restore="last", restore_from=weights_path
    )
    assert model_dir.epochs() == [] and model_dir.checkpoint("last").updates_done == 60
    best_accuracy = model_dir.validation_of("best")["accuracy"]

    model_dir = train_from_scratch(spark, odd_dir, tmp_path, restore="best")
    (entry,) = model_dir.epochs()
    assert entry["epoch"] == 1 and 30 < model_dir.checkpoint("last").updates_done < 40
    assert entry["is_best"] == (entry["validation"]["accuracy"] >= best_accuracy)
    assert model_dir.checkpoint("best").epochs_done == 1 + entry["is_best"]


def test_resume_rejects_mismatched_network_or_class_count(
    spark, odd_dir, finished, tmp_path
):
    with pytest.raises(ValueError, match="another network"):
        train_from_scratch(
            spark, odd_dir, finished.path, network=NETWORK.with_pooling("max")
        )
    mismatched_dataset = Dataset(EXAMPLE_SHARDS.load(spark, odd_dir), N_CLASSES + 1)
    with pytest.raises(ValueError, match="the model has 7 classes"):
        train.train_epoch(
            mismatched_dataset,
            0,
            finished.checkpoint("last"),
            TWO_EPOCH_PARAMS,
            str(tmp_path),
        )


def test_training_raises_on_missing_params_or_checkpoint(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="params.json"):
        train_from_scratch(spark, odd_dir, tmp_path, params=None)
    with pytest.raises(FileNotFoundError, match="no checkpoint 'best'"):
        train_from_scratch(spark, odd_dir, tmp_path, restore="best")
