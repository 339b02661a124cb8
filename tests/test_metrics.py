"""Test class weights, metrics and log summaries against hand-computed values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillcast.operators import metrics, step_logs
from tillcast.operators.class_weights import attach_weights, class_weights, count_items
from tillcast.sources.run_metrics import read_run_metrics, write_run_metrics
from tillcast.sources.storage import create_small_dataframe


def compute_class_weights(spark, sets):
    df = create_small_dataframe(
        spark, [{"merchant_set": s} for s in sets], "merchant_set array<bigint>"
    )
    return class_weights(count_items(df))


def create_epoch_metrics_df(spark, accuracies, run_id=1):
    rows = [
        {"run_id": run_id, "epoch": e, "accuracy": a} for e, a in enumerate(accuracies)
    ]
    return create_small_dataframe(
        spark, rows, "run_id bigint, epoch int, accuracy double"
    )


@pytest.fixture
def outcomes(spark):
    cases = [
        (0, [0.5, 0.3, 0.2], 0),
        (0, [0.5, 0.25, 0.25], 1),
        (0, [0.4, 0.4, 0.2], 1),
        (1, [0.1, 0.1, 0.8], 2),
        (1, [0.2, 0.3, 0.5], 3),
        (2, [0.2, 0.3, 0.5], None),
    ]
    rows = [
        {"step": step, "scores": [math.log(p) for p in probabilities], "label": label}
        for step, probabilities, label in cases
    ]
    scored_df = create_small_dataframe(
        spark, rows, "step bigint, scores array<double>, label bigint"
    )
    return metrics.outcomes_from_scores(scored_df)


def test_class_weights_are_balanced_and_normalized(spark):
    weights_df = compute_class_weights(
        spark, [[0, 1, 2], [0, 1], [0, 0, None], [], None]
    )
    actual = [value for row in sorted(weights_df.collect()) for value in row]
    assert actual == pytest.approx(
        [0, 4, 7 / 12, 0, 1, 2, 7 / 6, 1 / 3, 2, 1, 7 / 3, 1]
    )


def test_equally_frequent_classes_have_unit_weight(spark):
    assert [
        row.normalized_weight
        for row in compute_class_weights(spark, [[0], [1]]).collect()
    ] == [1, 1]


def test_batch_means_differ_from_row_means(outcomes):
    assert metrics.pass_metrics(outcomes, []).first().asDict() == pytest.approx(
        {
            "n_batches": 2,
            "loss": 0.610860,
            "accuracy": 2 / 3,
            "n_rows": 6,
            "n_known": 4,
            "row_loss": 0.804719,
            "row_accuracy": 0.5,
        },
        abs=1e-6,
    )


def test_weighted_loss_divides_by_known_label_count(spark, outcomes):
    weights_df = compute_class_weights(spark, [[0, 0, 0, 0, 1, 1, 2]])
    weighted_df = attach_weights(outcomes, weights_df, F.col("is_known"))
    assert tuple(metrics.weighted_loss(weighted_df, []).first()) == pytest.approx(
        (4, 5 / 3, 0.247668), abs=1e-6
    )


def test_registry_binds_metric_arguments_by_name(outcomes):
    def count_high_loss(threshold, factor=1):
        return F.count_if(F.col("loss") > threshold) * factor

    registry = metrics.MetricRegistry.standard().register("hopeless", count_high_loss)
    actual_df = metrics.compute_named_metrics(
        outcomes, [], registry.bind({"k": 2, "threshold": 0.9, "x": 0})
    )
    assert dict(actual_df.collect()) == pytest.approx(
        {"accuracy": 0.5, "top_k_accuracy": 1.0, "loss": 0.804719, "hopeless": 2},
        abs=1e-6,
    )
    with pytest.raises(KeyError, match="'hopeless' needs the parameters threshold"):
        registry.bind({"k": 2})
    with pytest.raises(ValueError, match="already registered"):
        registry.register("loss", count_high_loss)


def test_best_epoch_ties_are_broken_by_latest_epoch(spark):
    epochs_df = create_epoch_metrics_df(spark, [0.0, 0.4, 0.4 - 1e-12, 0.3, None])
    flags = [row[3:] for row in sorted(step_logs.flag_best_epochs(epochs_df).collect())]
    assert flags == [
        (True, False, False),
        (True, False, False),
        (True, True, False),
        (False, False, False),
        (False, False, True),
    ]


def test_write_run_metrics_overwrites_existing_output(spark, tmp_path):
    path = str(tmp_path / "metrics")
    write_run_metrics(
        step_logs.summarize_runs(create_epoch_metrics_df(spark, [0.5, 0.25])), path
    )
    (best_file,) = tmp_path.glob("metrics/slot=best/*.json")
    assert best_file.read_text() == '{"run_id":1,"epoch":0,"accuracy":0.5}\n'
    write_run_metrics(
        step_logs.summarize_runs(create_epoch_metrics_df(spark, [None], run_id=2)), path
    )
    assert read_run_metrics(spark, path).collect() == [(2, "last", 0, None)]
