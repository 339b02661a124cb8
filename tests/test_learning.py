"""Test that trained models outperform simple baselines on held-out data."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import run_sql
from tests.made_up import read_rows
from tillcast.queries import features, statistics, training
from tillcast.sources import tables

pytestmark = pytest.mark.slow

UNIFORM_LOGP = -math.log(1000)


def run_query(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def assert_beats_majority_baseline(pdf):
    labeled_pdf = pdf[pdf.label_logp.notna()]
    assert labeled_pdf.label.between(0, 999).all()
    assert not pdf[pdf.label_logp.isna()].label.between(0, 999).any()
    assert (
        labeled_pdf.prediction == labeled_pdf.label
    ).sum() > 1.5 * labeled_pdf.label.value_counts().max()
    assert labeled_pdf.label_logp.mean() > UNIFORM_LOGP + 1.5


def test_loss_decreases_during_first_epoch(spark, large_dir):
    pdf = run_query(training.train_epoch, spark, large_dir).sort_values("step")
    expected = brute_force.get_ordered_rows(
        read_rows(tables.EXAMPLE_SHARDS, large_dir), "train"
    )
    assert sorted(zip(pdf.file_no, pdf.row_no)) == [
        (r["file_no"], r["row_no"]) for r in expected
    ]
    assert (pdf.loss.notna() == pdf.label.between(0, 999)).all()
    assert pdf.loss[len(pdf) // 2 :].mean() < pdf.loss[: len(pdf) // 2].mean() - 0.3


def test_classifier_improves_each_epoch(spark, large_dir):
    pdf = run_query(training.fit_classifier, spark, large_dir)
    assert list(pdf.groupby("epoch").label_logp.mean().sort_values().index) == [0, 1, 2]
    assert_beats_majority_baseline(pdf[pdf.epoch == 2])


def test_all_pooling_modes_beat_baseline_and_best_is_selected(spark, large_dir):
    pdf = run_query(training.compare_pooling_modes, spark, large_dir)
    n_correct = (pdf.prediction == pdf.label).groupby(pdf["mode"]).sum()
    assert set(pdf[pdf.is_chosen]["mode"]) == {
        n_correct[["sum", "mean", "max"]].idxmax()
    }
    for _, mode_pdf in pdf.groupby("mode"):
        assert_beats_majority_baseline(mode_pdf)


def test_deeper_network_with_two_set_features_learns(spark, large_dir):
    metrics_pdf = run_query(
        training.fit_configured_network, spark, large_dir
    ).sort_values("epoch")
    assert metrics_pdf.loss.is_monotonic_decreasing
    assert metrics_pdf.top_k_accuracy.iloc[-1] > metrics_pdf.accuracy.iloc[-1] > 0.18


def test_resumed_training_improves_on_restored_checkpoint(spark, large_dir):
    pdf = run_query(training.resume_training, spark, large_dir)
    restored = brute_force.ReferenceModel.named(
        read_rows(tables.MODEL_WEIGHTS, large_dir), "last"
    )
    validation = brute_force.get_ordered_rows(
        read_rows(tables.EXAMPLE_SHARDS, large_dir), "validation"
    )
    assert len(pdf) == len(validation) and set(pdf.epochs_done) == {3}
    assert pdf.restored_logp.mean() == pytest.approx(-restored.loss(validation))
    assert pdf.label_logp.mean() > pdf.restored_logp.mean()


def test_class_weighted_finetuning_reduces_weighted_loss(spark, large_dir):
    pdf = run_query(training.finetune_class_weighted, spark, large_dir)
    expected_pdf = run_sql(statistics.ATTACH_CLASS_WEIGHTS_SQL, large_dir).to_pandas()
    expected_pdf = expected_pdf.query("split == 'train' and epoch == 0")
    np.testing.assert_allclose(
        *(
            frame.sort_values(["file_no", "row_no"]).weight
            for frame in (pdf, expected_pdf)
        ),
        atol=1e-12,
    )
    assert (pdf.weight * pdf.loss_after).sum() < (pdf.weight * pdf.loss_before).sum()


def test_end_to_end_pipeline_beats_baseline_on_test_split(spark, large_dir):
    pdf = run_query(training.prepare_train_evaluate, spark, large_dir)
    valid_rows = brute_force.get_valid_rows(
        read_rows(tables.JOINED_FEATURES, large_dir)
    )
    assert sorted(pdf.idx) == sorted(valid_rows)
    assert_beats_majority_baseline(pdf[pdf.split == "test"])


def test_model_trained_from_raw_applications_generalizes_to_unseen_users(
    spark, large_dir
):
    pdf = run_query(training.next_merchant_from_applications, spark, large_dir)
    users_pdf = run_sql(features.JOIN_EXAMPLES_SQL, large_dir).to_pandas()
    users_pdf = users_pdf.dropna(
        subset=[*features.TOTALS_AND_MEANS, *features.DAY_COUNTS]
    )
    np.testing.assert_array_equal(
        *(
            frame.sort_values("user_id")[["user_id", "next_merchant_id"]]
            for frame in (pdf, users_pdf)
        )
    )
    vocabulary = run_sql(features.TOP_ITEM_VOCAB_SQL, large_dir)[
        "merchant_id"
    ].to_pylist()
    assert pdf.predicted_merchant_id.isin(vocabulary).all()
    assert (pdf.label_logp.notna() == pdf.next_merchant_id.isin(vocabulary)).all()
    assert pdf[pdf.split == "test"].label_logp.mean() > 1 - math.log(len(vocabulary))


def test_networks_with_custom_columns_beat_baseline_on_test_split(spark, large_dir):
    pdf = run_query(training.train_configured_networks, spark, large_dir)
    assert pdf.network_id.nunique() == 2
    for _, test_pdf in pdf[pdf.split == "test"].groupby("network_id"):
        assert (
            test_pdf.idx.is_unique and test_pdf.label_logp.mean() > UNIFORM_LOGP + 0.5
        )


def test_backtest_predicts_next_merchant_after_cutoff(spark, large_dir, tmp_path):
    rows = (
        training.backtest_next_merchant(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    next_merchants = run_sql(
        f"""SELECT user_id, first(merchant_id ORDER BY started_at, application_id) AS merchant_id
        FROM applications WHERE started_at >= DATE '{features.NEW_DATA_START_DATE}' GROUP BY user_id""",
        large_dir,
    )
    next_merchants = dict(zip(*next_merchants.to_pydict().values()))
    assert len({row["user_id"] for row in rows}) == len(rows)
    for row in rows:
        expected = row["user_id"] in next_merchants, next_merchants.get(row["user_id"])
        assert (row["returned"], row["next_merchant_id"]) == expected

    n_classes = spark.read.parquet(
        str(tmp_path / "run/features/merchant_index")
    ).count()
    n_training_users = spark.read.parquet(str(tmp_path / "run/next_merchants")).count()
    mean_logp = np.mean(
        [row["label_logp"] for row in rows if row["label_logp"] is not None]
    )
    assert len(rows) > n_training_users and mean_logp > 1 - math.log(n_classes)
    saved_metrics = json.loads((tmp_path / "run/backtest.json").read_text())
    assert saved_metrics["loss"] == pytest.approx(-mean_logp)
