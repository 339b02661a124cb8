"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import run_sql
from tests.made_up import read_rows
from tillcast.columns import ROW_KEY
from tillcast.model.scoring import Scorer
from tillcast.operators.sketches import estimate_distinct_counts, find_frequent_values
from tillcast.plans.estimate import estimate_metrics
from tillcast.queries import inference, statistics
from tillcast.sources.model_folder import load_checkpoints
from tillcast.sources.tables import EXAMPLE_SHARDS, JOINED_FEATURES, MODEL_WEIGHTS


def assert_frequent_values(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {value: estimate for value, estimate, _ in actual}
    assert {row.total for row in actual} <= {total}
    assert {value for value, n in exact_counts.items() if n >= total / 1000} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= total / 2000 >= abs(estimate - exact_counts[value])
        )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
def test_raw_application_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    applications = run_sql("SELECT *, billing_address.* FROM applications", data_dir)
    vocab_sizes = statistics.approx_vocab_sizes(spark, data_dir).collect()
    assert len(vocab_sizes) == 6
    for feature, estimate, n_values in vocab_sizes:
        values = applications[feature].drop_null()
        assert n_values == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)
    exact_counts = Counter(applications["merchant_id"].drop_null().to_pylist())
    assert_frequent_values(
        statistics.approx_top_items(spark, data_dir).collect(), exact_counts
    )


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(300_000)
    features = {"id": F.col("id")}
    baseline = estimate_distinct_counts(df.coalesce(1), features).first()
    duplicated = estimate_distinct_counts(
        df.union(df).repartition(21), features
    ).first()
    assert baseline.estimate == duplicated.estimate == pytest.approx(300_000, rel=0.03)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN -bigint(sqrt(id)) ELSE id END"
    )
    df = spark.range(600_000, numPartitions=19).select(value.alias("value"))
    exact_counts = Counter(df.toArrow()["value"].to_pylist())
    assert_frequent_values(find_frequent_values(df, "value").collect(), exact_counts)


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_estimated_metrics_are_close_to_exact_metrics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples = list(
        brute_force.get_valid_rows(read_rows(JOINED_FEATURES, data_dir)).values()
    )
    weights = read_rows(MODEL_WEIGHTS, data_dir)
    estimates = inference.approx_evaluation(spark, data_dir).collect()
    assert [row.checkpoint_name for row in estimates] == ["best", "last"]
    for name, n_known, loss, accuracy in estimates:
        model = brute_force.ReferenceModel.named(weights, name)
        assert n_known == len(model.known(examples))
        assert loss == pytest.approx(model.loss(examples), abs=0.15)
        assert accuracy == pytest.approx(model.accuracy(examples), abs=0.025)


def test_sampled_loss_accounts_for_rare_outliers(spark, odd_dir):
    base_examples = EXAMPLE_SHARDS.load(spark, odd_dir).filter(
        "split = 'test' AND label BETWEEN 0 AND 6"
    )
    scale = F.when(F.col("copy") == 0, 1e7).otherwise(1)
    examples = base_examples.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(4999)))
    ).withColumns(
        {
            "idx": F.col("idx") * 5000 + F.col("copy"),
            "numeric_features": F.transform("numeric_features", lambda x: x * scale),
        }
    )
    checkpoints = load_checkpoints(spark, MODEL_WEIGHTS.path_in(odd_dir), "best")
    exact_loss = Scorer(checkpoints["best"]).mean_loss(examples)
    estimates = estimate_metrics(examples, checkpoints)
    assert exact_loss > 10
    assert estimates["best"]["loss"] == pytest.approx(exact_loss, abs=0.15)
    assert estimate_metrics(examples.repartition(3), checkpoints) == estimates


def test_resamples_when_sample_is_too_small(spark, odd_dir):
    examples = EXAMPLE_SHARDS.load(spark, odd_dir).drop(*ROW_KEY)
    checkpoints = load_checkpoints(spark, MODEL_WEIGHTS.path_in(odd_dir), "best")
    estimate = estimate_metrics(examples, checkpoints, about_rows=500_000)["best"]
    model = brute_force.ReferenceModel.named(read_rows(MODEL_WEIGHTS, odd_dir), "best")
    rows = read_rows(EXAMPLE_SHARDS, odd_dir)
    exact_metrics = [len(model.known(rows)), model.loss(rows), model.accuracy(rows)]
    assert list(estimate.values()) == pytest.approx(exact_metrics, abs=1e-5)


def test_metrics_are_null_without_known_labels(spark, empty_dir):
    estimates = inference.approx_evaluation(spark, empty_dir).collect()
    assert estimates == [("best", 0, None, None), ("last", 0, None, None)]
