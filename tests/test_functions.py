"""Test column expressions against hand-computed values."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.made_up import INF, NAN
from tillcast.functions.emails import domain_suffix, email_domain
from tillcast.functions.ids import padded_set
from tillcast.functions.scores import label_rank, log_softmax, top_class
from tillcast.model.spec import NumberFeature
from tillcast.operators.assembly import assemble_numeric, vectors_to_arrays
from tillcast.sources.storage import create_small_dataframe


def evaluate_expression(spark, expression, data_type, values):
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_padded_set_truncates_then_pads(spark):
    sets = [[1, 2, 3, 4, 5, 6, 7], [], None, [None, -1, 10, 9, 0]]
    assert evaluate_expression(spark, padded_set("x", 9), "array<bigint>", sets) == [
        [1, 2, 3, 4, 5, 9, 9, 9, 9, 9],
        [9] * 10,
        [9] * 10,
        [9, 9, 9, 9, 0, 9, 9, 9, 9, 9],
    ]
    assert evaluate_expression(
        spark, padded_set("x", 9, 2, 3), "array<int>", sets[:1]
    ) == [[1, 2, 9]]


def test_padded_set_rejects_item_limit_above_padded_length():
    with pytest.raises(ValueError, match="padded length"):
        padded_set("x", 9, kept=4, padded=3)


def test_log_softmax_does_not_overflow_on_large_scores(spark):
    scores = [[1000, 1001, 1002], [-1002, -1001, -1000]]
    for logp in evaluate_expression(
        spark, log_softmax(F.col("x")), "array<float>", scores
    ):
        assert logp == pytest.approx([-2.407606, -1.407606, -0.407606], abs=1e-6)
        assert sum(map(math.exp, logp)) == pytest.approx(1, abs=1e-14)


def test_score_ties_are_broken_by_lowest_class_index(spark):
    scores = [[1, 3, 3, 3]]
    assert evaluate_expression(
        spark, top_class(F.col("x")), "array<float>", scores
    ) == [1]
    ranks = F.array(*[label_rank(F.col("x"), F.lit(label)) for label in range(4)])
    assert evaluate_expression(spark, ranks, "array<float>", scores) == [[4, 1, 2, 3]]


def test_extracts_email_domain_and_suffix(spark):
    # These addresses are synthetic, and most are intentionally malformed.
    expected = {
        "\t a@B.Example \r\n": "b.example",
        "a@İZMİR.ΟΔΟΣ": "İZMİR.ΟΔΟΣ".lower(),
        "a@" + "x." * 200_000 + "test": "x." * 200_000 + "test",
        "a@" + "x." * 200_000: None,
        "a@b.test\nc": None,
        "a@b@c.test": None,
        "a@b": None,
        "": None,
        None: None,
    }
    domain = email_domain(F.col("x"))
    assert evaluate_expression(spark, domain, "string", expected) == list(
        expected.values()
    )
    assert evaluate_expression(
        spark, domain_suffix(domain), "string", ["a@b.co.test", "a"]
    ) == ["test", None]


def test_assemble_numeric_accepts_ml_vectors_arrays_and_scalars(spark):
    df = spark.createDataFrame(
        [
            (Vectors.dense(0.25), [2.0], 3.0),
            (Vectors.sparse(1, {0: 0.25}), [], -1.0),
            (Vectors.sparse(1, {}), [0.5], 0.0),
            (None, [NAN], 1.0),
            (Vectors.dense(INF), [1.0], None),
        ],
        ["vector", "array", "plain"],
    )
    features = [NumberFeature(name) for name in df.columns]
    assembled_df = assemble_numeric(df, features).select(
        "numeric_features", "missing_columns"
    )
    assert [tuple(row) for row in assembled_df.collect()] == [
        ([0.25, 2.0, 3.0], []),
        ([0.25, 0.0, -1.0], []),
        ([0.0, 0.5, 0.0], []),
        (None, ["vector", "array"]),
        (None, ["vector", "plain"]),
    ]


def test_vectors_to_arrays_densifies_sparse_vectors(spark):
    vectors = [Vectors.sparse(4, {1: 5.0, 3: 7.0}), Vectors.dense(1, 2), None]
    df = spark.createDataFrame([(vector, 1) for vector in vectors], ["vector", "plain"])
    assert [tuple(row) for row in vectors_to_arrays(df, df.columns).collect()] == [
        ([0.0, 5.0, 0.0, 7.0], [1.0]),
        ([1.0, 2.0], [1.0]),
        (None, [1.0]),
    ]
