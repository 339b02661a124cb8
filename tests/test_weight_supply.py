"""Distribution of weights to tasks without collecting them to the driver."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows
from tests.conftest import limited
from tests.made_up import NETWORK
from tests.test_training import FIRST_EPOCH_SHAPE, assert_same_weights, collect_weights
from tillcast import limits
from tillcast.columns import ROW_KEY
from tillcast.model.checkpoint import init_checkpoint
from tillcast.model.scoring import Scorer
from tillcast.model.training import train_pass
from tillcast.operators.splits import one_pass
from tillcast.params import Params
from tillcast.plans.evaluate import HoldoutEvaluator
from tillcast.queries.training import next_merchant_from_applications
from tillcast.sources.tables import EXAMPLE_SHARDS

TWO_ROUND_PARAMS = Params(update_rows=8, replicas=2, sync_rows=21)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each weight table collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original(df)
        if "vec" in table.column_names:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return sizes


def test_training_does_not_collect_weights(spark, odd_dir, collected, tmp_path):
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    initial = init_checkpoint(spark, NETWORK, 5)
    trained = train_pass(
        initial,
        train_df,
        FIRST_EPOCH_SHAPE,
        0,
        TWO_ROUND_PARAMS,
        str(tmp_path / "a 100% pass"),
    )
    assert trained.updates_done > 0 and collected == []


def test_end_to_end_run_does_not_collect_weights(spark, odd_dir, collected, tmp_path):
    predictions_df = next_merchant_from_applications(spark, odd_dir, str(tmp_path))
    assert (
        predictions_df.dropna(subset="predicted_merchant_id").count()
        == predictions_df.count()
        > 0
    )
    assert collected == []


def test_training_joins_large_state_on_spark_only_filesystem(
    spark, odd_dir, collected, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./at", tmp_path.as_uri()
    )
    train_df = one_pass(EXAMPLE_SHARDS.load(spark, odd_dir))
    initial = init_checkpoint(spark, NETWORK, 5)

    def train(pass_dir):
        return train_pass(
            initial, train_df, FIRST_EPOCH_SHAPE, 0, TWO_ROUND_PARAMS, pass_dir
        )

    with limited(spark, {limits.PASS_BYTES: 100_000}):
        joined = train("viewfs://models/at/joined")
    assert collected == []
    broadcast = train("viewfs://models/at/broadcast")
    assert len(collected) == 1
    expected = collect_weights(train(str(tmp_path / "mounted")))
    assert_same_weights(collect_weights(joined), expected, 1e-7)
    assert_same_weights(collect_weights(broadcast), expected, 0)


def test_holdout_evaluation_joins_large_model_on_spark_only_filesystem(
    spark, odd_dir, collected, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.scored.link./at", tmp_path.as_uri()
    )
    evaluator = HoldoutEvaluator(
        one_pass(EXAMPLE_SHARDS.load(spark, odd_dir)), Params()
    )
    checkpoint = init_checkpoint(spark, NETWORK, 5).save("viewfs://scored/at/weights")
    paths = str(tmp_path / "joined"), str(tmp_path / "broadcast")

    with limited(spark, {limits.PASS_BYTES: 1000}):
        metrics = evaluator.evaluate(checkpoint, paths[0])
    assert collected == []
    assert metrics == pytest.approx(evaluator.evaluate(checkpoint, paths[1]), rel=1e-12)
    assert len(collected) == 1
    assert_same_rows(*map(spark.read.parquet, paths))


def test_modified_weight_table_is_not_read_from_stale_files(spark, odd_dir, tmp_path):
    examples_df = EXAMPLE_SHARDS.load(spark, odd_dir)
    checkpoint = init_checkpoint(spark, NETWORK, 5).save(str(tmp_path))
    halved_df = checkpoint.vectors().selectExpr(
        "tensor", "row_no", "transform(vec, x -> x / 2) AS vec"
    )
    models = replace(checkpoint, table=halved_df), replace(
        checkpoint, table=halved_df, path=None
    )
    assert_same_rows(*(Scorer(model).predict(examples_df, ROW_KEY) for model in models))
