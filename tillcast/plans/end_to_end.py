"""End-to-end pipelines in which each stage reads only the previous stage's output.

A rerun with the same output directory skips completed stages and resumes the interrupted one.
Each directory is therefore tied to one set of arguments, and a rerun with different ones fails.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.model.spec import Network
from tillcast.operators.assembly import select_valid_examples
from tillcast.operators.dictionary import DICTIONARY_SIZE
from tillcast.operators.history import join_by_user
from tillcast.operators.metrics import compute_masked_metrics, outcomes_from_predictions
from tillcast.parallel import run_concurrently
from tillcast.params import Params
from tillcast.plans.dataset import has_metadata, open_dataset
from tillcast.plans.evaluate import evaluate_model
from tillcast.plans.features import (
    apply_features,
    build_feature_table,
    has_feature_table,
)
from tillcast.plans.predict import predict_merchants
from tillcast.plans.prepare import prepare_dataset
from tillcast.plans.train import train_model
from tillcast.sources.checkpoints import BEST
from tillcast.sources.model_folder import load_checkpoint
from tillcast.sources.storage import read_json, replace_table, write_json
from tillcast.sources.tables import APPLICANTS, APPLICATIONS, MERCHANT_INDEX, MERCHANTS


def _claim_output_dir(spark: SparkSession, folder: str, **arguments: object) -> None:
    """Record the run's arguments in ``folder``, failing if they differ from a previous run's."""
    path, arguments = f"{folder}/arguments.json", json.loads(json.dumps(arguments))
    previous_args = read_json(spark, path, default=arguments)
    if changed := [
        name for name in arguments if previous_args.get(name) != arguments[name]
    ]:
        raise ValueError(
            f"{folder} was begun with other {' and '.join(changed)}: use a new folder"
        )
    write_json(spark, path, arguments)


def prepare_train_evaluate(
    spark: SparkSession,
    joined_path: str,
    dictionary_path: str,
    output_dir: str,
    params: Params = Params(),
    network: Network = Network(),
) -> DataFrame:
    """Write ``dataset``, ``model`` with its test metrics, and the best model's ``predictions``."""
    inputs = joined_path, dictionary_path
    _claim_output_dir(
        spark,
        output_dir,
        inputs=inputs,
        params=params.to_dict(),
        network=network.to_dict(),
    )
    data_dir = f"{output_dir}/dataset"
    model_dir = f"{output_dir}/model"
    if not has_metadata(spark, f"{data_dir}/metadata"):
        prepare_dataset(
            spark, joined_path, dictionary_path, data_dir, params, network=network
        )
    best_checkpoint = train_model(spark, data_dir, model_dir, params).checkpoint(BEST)

    def write_predictions() -> DataFrame:
        examples = open_dataset(spark, data_dir).passes(F.col("epoch") == 0)
        dictionary = MERCHANT_INDEX.read(spark, dictionary_path)
        predictions = predict_merchants(
            examples, best_checkpoint, dictionary, "idx", "label", "split"
        )
        return replace_table(predictions, f"{output_dir}/predictions")

    predictions, _ = run_concurrently(
        spark,
        write_predictions,
        lambda: evaluate_model(
            spark, data_dir, model_dir, model_dir, [BEST], params=params
        ),
    )
    return predictions


def next_merchant_from_applications(
    spark: SparkSession,
    applications_path: str,
    applicants_path: str,
    merchants_path: str,
    output_dir: str,
    params: Params = Params(),
    network: Network = Network(),
    dictionary_size: int = DICTIONARY_SIZE,
    before: date | None = None,
) -> DataFrame:
    """Build ``features`` from the raw log, train on them, and write ``next_merchants`` per user."""
    features_dir = f"{output_dir}/features"
    inputs = applications_path, applicants_path, merchants_path
    _claim_output_dir(
        spark,
        features_dir,
        inputs=inputs,
        dictionary_size=dictionary_size,
        before=str(before),
    )
    if not has_feature_table(spark, features_dir):
        build_feature_table(spark, *inputs, features_dir, dictionary_size, before)
    joined_path = f"{features_dir}/joined_features"
    dictionary_path = f"{features_dir}/merchant_index"
    predictions = prepare_train_evaluate(
        spark, joined_path, dictionary_path, output_dir, params, network
    )
    user_predictions = predictions.select(
        F.col("idx").alias("user_id"),
        "split",
        F.col("merchant_id").alias("predicted_merchant_id"),
        "label_logp",
    )
    actuals = spark.read.parquet(f"{features_dir}/users").select(
        "user_id", "next_merchant_id"
    )
    return replace_table(
        join_by_user(actuals, user_predictions), f"{output_dir}/next_merchants"
    )


def backtest(
    spark: SparkSession,
    applications_path: str,
    applicants_path: str,
    merchants_path: str,
    output_dir: str,
    cutoff: date,
    params: Params = Params(),
    network: Network = Network(),
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Train on applications before ``cutoff`` and evaluate the predictions against later outcomes.

    Each user's features are computed as of the cutoff with the saved scaling ranges, category
    indexes and dictionary, then scored with the best checkpoint. Writes the ``backtest`` table, and
    ``backtest.json`` with the loss and accuracy for users whose next merchant is in the dictionary.
    """
    paths = applications_path, applicants_path, merchants_path
    settings = params, network, dictionary_size
    next_merchant_from_applications(spark, *paths, output_dir, *settings, before=cutoff)

    features_dir = f"{output_dir}/features"
    outcome_cols = ("returned", "next_merchant_id")
    tables = [
        t.read(spark, p) for t, p in zip((APPLICATIONS, APPLICANTS, MERCHANTS), paths)
    ]
    users = apply_features(*tables, features_dir, cutoff, keep=outcome_cols)
    best_checkpoint = load_checkpoint(spark, f"{output_dir}/model", BEST)
    dictionary = MERCHANT_INDEX.read(spark, f"{features_dir}/merchant_index")
    examples = select_valid_examples(users, best_checkpoint.network, keep=outcome_cols)
    predictions = predict_merchants(
        examples, best_checkpoint, dictionary, "idx", "label", *outcome_cols
    )
    renames = {"idx": "user_id", "merchant_id": "predicted_merchant_id"}
    results = replace_table(
        predictions.withColumnsRenamed(renames), f"{output_dir}/backtest"
    )
    metrics = compute_masked_metrics(outcomes_from_predictions(results), []).first()
    write_json(
        spark,
        f"{output_dir}/backtest.json",
        {"cutoff": str(cutoff), **metrics.asDict()},
    )
    return results.select(
        "user_id", *outcome_cols, "predicted_merchant_id", "label_logp"
    )
