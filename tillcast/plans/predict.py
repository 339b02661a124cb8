"""Predict the next merchant for each example in a joined feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.operators.assembly import select_valid_examples, select_rejected_rows
from tillcast.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join
from tillcast.parallel import spread, run_concurrently
from tillcast.sources.checkpoints import BEST
from tillcast.sources.model_folder import load_checkpoint
from tillcast.sources.storage import replace_table
from tillcast.sources.tables import JOINED_FEATURES, MERCHANT_INDEX


def _build_scorer(checkpoint: Checkpoint, dictionary: DataFrame) -> Scorer:
    spark = dictionary.sparkSession
    scorer, n_merchants = run_concurrently(
        spark, lambda: Scorer(checkpoint), dictionary.count
    )
    checkpoint.network.require_classes(n_merchants)
    return scorer


def predict_merchants(
    examples: DataFrame, checkpoint: Checkpoint, dictionary: DataFrame, *keep: str
) -> DataFrame:
    """Return each example's prediction, predicted ``merchant_id`` and ``keep`` columns."""
    scorer = _build_scorer(checkpoint, dictionary)
    return lookup_join(
        scorer.predict(spread(examples), keep),
        dictionary.select(F.col("merchant_idx").alias("prediction"), "merchant_id"),
        "prediction",
        table_bytes=checkpoint.network.n_classes * ROW_OVERHEAD_BYTES,
    )


def predict_top_k_merchants(
    examples: DataFrame,
    checkpoint: Checkpoint,
    dictionary: DataFrame,
    merchants: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top ``k`` merchants for each example, with rank, name and probability."""
    scorer = _build_scorer(checkpoint, dictionary)
    names = merchants.select("merchant_id", "merchant_name")
    lookup = dictionary.select("merchant_id", "merchant_idx").join(
        names, "merchant_id", "left"
    )
    return lookup_join(
        scorer.top_classes(spread(examples), ["idx"], k), lookup, "merchant_idx"
    ).select(
        "idx", "rank", "merchant_idx", "merchant_id", "merchant_name", "probability"
    )


def score_table(
    spark: SparkSession,
    joined_path: str,
    dictionary_path: str,
    model_path: str,
    output_dir: str,
    checkpoint_name: str = BEST,
) -> DataFrame:
    """Write ``predictions``, routing rows with a missing numeric feature to ``quarantine``.

    Fails before writing anything if the checkpoint is missing, has the wrong shapes, or has a
    class count that differs from the dictionary size. Returns the saved predictions.
    """
    dictionary, checkpoint = run_concurrently(
        spark,
        lambda: MERCHANT_INDEX.read(spark, dictionary_path),
        lambda: load_checkpoint(spark, model_path, checkpoint_name),
    )
    network = checkpoint.network
    joined = JOINED_FEATURES.read(spark, joined_path, network.joined_columns)
    predictions = predict_merchants(
        select_valid_examples(joined, network), checkpoint, dictionary, "idx", "label"
    ).select(
        "idx", "prediction", "merchant_id", "prediction_logp", "label", "label_logp"
    )
    saved_predictions, _ = run_concurrently(
        spark,
        lambda: replace_table(predictions, f"{output_dir}/predictions"),
        lambda: replace_table(
            select_rejected_rows(joined, network), f"{output_dir}/quarantine"
        ),
    )
    return saved_predictions
