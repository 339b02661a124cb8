"""Split and shuffle the joined feature table into a training dataset with metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SPLIT_SHARDS, SPLIT_WEIGHTS, TRAIN
from tillcast.model.spec import Network
from tillcast.operators.assembly import select_valid_examples, select_rejected_rows
from tillcast.operators.shuffling import SplitLayout, assign_shards
from tillcast.operators.splits import assign_splits
from tillcast.parallel import run_concurrently
from tillcast.params import Params
from tillcast.plans.dataset import (
    Dataset,
    open_dataset,
    save_metadata,
    invalidate_metadata,
)
from tillcast.sources.shards import copy_shards, write_shards
from tillcast.sources.storage import replace_table
from tillcast.sources.tables import JOINED_FEATURES, MERCHANT_INDEX


def write_split(
    rows: DataFrame,
    path: str,
    split: str,
    shards: int,
    epochs: int = 1,
    shuffled: bool = True,
) -> DataFrame:
    """Overwrite ``path`` with ``epochs`` copies of ``rows`` as one split, keeping all columns."""
    layout = SplitLayout.for_size(
        rows.sparkSession, rows.count(), shards, epochs, shuffled
    )
    return write_shards(
        assign_shards(rows.withColumn("split", F.lit(split)), {split: layout}), path
    )


def prepare_dataset(
    spark: SparkSession,
    joined_path: str,
    dictionary_path: str,
    output_dir: str,
    params: Params = Params(),
    *,
    network: Network = Network(),
    split_weights: Mapping[str, float] = SPLIT_WEIGHTS,
    shards: Mapping[str, int] = SPLIT_SHARDS,
) -> Dataset:
    """Write a shuffled training copy per epoch, the held-out splits, and their metadata.

    ``network`` specifies the feature columns. Rows with a missing numeric feature go to
    ``quarantine``. A rerun overwrites all output, and the dataset cannot be opened until the run
    completes. Returns the dataset reloaded from ``output_dir``.
    """
    joined = JOINED_FEATURES.read(spark, joined_path, network.joined_columns)
    n_rows, n_classes = run_concurrently(
        spark, joined.count, lambda: MERCHANT_INDEX.count(spark, dictionary_path)
    )
    examples = assign_splits(
        select_valid_examples(joined, network), split_weights, params.seed
    )
    layouts = {
        split: SplitLayout.for_size(
            spark,
            n_rows * weight / sum(split_weights.values()),
            shards[split],
            epochs=params.num_epochs if split == TRAIN else 1,
            shuffled=split == TRAIN,
        )
        for split, weight in split_weights.items()
    }
    sharded_examples = assign_shards(examples, layouts)

    invalidate_metadata(spark, f"{output_dir}/metadata")
    saved_examples, _ = run_concurrently(
        spark,
        lambda: write_shards(sharded_examples, f"{output_dir}/examples"),
        lambda: replace_table(
            select_rejected_rows(joined, network), f"{output_dir}/quarantine"
        ),
    )
    save_metadata(saved_examples, n_classes, params, network, f"{output_dir}/metadata")
    return open_dataset(spark, output_dir)


def store_dataset(
    examples: DataFrame,
    n_classes: int,
    output_dir: str,
    params: Params = Params(),
    network: Network = Network(),
) -> Dataset:
    """Write a dataset from examples that already have split, epoch, file and row assignments."""
    spark = examples.sparkSession
    invalidate_metadata(spark, f"{output_dir}/metadata")
    saved_examples = copy_shards(examples, f"{output_dir}/examples")
    save_metadata(saved_examples, n_classes, params, network, f"{output_dir}/metadata")
    return open_dataset(spark, output_dir)
