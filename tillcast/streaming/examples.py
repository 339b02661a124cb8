"""Streaming jobs that prepare and score examples. Neither job keeps per-row state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.columns import EXAMPLE_COLUMNS, ROW_KEY, SEED, SPLIT_WEIGHTS
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.operators.assembly import select_valid_examples, select_rejected_rows
from tillcast.operators.splits import assign_splits
from tillcast.parallel import cached, spread
from tillcast.sources.storage import releasing_scratch, replace_table
from tillcast.sources.tables import EXAMPLE_SHARDS
from tillcast.streaming.runner import start

OWN_SUBFOLDERS = {"partitionOverwriteMode": "dynamic"}


def prepare_examples(
    joined: DataFrame,
    output_dir: str,
    weights: dict[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid rows to ``examples/split=<split>`` and rejected rows to ``quarantine``.

    Split assignment matches the batch preparation job. Each micro-batch is read once and written
    to its own partitions, which it overwrites if it is replayed after a restart.
    """
    path = f"{output_dir}/examples"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            examples = assign_splits(select_valid_examples(batch_df), weights, seed)
            examples = examples.withColumn("delivery", F.lit(batch_id))
            replace_table(examples, path, "split", "delivery", options=OWN_SUBFOLDERS)
            replace_table(
                select_rejected_rows(batch_df),
                f"{output_dir}/quarantine/delivery={batch_id}",
            )

    return start(
        joined.sparkSession,
        joined.writeStream.foreachBatch(write_batch),
        output_dir,
        interval,
    )


def read_prepared_examples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid examples from all micro-batches written so far."""
    columns = (*EXAMPLE_COLUMNS, "split")
    reader = spark.read.schema(
        ", ".join(f"{c} {EXAMPLE_SHARDS.columns[c]}" for c in columns)
    )
    return reader.parquet(f"{output_dir}/examples").select(*columns)


def score_examples(
    examples: DataFrame,
    checkpoint: Checkpoint,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score prepared examples and append to ``predictions``, with one partition per micro-batch.

    A micro-batch replayed after a restart overwrites its own partition. Each is scored as a static
    DataFrame, which supports embeddings of any size.
    """
    scorer = Scorer(checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(batch_df.sparkSession):
            predictions = scorer.predict(spread(batch_df), [*ROW_KEY, "idx", "label"])
            replace_table(predictions, f"{output_dir}/predictions/delivery={batch_id}")

    writer = examples.writeStream.foreachBatch(write_batch)
    return start(examples.sparkSession, writer, output_dir, interval)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/predictions")
