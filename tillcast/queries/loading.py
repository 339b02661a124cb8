"""Queries that read, encode and batch prepared examples for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import CATEGORY_COLUMNS, PASS_KEY, ROW_KEY
from tillcast.operators import batching, encoding
from tillcast.operators.splits import one_pass
from tillcast.operators.vocabulary import compute_vocab_sizes
from tillcast.params import Params
from tillcast.queries import sql_parts as sql
from tillcast.sources.tables import EXAMPLE_SHARDS, JOINED_FEATURES, count_classes

BATCH_SIZE = Params().batch_size
READERS = Params().num_workers


def read_shards(
    spark: SparkSession, data_dir: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read a range of files (all by default) as one ordered sequence per split and epoch.

    ``start`` and ``end`` index into the file list of each split and epoch, so gaps in file numbers
    have no effect. ``position`` is the zero-based row index across the selected files.
    """
    ordered_df = batching.chain_files(EXAMPLE_SHARDS.load(spark, data_dir), start, end)
    return ordered_df.select(*PASS_KEY, "position", "file_no", "row_no", "idx", "label")


READ_SHARDS_SQL = """
SELECT split, epoch,
       row_number() OVER (PARTITION BY split, epoch ORDER BY file_no, row_no) - 1 AS position,
       file_no, row_no, idx, label
FROM example_shards
"""


def assign_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file to a reader and report the row count per reader.

    Files are assigned in contiguous, fixed-size chunks, so the last readers may get few or none.
    For example, six files use only three of four readers.
    """
    return batching.assign_readers(EXAMPLE_SHARDS.load(spark, data_dir), READERS)


ASSIGN_READERS_SQL = f"""
WITH {sql.BATCH_STEPS_CTES}
SELECT split, epoch, file_no, reader, count(*) AS n_rows, min(place) AS first_position,
       (sum(count(*)) OVER (PARTITION BY split, epoch, reader))::BIGINT AS reader_rows
FROM placed GROUP BY split, epoch, file_no, reader
"""


def pad_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and pad merchant sets to the model's fixed length, counting dropped entries.

    Keeps the five most recent merchants and pads to ten entries with the "other" class. Null and
    out-of-range entries also map to "other".
    """
    padded_df = encoding.pad_sets(
        JOINED_FEATURES.load(spark, data_dir), count_classes(spark, data_dir)
    )
    return padded_df.select("idx", "padded_set", "n_kept", "n_dropped")


PAD_ITEM_SETS_SQL = f"""
SELECT idx, {sql.padded_set("v")} AS padded_set, least(length, 5)::INT AS n_kept,
       greatest(length - 5, 0)::INT AS n_dropped
FROM (SELECT *, coalesce(len(merchant_set), 0) AS length, {sql.V} AS v FROM joined_features)
"""


def encode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each prepared row as a typed, fixed-shape record with no nulls.

    Codes outside the training vocabulary map to its unknown bucket. Invalid labels and set entries
    map to the "other" class. Numeric features are cast to 32-bit floats.
    """
    examples_df = EXAMPLE_SHARDS.load(spark, data_dir)
    vocab_sizes = compute_vocab_sizes(one_pass(examples_df))
    encoded_df = encoding.encode_examples(
        examples_df, vocab_sizes, count_classes(spark, data_dir)
    )
    return encoded_df.select(
        *ROW_KEY, "idx", "codes", "padded_set", "numerics", "label"
    )


_DISTINCT_CODE_COUNTS_SQL = ", ".join(
    f"(SELECT count(DISTINCT {name}) FROM {sql.TRAINING_ROWS}) AS k_{name}"
    for name in CATEGORY_COLUMNS
)
ENCODE_EXAMPLES_SQL = f"""
SELECT split, epoch, file_no, row_no, idx,
       [{", ".join(sql.code_or_unknown(name, f"k_{name}") for name in CATEGORY_COLUMNS)}] AS codes,
       {sql.padded_set("v")} AS padded_set, numeric_features::FLOAT[] AS numerics,
       {sql.code_or_unknown("label", "v")} AS label
FROM (SELECT *, {sql.V} AS v, {_DISTINCT_CODE_COUNTS_SQL} FROM example_shards)
"""


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reader, batch, step and slot to each prepared row.

    ``batch`` is numbered per reader, and ``step`` across readers in round-robin order. No rows are
    dropped, so each reader's last batch may be partial.
    """
    batched_df = batching.assign_steps(
        EXAMPLE_SHARDS.load(spark, data_dir), BATCH_SIZE, READERS
    )
    return batched_df.select(*ROW_KEY, "idx", "reader", "batch", "step", "slot")


COLLATE_BATCHES_SQL = f"""
WITH {sql.BATCH_STEPS_CTES}
SELECT split, epoch, file_no, row_no, idx, reader, batch, step, slot FROM stepped
"""


def limit_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each reader consumes within the step budget, per split and epoch.

    The budget is the total row count divided by the batch size, rounded down. A partial batch
    consumes a full step, so the number of skipped rows can slightly exceed the remainder.
    """
    return batching.summarize_step_budget(
        EXAMPLE_SHARDS.load(spark, data_dir), BATCH_SIZE, READERS
    )


LIMIT_STEPS_SQL = f"""
WITH {sql.BATCH_STEPS_CTES}
SELECT split, epoch, reader, n_steps, count(DISTINCT step) AS n_batches, count(*) AS n_rows,
       count(DISTINCT step) FILTER (step < n_steps) AS kept_batches,
       count(*) FILTER (step < n_steps) AS kept_rows, count(*) FILTER (step >= n_steps) AS lost_rows
FROM stepped GROUP BY split, epoch, reader, n_steps
"""


def load_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the padded mini-batches for each epoch, numbered in training order.

    Returns one row per step within the step budget. Each field is an array of the batch's values
    in row order. Raises an error if there are no training files.
    """
    examples_df = EXAMPLE_SHARDS.load(spark, data_dir)
    n_classes = count_classes(spark, data_dir)
    return encoding.build_training_batches(
        examples_df, n_classes, BATCH_SIZE, READERS
    ).drop("split")


LOAD_TRAINING_BATCHES_SQL = f"""
WITH {sql.BATCH_STEPS_CTES}
SELECT epoch, step, reader, list(idx ORDER BY slot) AS idxs,
       list([{sql.CODES}] ORDER BY slot) AS codes,
       list({sql.padded_set("v")} ORDER BY slot) AS merchant_sets,
       list(numeric_features::FLOAT[] ORDER BY slot) AS numerics,
       list({sql.code_or_unknown("label", "v")} ORDER BY slot) AS labels
FROM (SELECT *, {sql.V} AS v FROM stepped)
WHERE split = 'train' AND step < n_steps GROUP BY epoch, step, reader
"""
