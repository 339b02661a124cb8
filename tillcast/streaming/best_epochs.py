"""Track each run's best and last epoch from a log stream in which any step may be re-logged.

A re-logged step replaces its previous value in the epoch's mean, so per-step values must be kept
in state. State is keyed by block of steps, which spreads a long run over many small keys and lets
a micro-batch update only the blocks it has records for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillcast.columns import VALIDATION
from tillcast.functions.integers import int_div
from tillcast.functions.vectors import finite_or_null
from tillcast.operators.step_logs import EPOCH_KEY, summarize_runs
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming.copies import deduplicate_within_batches
from tillcast.streaming.runner import start, upsert_changes

# The state key depends on this value, so it cannot change for a job with an existing checkpoint.
STEPS_PER_BLOCK = 1024

BLOCK_KEY = (*EPOCH_KEY, "block")
RECORD_DTYPE = np.dtype([("step", "<i8"), ("logged_at", "<i8"), ("accuracy", "<f8")])


def _update_block(
    key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the latest record per step in state, and emit the block's accuracy sum and count."""
    records = np.frombuffer(state.get[0] if state.exists else b"", RECORD_DTYPE)
    for pdf in deliveries:
        updates = np.rec.fromarrays(
            [pdf[name] for name in RECORD_DTYPE.names], dtype=RECORD_DTYPE
        )
        ordered = np.sort(
            np.concatenate([records, updates]), order=["step", "logged_at"]
        )
        records = ordered[np.append(ordered["step"][1:] != ordered["step"][:-1], True)]
    state.update((records.tobytes(),))
    accuracies = records["accuracy"][~np.isnan(records["accuracy"])]
    yield pd.DataFrame(
        [(*key, accuracies.sum(), len(accuracies))], columns=[*BLOCK_KEY, "total", "n"]
    )


def best_epochs_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/runs", ["run_id"])


def track_best_epochs(
    logs: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """After each micro-batch, upsert the best and last validated epoch of the affected runs."""
    spark = logs.sparkSession
    blocks_table = KeyedTable(spark, f"{output_dir}/blocks", BLOCK_KEY)
    runs_table = best_epochs_table(spark, output_dir)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_changes(blocks_table, updates_df, batch_id)
        updated_run_ids = blocks_table.latest_changes().select("run_id")
        by_epoch = blocks_table.read(matching=updated_run_ids).groupBy(*EPOCH_KEY)
        accuracy = F.try_divide(F.sum("total"), F.sum("n")).alias("accuracy")
        runs_table.upsert(summarize_runs(by_epoch.agg(accuracy)), batch_id)

    unix_epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    records = logs.where(F.col("phase") == VALIDATION).select(
        *EPOCH_KEY,
        int_div(F.col("step"), STEPS_PER_BLOCK).alias("block"),
        "step",
        F.timestamp_diff("MICROSECOND", unix_epoch, "logged_at").alias("logged_at"),
        finite_or_null(F.col("accuracy")).alias("accuracy"),
    )
    by_block = deduplicate_within_batches(records).groupBy(*BLOCK_KEY)
    totals = by_block.applyInPandasWithState(
        _update_block,
        outputStructType="run_id bigint, epoch int, block bigint, total double, n bigint",
        stateStructType="records binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(spark, writer, output_dir, interval, large_state=True)
