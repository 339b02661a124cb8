"""Run one data-parallel pass of mini-batch Adam, averaging the replicas after each round.

In each round, every replica starts from the same state and trains on one slice. A shuffle then
averages the weights and moments, weighted by the number of rows with known labels (McMahan et al.,
2017). An embedding row is averaged over only the replicas that used it, so a rare merchant's update
is not diluted as replicas are added. Unused rows get momentum-only updates. With a single slice,
this is equivalent to sequential Adam over the rows in their stored order.

Slices and dropout are derived from row keys and seeds, so task retries are deterministic. The state
is checkpointed after every round so that an interrupted pass can resume.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.limits import PASS_BYTES
from tillcast.model.arithmetic import adam_catch_up
from tillcast.model.checkpoint import (
    STATE_FIELDS,
    Checkpoint,
    read_state,
    build_state_batch,
    state_schema,
)
from tillcast.model.partials import StripeLayout, StripeTotals
from tillcast.model.replica import (
    EXAMPLE_KEYS,
    LOG_ARROW_SCHEMA,
    OUTCOME_ARROW_SCHEMA,
    RESULT_ARROW_SCHEMA,
    SliceTask,
)
from tillcast.model.rounds import ROW_ORDER, PassShape, RoundStore, choose_partitioner
from tillcast.model.supply import WeightProvider, model_input_exprs
from tillcast.parallel import cached, core_count, run_concurrently
from tillcast.params import Params
from tillcast.sources.storage import (
    read_json,
    releasing_scratch,
    replace_table,
    scratch_space,
    write_json,
)


def _average_replica_states(
    totals: StripeTotals, first: int, last: int, learning_rate: float
) -> pa.RecordBatch:
    """Return the averaged state after update ``last``, given the stored state after ``first``."""
    total_weights = totals.shares[:, None]
    if not total_weights.all():
        adam_catch_up(
            *totals.stored, np.full(len(total_weights), first), last, learning_rate
        )
    np.divide(totals.sums, total_weights, out=totals.stored, where=total_weights > 0)
    return build_state_batch(
        totals.tensor, totals.row_no, totals.stored.astype(np.float32)
    )


@dataclass
class _Progress:
    """Progress of a training pass. A resumed pass reuses its original parameters."""

    params: dict
    updates_done: int
    rounds_done: int = 0
    steps_done: int = 0


def _state_path(folder: str, rounds_done: int) -> str:
    """Alternate between two state paths so the latest complete state is never overwritten."""
    return f"{folder}/weights-{rounds_done % 2}"


def _train_round(
    checkpoint: Checkpoint,
    slices: DataFrame,
    task: SliceTask,
    progress: _Progress,
    folder: str,
    driver_bytes: float,
) -> _Progress:
    round_no = progress.rounds_done
    with (
        releasing_scratch(slices.sparkSession),
        WeightProvider(
            checkpoint, STATE_FIELDS, np.float32, driver_bytes=driver_bytes
        ) as provider,
        cached(
            provider.map(
                slices, task, from_arrow_schema(RESULT_ARROW_SCHEMA), ROW_ORDER
            )
        ) as results_df,
    ):
        agg_exprs = F.max("updates_done"), F.max("step") + 1, F.max("loss_sum")
        updates_done, steps_done, max_loss = results_df.agg(*agg_exprs).first()
        if not math.isfinite(max_loss or 0):
            raise FloatingPointError(
                f"training diverged in epoch {task.epoch}, round {round_no}"
            )
        first = progress.updates_done
        last = updates_done or progress.updates_done
        average = partial(
            _average_replica_states,
            first=first,
            last=last,
            learning_rate=task.params.learning_rate,
        )
        averaged_df = task.stripes.merge(
            checkpoint, results_df, average, state_schema(), STATE_FIELDS
        )
        log_df = results_df.dropna(subset="step").select(*LOG_ARROW_SCHEMA.names)
        run_concurrently(
            slices.sparkSession,
            lambda: replace(checkpoint, table=averaged_df).save(
                _state_path(folder, round_no + 1)
            ),
            lambda: replace_table(log_df, f"{folder}/log/round-{round_no:06d}"),
        )
    return _Progress(
        progress.params, last, round_no + 1, steps_done or progress.steps_done
    )


def train_pass(
    checkpoint: Checkpoint,
    rows: DataFrame,
    shape: PassShape,
    epoch: int,
    params: Params,
    folder: str,
    store: RoundStore | None = None,
) -> Checkpoint:
    """Train on each row once, writing the state and the log to ``folder``.

    If ``shape`` lists files, ``rows`` must be read directly from them. An optional ``weight``
    column scales each row's loss. Either way, the batch loss is divided by the number of rows with
    known labels. Calling again with the same folder resumes the pass. Passes over the same rows
    can share a ``store`` so that the rows are partitioned into rounds only once.
    """
    spark = rows.sparkSession
    progress_path = f"{folder}/progress.json"
    initial_progress = _Progress(params.to_dict(), checkpoint.updates_done)
    progress = _Progress(
        **read_json(spark, progress_path, default=asdict(initial_progress))
    )
    params = Params(**progress.params)
    network = checkpoint.network
    partitioner = choose_partitioner(shape, params)
    stripes = StripeLayout(network, core_count(spark), len(STATE_FIELDS), np.float32)
    driver_bytes = PASS_BYTES.of(spark) / partitioner.rounds

    # Sample weights come from a join, which may have shuffled the rows.
    is_weighted = "weight" in rows.columns
    encoded_df = rows.selectExpr(
        *[f"bigint({name}) AS {name}" for name in EXAMPLE_KEYS],
        "double(weight) AS weight" if is_weighted else "1D AS weight",
        *model_input_exprs(network),
    )

    def load_latest_checkpoint() -> Checkpoint:
        if not progress.rounds_done:
            return checkpoint
        path = _state_path(folder, progress.rounds_done)
        state_df = read_state(spark, path)
        return replace(
            checkpoint, table=state_df, updates_done=progress.updates_done, path=path
        )

    with scratch_space(spark, "rounds") as scratch_dir:
        if not progress.rounds_done and not checkpoint.is_saved:
            checkpoint = checkpoint.save(f"{scratch_dir}/start")
        store = store or RoundStore(scratch_dir)
        assigned = (
            store.assign(partitioner, encoded_df)
            if progress.rounds_done < partitioner.rounds
            else None
        )
        for round_no in range(progress.rounds_done, partitioner.rounds):
            slices = partitioner.slices_of(
                assigned, round_no, is_in_order=not is_weighted
            )
            offsets = progress.steps_done, progress.updates_done
            task = SliceTask(network, stripes, params, epoch, *offsets)
            progress = _train_round(
                load_latest_checkpoint(), slices, task, progress, folder, driver_bytes
            )
            write_json(spark, progress_path, asdict(progress))
    return replace(load_latest_checkpoint(), epochs_done=checkpoint.epochs_done + 1)


def _read_pass_log(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(from_arrow_schema(LOG_ARROW_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{folder}/log")


def read_training_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-row outcomes logged by a completed pass, as of each row's training ``step``."""
    outcomes_df = (
        _read_pass_log(spark, folder)
        .dropna(subset="row_no")
        .select(*OUTCOME_ARROW_SCHEMA.names)
    )
    return outcomes_df.selectExpr(
        "*", "loss IS NOT NULL AS is_known", "prediction = label AS is_correct"
    )


def read_step_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known-label count, loss and accuracy per step, aggregated across replicas."""
    n_known = F.sum("n_known")
    by_step = _read_pass_log(spark, folder).dropna(subset="n_known").groupBy("step")
    return by_step.agg(
        n_known.alias("n_known"),
        F.try_divide(F.sum("loss_sum"), n_known).alias("loss"),
        F.try_divide(F.sum("n_correct"), n_known).alias("accuracy"),
    )
