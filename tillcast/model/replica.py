"""Per-task training: streaming mini-batch Adam over each of the task's slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillcast.batches import rebatch_to_multiples, group_batches_by_key
from tillcast.model.arithmetic import (
    Batch,
    CatchUpFactors,
    Tensors,
    adam_update,
    backpropagate,
    class_scores,
    apply_catch_up_factors,
    label_ranks,
    compute_loss_gradient,
)
from tillcast.model.partials import PARTIAL_ARROW_SCHEMA, StripeLayout
from tillcast.model.spec import Network
from tillcast.model.supply import SLICE_COLUMN, Tensor, to_batch
from tillcast.params import Params

# Number of weights per Adam update chunk, sized to fit in the CPU cache.
UPDATE_CHUNK_SIZE = 1 << 15

# The Adam moments of inactive weights decay into denormals, which make arithmetic very slow.
# Every FLUSH_EVERY updates, values with a magnitude below FLUSH_BELOW are flushed to zero.
FLUSH_EVERY, FLUSH_BELOW = 100, 1e-25

# A batch with a numeric feature beyond SINGLE_RANGE could overflow float32. It runs in float64
# instead, with features clipped to +/-DOUBLE_RANGE and gradients clipped to +/-1.
SINGLE_RANGE, DOUBLE_RANGE = 1e9, 1e150

EXAMPLE_KEYS = ("file_no", "row_no", "idx", "label")

# Task output schemas for per-row outcomes and per-batch aggregates.
OUTCOME_ARROW_SCHEMA = pa.schema(
    dict.fromkeys((*EXAMPLE_KEYS, "step", "prediction", "label_rank"), pa.int64())
    | {"loss": pa.float64()}
)
STEP_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("step", "n_known", "n_correct", "updates_done"), pa.int64())
    | {"loss_sum": pa.float64()}
)
LOG_ARROW_SCHEMA = pa.unify_schemas([OUTCOME_ARROW_SCHEMA, STEP_ARROW_SCHEMA])
RESULT_ARROW_SCHEMA = pa.unify_schemas([LOG_ARROW_SCHEMA, PARTIAL_ARROW_SCHEMA])


class Replica:
    """A task-local copy of the model.

    Embedding updates are sparse: only the rows a batch references are processed. Each such row
    first catches up on the momentum-only updates it skipped.
    """

    def __init__(
        self,
        network: Network,
        tensors: dict[str, Tensor],
        updates_done: int,
        learning_rate: float,
    ) -> None:
        self.network = network
        self.updates_done = updates_done
        self._rate = learning_rate
        self._first_update = updates_done + 1
        self._coasting = CatchUpFactors(updates_done, learning_rate)
        self._tensors = {
            name: Tensor(t.row_no, t.values.copy()) for name, t in tensors.items()
        }
        # Assign global row IDs across all embeddings so that a single search covers every table.
        self._embeddings = [feature.name for feature in network.embeddings]
        self._starts = np.cumsum(
            [0, *[len(tensors[name].row_no) for name in self._embeddings]]
        )
        self._current_to = np.full(self._starts[-1], updates_done)
        self._places = np.zeros(self._starts[-1], np.intp)
        self._layers = {
            name: self._tensors[name].values for name in network.layer_shapes()
        }
        self._layer_gradients = {
            name: np.zeros_like(s[0]) for name, s in self._layers.items()
        }
        for feature in network.categories:
            # The unknown-code row gets no gradient, so zeroing its momentum freezes it.
            self._tensors[feature.name].values[1, -1] = 0

    def update(
        self,
        batch: Batch,
        sample_weights: np.ndarray,
        rng: np.random.Generator,
        with_ranks: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        """Train on one batch and return each row's pre-update loss, prediction and label rank."""
        global_ids = [
            batch.ids[name] + start
            for name, start in zip(self._embeddings, self._starts)
        ]
        sorted_ids = np.sort(
            np.concatenate([*global_ids, self._starts[1:] - 1], axis=None)
        )
        used_ids = sorted_ids[np.diff(sorted_ids, prepend=-1) > 0]
        embeddings = self._caught_up(used_ids)
        local_ids = {}
        for (name, (rows, _)), start in zip(embeddings.items(), self._starts):
            local_index = self._places[start:]
            local_index[rows] = np.arange(len(rows))
            local_ids[name] = local_index.take(batch.ids[name])
        states = self._layers | {name: state for name, (_, state) in embeddings.items()}
        grads = self._layer_gradients | {
            n: np.zeros_like(states[n][0]) for n in embeddings
        }
        weights = {name: state[0] for name, state in states.items()}
        batch = batch._replace(ids=local_ids)
        outcomes = self._add_gradients(
            weights, batch, sample_weights, grads, rng, with_ranks
        )

        self.updates_done += 1
        self._coasting.advance()
        for name, state in states.items():
            self._step(state.reshape(len(state), -1), grads[name].ravel())
        for name, (rows, state) in embeddings.items():
            self._tensors[name].values[:, rows] = state
        self._current_to[used_ids] = self.updates_done
        return outcomes

    def trained(self) -> dict[str, Tensor]:
        """Return the linear layers and the embedding rows used by at least one batch."""
        tensors = dict(self._tensors)
        used_ids = np.flatnonzero(self._current_to >= self._first_update)
        for name, (rows, state) in self._caught_up(used_ids).items():
            tensors[name] = Tensor(tensors[name].row_no[rows], state)
        return tensors

    def _caught_up(
        self, used_ids: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return row indices and up-to-date state per embedding for ascending global row IDs."""
        factors = self._coasting.factors(self._current_to[used_ids])
        embeddings = {}
        bounds = pairwise(used_ids.searchsorted(self._starts))
        for name, offset, (start, end) in zip(self._embeddings, self._starts, bounds):
            rows = used_ids[start:end] - offset
            state = self._tensors[name].values.take(rows, axis=1)
            apply_catch_up_factors(*state, factors[:, start:end])
            embeddings[name] = rows, state
        return embeddings

    def _add_gradients(
        self,
        weights: Tensors,
        batch: Batch,
        sample_weights: np.ndarray,
        grads: Tensors,
        rng: np.random.Generator,
        with_ranks: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        buffers = grads
        numeric = batch.numbers.clip(-DOUBLE_RANGE, DOUBLE_RANGE)
        if np.abs(numeric).max(initial=0) <= SINGLE_RANGE:
            numeric = numeric.astype(np.float32)
        else:
            buffers = {name: np.zeros(matrix.shape) for name, matrix in weights.items()}
        scores, activations = class_scores(
            self.network, weights, batch._replace(numbers=numeric), rng
        )
        ranks = label_ranks(scores, batch.labels) if with_ranks else 0
        result, score_grad = compute_loss_gradient(scores, batch.labels, sample_weights)
        backpropagate(
            self.network,
            weights,
            batch,
            activations,
            score_grad,
            buffers,
            overwrite_layers=True,
        )
        if buffers is not grads:
            for name, grad in buffers.items():
                grads[name][:] = grad.clip(-1, 1)
        return 0 - result.label_logp, result.prediction, ranks

    def _step(self, state: np.ndarray, grad: np.ndarray) -> None:
        for start in range(0, len(grad), UPDATE_CHUNK_SIZE):
            state_chunk = state[:, start : start + UPDATE_CHUNK_SIZE]
            grad_chunk = grad[start : start + UPDATE_CHUNK_SIZE]
            adam_update(*state_chunk, grad_chunk, self.updates_done, self._rate)
            if self.updates_done % FLUSH_EVERY == 0:
                state_chunk *= np.abs(state_chunk) >= FLUSH_BELOW


def _to_result_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Convert a table to batches in the result schema, filling missing columns with nulls."""
    tables = RESULT_ARROW_SCHEMA.empty_table(), table
    return filter(len, pa.concat_tables(tables, promote_options="default").to_batches())


@dataclass(frozen=True)
class SliceTask:
    """Trains one replica per slice and emits batch aggregates, row outcomes and the final state.

    Outcomes are emitted for summary steps only, or for every step if ``keep_losses`` is set.
    """

    network: Network
    stripes: StripeLayout
    params: Params
    epoch: int
    first_step: int
    updates_done: int

    def __call__(
        self, tensors: dict[str, Tensor], batches: Iterable
    ) -> Iterator[pa.RecordBatch]:
        params = self.params
        for slice_batches in group_batches_by_key(batches, SLICE_COLUMN):
            replica = Replica(
                self.network, tensors, self.updates_done, params.learning_rate
            )
            step, n_known = self.first_step, 0
            for record_batch in rebatch_to_multiples(slice_batches, params.update_rows):
                examples = to_batch(self.network, tensors, record_batch)
                yield from self._train(replica, record_batch, examples, step)
                step += len(record_batch) // params.update_rows
                n_known += np.count_nonzero(examples.labels >= 0)
            yield from _to_result_batches(
                self.stripes.partials(replica.trained(), n_known)
            )

    def _train(
        self,
        replica: Replica,
        record_batch: pa.RecordBatch,
        examples: Batch,
        first_step: int,
    ) -> Iterator[pa.RecordBatch]:
        params = self.params
        slice_no = record_batch[SLICE_COLUMN][0].as_py()
        has_label = examples.labels >= 0
        row_weights = np.asarray(record_batch["weight"])
        steps = first_step + np.arange(len(record_batch)) // params.update_rows
        should_log = (steps % params.save_summary_steps == 0) | params.keep_losses
        loss, (prediction, rank) = np.zeros(len(record_batch)), np.zeros(
            (2, len(record_batch)), np.int64
        )

        starts = np.arange(0, len(record_batch), params.update_rows)
        for start in starts:
            # Rows with an unknown label count toward batch boundaries but need no computation.
            indices = start + np.flatnonzero(
                has_label[start : start + params.update_rows]
            )
            if len(indices):
                rng = np.random.default_rng(
                    [params.seed, self.epoch, slice_no, steps[start]]
                )
                sample_weights = (row_weights[indices] / len(indices)).astype(
                    np.float32
                )
                result = replica.update(
                    examples.cut(indices), sample_weights, rng, should_log[start]
                )
                loss[indices], prediction[indices], rank[indices] = result

        row_metrics = {
            "n_known": has_label,
            "n_correct": has_label & (prediction == examples.labels),
            "loss_sum": row_weights * loss,
        }
        sums = {
            name: np.add.reduceat(values, starts)
            for name, values in row_metrics.items()
        }
        sums |= {
            "step": steps[starts],
            "updates_done": np.full(len(starts), replica.updates_done),
        }
        yield from _to_result_batches(pa.table(sums))

        outcomes = {"loss": loss, "prediction": prediction, "label_rank": rank}
        outcomes = {
            name: pa.array(values, mask=~has_label) for name, values in outcomes.items()
        }
        outcomes |= {name: record_batch[name] for name in EXAMPLE_KEYS} | {
            "step": steps
        }
        yield from _to_result_batches(pa.table(outcomes).filter(should_log))
