"""Exact full-batch gradients of the mean loss, and Adam updates based on them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.ids import is_known
from tillcast.model.arithmetic import adam_update
from tillcast.model.arrays import to_lists
from tillcast.model.checkpoint import (
    STATE_FIELDS,
    Checkpoint,
    build_state_batch,
    state_schema,
    build_tensor_batch,
)
from tillcast.model.folding import fixed_model
from tillcast.model.partials import (
    PARTIAL_SCHEMA,
    StripeLayout,
    StripeTotals,
    union_arrow_tables,
)
from tillcast.model.scoring import Scorer, iter_chunks
from tillcast.model.spec import Network
from tillcast.model.supply import Tensor, WeightProvider, model_input_exprs, to_batch
from tillcast.parallel import cached, core_count, spread

# Each task emits a model-sized gradient, so coalesce to at most this many partitions per core.
TASKS_PER_CORE = 4


class FullBatch:
    """Treats all examples with a known label as one batch, in double precision without dropout."""

    def __init__(self, examples_df: DataFrame, network: Network) -> None:
        labelled_df = examples_df.filter(is_known(F.col("label"), network.n_classes))
        n_cores = core_count(examples_df.sparkSession)
        self.n_known = labelled_df.count()
        self._rows = spread(labelled_df, self.n_known).coalesce(
            TASKS_PER_CORE * n_cores
        )
        self._stripes = StripeLayout(network, n_cores, n_fields=1, dtype=np.float64)

    def loss(self, checkpoint: Checkpoint) -> float | None:
        return Scorer(checkpoint).mean_loss(self._rows)

    def gradients(self, checkpoint: Checkpoint) -> DataFrame:
        """Return ``tensor, row_no, grad`` for every checkpoint row, with zeros for unused rows."""
        return self._stripes.merge(
            checkpoint,
            self._partials(checkpoint.network, WeightProvider(checkpoint)),
            lambda totals: build_tensor_batch(
                totals.tensor, totals.row_no, grad=to_lists(totals.sums[0])
            ),
            state_schema("array<double>", ["grad"]),
        )

    def update(
        self, checkpoint: Checkpoint, learning_rate: float, path: str
    ) -> tuple[float | None, Checkpoint]:
        """Apply one Adam update, save to ``path``, and return the prior loss and new checkpoint.

        Momentum also updates unused rows; only the zero rows of category embeddings are frozen.
        If no example has a known label, nothing is updated or saved.
        """
        if not self.n_known:
            return None, checkpoint
        update_no = checkpoint.updates_done + 1
        zero_rows = {
            feature.name: feature.size - 1 for feature in checkpoint.network.categories
        }

        def update_stripe(totals: StripeTotals) -> pa.RecordBatch:
            trainable = slice(
                -1 if totals.row_no[-1] == zero_rows.get(totals.tensor) else None
            )
            adam_update(
                *totals.stored[:, trainable],
                totals.sums[0, trainable],
                update_no,
                learning_rate,
            )
            return build_state_batch(totals.tensor, totals.row_no, totals.stored)

        with (
            WeightProvider(checkpoint) as provider,
            cached(self._partials(checkpoint.network, provider)) as partials_df,
        ):
            loss = partials_df.agg(F.sum("loss")).first()[0]
            state_df = self._stripes.merge(
                checkpoint, partials_df, update_stripe, state_schema(), STATE_FIELDS
            )
            return loss, replace(
                checkpoint, table=state_df, updates_done=update_no
            ).save(path)

    def _partials(self, network: Network, provider: WeightProvider) -> DataFrame:
        """Return each task's partial gradients, plus a separate row with its partial ``loss``."""
        n_known, layout = self.n_known, self._stripes

        def compute_partials(
            tensors: dict[str, Tensor], batches: Iterable
        ) -> list[pa.RecordBatch]:
            weights = {name: tensor.values[0] for name, tensor in tensors.items()}
            model, loss = fixed_model(network, weights), 0.0
            for record_batch in batches:
                examples = to_batch(network, tensors, record_batch)
                for batch in map(examples.cut, iter_chunks(network, len(record_batch))):
                    sample_weights = np.full(len(batch.labels), 1 / n_known)
                    loss -= (
                        sample_weights
                        @ model.add_gradients(batch, sample_weights).label_logp
                    )
            sparse_grads = {}
            for name, grad in model.gradients().items():
                is_nonzero = grad.any(axis=1)
                sparse_grads[name] = Tensor(
                    tensors[name].row_no[is_nonzero], grad[None, is_nonzero]
                )
            return union_arrow_tables(
                layout.partials(sparse_grads), pa.table({"loss": [loss]})
            )

        encoded_df = self._rows.selectExpr(*model_input_exprs(network))
        return provider.map(
            encoded_df, compute_partials, f"{PARTIAL_SCHEMA}, loss double"
        )


def weight_distance(one: Checkpoint, other: Checkpoint) -> float:
    """Return the Euclidean distance between the weights of two checkpoints."""
    left_df, right_df = (
        checkpoint.vectors(["vec"], element="double").withColumnRenamed("vec", name)
        for name, checkpoint in (("left", one), ("right", other))
    )
    joined_df = left_df.join(right_df.hint("merge"), ["tensor", "row_no"])
    diff = F.col("left") - F.col("right")
    pairs_df = joined_df.select(F.inline(F.arrays_zip("left", "right")))
    return pairs_df.agg(F.sqrt(F.sum(diff * diff))).first()[0]
