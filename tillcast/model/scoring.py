"""Batch inference in double precision, without dropout.

Each task scores a small chunk of rows at a time and reduces it to the requested outputs, so the
full rows-by-classes matrix is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.model.arithmetic import (
    Batch,
    Tensors,
    classify,
    label_ranks,
    log_softmax,
    gather_label_values,
)
from tillcast.model.arrays import to_lists
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.folding import PlainModel, fixed_model
from tillcast.model.spec import Network
from tillcast.model.supply import Tensor, WeightProvider, model_input_exprs, to_batch

# Target number of class scores per chunk of rows.
CHUNK_SCORES = 1 << 18


def iter_chunks(network: Network, n_rows: int) -> Iterator[slice]:
    chunk_size = min(max(CHUNK_SCORES // network.n_classes, 128), 1024)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


class Scorer:
    """Distributes a checkpoint to the executors to score any number of DataFrames.

    Output DataFrames hold the input's ``keep_cols`` followed by the computed columns. Rows are
    scored in the tasks that read them; see ``parallel.spread`` for tables with very few files. A
    model that needs more than ``driver_bytes`` to broadcast is joined to the rows instead.
    """

    def __init__(
        self,
        checkpoint: Checkpoint,
        with_layers: bool = True,
        driver_bytes: float = math.inf,
    ) -> None:
        self.network = checkpoint.network
        self._model_from = partial(fixed_model, self.network)
        self._supply = WeightProvider(
            checkpoint, with_layers=with_layers, driver_bytes=driver_bytes
        )

    def apply(
        self,
        examples_df: DataFrame,
        keep_cols: Sequence[str],
        output_schema: str,
        compute_fn: Callable[[Any, Batch], dict],
        prepare_fn: Callable[[Tensors], Any] = dict,
    ) -> DataFrame:
        """Run ``compute_fn`` on each chunk and add the columns declared in ``output_schema``.

        ``compute_fn`` receives the weights, optionally transformed by ``prepare_fn`` once per task.
        """
        network = self.network

        def score_partition(
            tensors: dict[str, Tensor], batches: Iterable
        ) -> Iterator[pa.RecordBatch]:
            model = prepare_fn(
                {name: tensor.values[0] for name, tensor in tensors.items()}
            )
            for record_batch in batches:
                batch = to_batch(network, tensors, record_batch)
                for chunk in iter_chunks(network, len(record_batch)):
                    passthrough = {
                        name: record_batch[name][chunk] for name in keep_cols
                    }
                    yield pa.record_batch(
                        passthrough | compute_fn(model, batch.cut(chunk))
                    )

        input_exprs = model_input_exprs(
            network, labelled="label" in examples_df.columns
        )
        encoded_df = examples_df.selectExpr(
            *[f"`{name}`" for name in keep_cols], *input_exprs
        )
        dtypes = dict(encoded_df.dtypes)
        schema = ", ".join(
            [*[f"`{name}` {dtypes[name]}" for name in keep_cols], output_schema]
        )
        return self._supply.map(encoded_df, score_partition, schema)

    def predict(
        self, examples_df: DataFrame, keep_cols: Sequence[str], rank: bool = False
    ) -> DataFrame:
        """Return the top class, its log-probability, and that of the label (null if unknown).

        If ``rank`` is set, also return the label's 1-based rank. Ties go to the lower class index.
        """

        def predict_batch(model: PlainModel, batch: Batch) -> dict:
            scores = model.scores(batch)
            is_unknown = batch.labels < 0
            ranks = {"label_rank": label_ranks(scores, batch.labels)} if rank else {}
            columns = classify(scores, batch.labels)._asdict() | ranks
            label_cols = ("label_logp", *ranks)
            return columns | {
                name: pa.array(columns[name], mask=is_unknown) for name in label_cols
            }

        output_schema = "prediction bigint, prediction_logp double, label_logp double"
        if rank:
            output_schema += ", label_rank bigint"
        return self.apply(
            examples_df, keep_cols, output_schema, predict_batch, self._model_from
        )

    def mean_loss(self, examples_df: DataFrame) -> float | None:
        """Return the mean negative log-likelihood of known labels, or None if there are none."""
        return self.predict(examples_df, []).agg(-F.avg("label_logp")).first()[0]

    def top_classes(
        self, examples_df: DataFrame, keep_cols: Sequence[str], k: int
    ) -> DataFrame:
        """Return each example's top ``k`` classes as ``rank, merchant_idx, probability`` rows."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        network = self.network

        def compute_top_k(model: PlainModel, batch: Batch) -> dict:
            logp = log_softmax(model.scores(batch))
            classes, probabilities = [], []
            for _ in range(min(k, network.n_classes)):
                classes.append(logp.argmax(axis=1))
                probabilities.append(np.exp(gather_label_values(logp, classes[-1])))
                logp[np.arange(len(logp)), classes[-1]] = -np.inf
            return {
                "merchant_idx": to_lists(np.column_stack(classes)),
                "probability": to_lists(np.column_stack(probabilities)),
            }

        output_schema = "merchant_idx array<bigint>, probability array<double>"
        explode_expr = F.posexplode(F.arrays_zip("merchant_idx", "probability")).alias(
            "_place", "_top"
        )
        scored_df = self.apply(
            examples_df, keep_cols, output_schema, compute_top_k, self._model_from
        )
        exploded_df = scored_df.select(*keep_cols, explode_expr)
        return exploded_df.select(
            *keep_cols, (F.col("_place") + 1).alias("rank"), "_top.*"
        )

    def log_probabilities(
        self, examples_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return the log-probability of every class in the array column ``scores``."""
        return self.apply(
            examples_df,
            keep_cols,
            "scores array<double>",
            lambda model, batch: {"scores": to_lists(log_softmax(model.scores(batch)))},
            self._model_from,
        )
