"""Shared training utilities for the text classifiers: bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import as_string


class SampleLimits(NamedTuple):
    """Maximum document count and total bytes of untruncated text in a training sample."""

    rows: int
    text_bytes: int


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    extra_cols: Sequence[Column] = (),
    balanced: bool = False,
) -> pa.RecordBatch:
    """Collect ``text``, ``label`` and ``extra_cols`` for a sample of the labelled documents.

    The documents with the lowest ID hashes are selected, so the sample does not depend on
    partitioning. ``labels`` has ``doc_id`` and ``label`` columns. Null labels and IDs are ignored,
    and the maximum label is used when a document has several. Texts are never truncated; any that
    exceed a quarter of the byte limit are skipped. If ``balanced`` is set, classes are sampled
    equally, which assumes a small number of distinct labels.
    """
    labels = labels.dropna(subset="label")
    sample_key = F.xxhash64("doc_id") + float(2**63)
    if balanced and (sizes := labels.groupBy("label").count().collect()):
        sample_key *= F.create_map(*[F.lit(value) for row in sizes for value in row])[
            F.col("label")
        ]
    sampled_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", sample_key)
        .orderBy("draw")
        .limit(limits.rows)
    )
    sampled_labels_df = docs.sparkSession.createDataFrame(
        sampled_labels_df.toArrow(), sampled_labels_df.schema
    )
    sample_df = (
        docs.select(
            "doc_id", F.coalesce(as_string(), F.lit("")).alias("text"), *extra_cols
        )
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("n_bytes", F.octet_length("text"))
        .filter(F.col("n_bytes") <= limits.text_bytes // 4)
    )
    sizes = (
        sample_df.select("draw", "n_bytes")
        .orderBy("draw")
        .limit(limits.rows + 1)
        .toArrow()
    )
    cumulative_bytes = sizes["n_bytes"].to_numpy().cumsum()
    n_within_limits = min(
        limits.rows, int((cumulative_bytes <= limits.text_bytes).sum())
    )
    if n_within_limits < len(sizes):
        sample_df = sample_df.filter(
            F.col("draw") < sizes["draw"][n_within_limits].as_py()
        )
    sample = sample_df.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    sample = sample.drop_columns(["doc_id", "draw", "n_bytes"])
    return pa.record_batch(
        [column.combine_chunks() for column in sample], sample.column_names
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray], epsilon: float = 1e-8):
        self.weights = weights
        self.means = [np.zeros_like(w) for w in weights]
        self.squares = [np.zeros_like(w) for w in weights]
        self.epsilon = epsilon
        self.n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.n_steps += 1
        for weight, exp_avg, exp_avg_sq, grad in zip(
            self.weights, self.means, self.squares, gradients
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self.n_steps)) + self.epsilon
            weight -= learning_rate / (1 - 0.9**self.n_steps) * exp_avg / denom
