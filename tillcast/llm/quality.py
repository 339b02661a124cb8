"""Score document quality with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and metadata. Each pairwise interaction
is weighted by the dot product of the two features' low-rank factors. The sum over all pairs is
``(square of sum - sum of squares) / 2``, so scoring takes linear time. It needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast.llm.arrays import (
    counts_to_offsets,
    count_true_per_row,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    find_run_offsets,
    hash_to_slots,
)
from tillcast.llm.fitting import SampleLimits, collect_labelled_sample, sigmoid
from tillcast.llm.frames import (
    Columns,
    with_computed_columns,
    named,
    chunk_batches,
    as_string,
    unique_column_name,
)
from tillcast.llm.words import TokenizedTexts, lower_ascii, tokenize
from tillcast.parallel import spread

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=20_000, text_bytes=12 << 20)
FEATURE_BITS = 18
BATCH_ROWS, MOST_PASSES = 32, 50

# Each statistic is both a numeric feature and a one-hot bin, so its effect can be non-linear.
N_STEPS = 8
STEP_VALUE = 0.3


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


SENTENCE_ENDS = _build_byte_mask(".?!")
PROSE_MARKS = _build_byte_mask(".?!,;:'\"()-")
SYMBOL_MASK = _build_byte_mask(string.punctuation) & ~PROSE_MARKS


class SparseFeatures(NamedTuple):
    """Rows in CSR format: feature indices (``places``), ``values`` and row offsets (``bounds``)."""

    places: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        counts = np.diff(self.bounds)[rows]
        entries = ranges(self.bounds[rows], counts)
        return SparseFeatures(
            self.places[entries], self.values[entries], counts_to_offsets(counts)
        )


def _count_keys_per_row(
    rows: np.ndarray, keys: np.ndarray, n_rows: int
) -> SparseFeatures:
    """Count the occurrences of each key in each row. Keys must fit in 40 bits."""
    pairs = np.sort(rows << 40 | keys)
    run_offsets = find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    row_offsets = np.searchsorted(pairs, np.arange(n_rows + 1) << 40)
    return SparseFeatures(pairs & (1 << 40) - 1, np.diff(run_offsets), row_offsets)


def _compute_text_statistics(
    words: TokenizedTexts, hashes: np.ndarray, bag: SparseFeatures
) -> np.ndarray:
    """Compute structural statistics for each text, scaled to between 0 and about 1."""
    data = words.data
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    last_bytes = data[words.ends - 1]
    ends_with_punctuation = (PROSE_MARKS | SYMBOL_MASK)[last_bytes]
    word_masks = (
        SENTENCE_ENDS[last_bytes],
        PROSE_MARKS[last_bytes],
        SYMBOL_MASK[last_bytes],
        SYMBOL_MASK[data[words.starts]],
        ends_with_punctuation & (last_bytes == data[words.ends - 2]),
        lengths <= 3,
        lengths > 20,
    )
    byte_masks = data - ord("A") < 26, data - ord("0") < 10, data >= 0xC0

    line_breaks = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_offsets = np.union1d(line_breaks, words.bounds)
    lines_by_text = np.searchsorted(line_offsets, words.bounds)
    line_keys = hash_to_slots(reduce_rows(np.add, hashes, line_offsets), 40)
    line_counts = _count_keys_per_row(
        offsets_to_row_indices(lines_by_text), line_keys, len(n_words)
    )
    n_lines = np.maximum(np.diff(lines_by_text), 1)
    line_masks = (
        SENTENCE_ENDS[last_bytes[line_offsets[1:] - 1]],
        np.diff(line_offsets) <= 3,
    )

    statistics = [
        *(count_true_per_row(mask, words.bounds) / n_words for mask in word_masks),
        *(
            count_true_per_row(mask, words.text_bounds) / np.diff(words.text_bounds)
            for mask in byte_masks
        ),
        *(count_true_per_row(mask, lines_by_text) / n_lines for mask in line_masks),
        1 - np.diff(line_counts.bounds) / n_lines,
        1 - np.diff(bag.bounds) / n_words,
        reduce_rows(np.maximum, bag.values, bag.bounds) / n_words,
        np.log1p(reduce_rows(np.add, lengths, words.bounds) / n_words) / 4,
        np.log(n_words / n_lines) / 8,
        np.log(n_words) / 10,
        1 / np.sqrt(n_words),
    ]
    return np.stack(statistics, axis=1)


def extract_features(texts: pa.Array, *metadata_hashes: pa.Array) -> SparseFeatures:
    """Build each text's features: an L2-normalised bag of words, then statistics and metadata."""
    words = tokenize(texts)
    hashes = words._replace(data=lower_ascii(words.data)).hashes()
    bag = _count_keys_per_row(
        offsets_to_row_indices(words.bounds),
        hash_to_slots(hashes, FEATURE_BITS),
        len(texts),
    )
    frequencies = np.sqrt(bag.values / np.repeat(words.counts, np.diff(bag.bounds)))

    statistics = _compute_text_statistics(words, hashes, bag)
    stat_indices = (1 << FEATURE_BITS) + (N_STEPS + 1) * np.arange(statistics.shape[1])
    bins = np.minimum(np.sqrt(statistics) * N_STEPS, N_STEPS - 1).astype(np.int64)
    metadata = [
        hash_to_slots(m.to_numpy().view(np.uint64), FEATURE_BITS)
        for m in metadata_hashes
    ]
    indices = np.column_stack(
        [stat_indices + 0 * bins, stat_indices + 1 + bins, *metadata]
    )
    values = np.full(indices.shape, STEP_VALUE)
    values[:, : statistics.shape[1]] = statistics

    insert_positions = np.repeat(bag.bounds[1:], indices.shape[1])
    return SparseFeatures(
        np.insert(bag.places, insert_positions, indices.ravel()),
        np.insert(frequencies, insert_positions, values.ravel()).astype(np.float32),
        bag.bounds + indices.shape[1] * np.arange(len(bag.bounds)),
    )


@dataclass
class QualityModel:
    """Factorisation machine. Each ``table`` row holds a feature's linear weight, then its factors."""

    table: np.ndarray
    bias: float
    metadata: tuple[str, ...]

    def forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row log-odds, the per-row term sums and the per-feature terms."""
        terms = self.table.take(features.places, axis=0)
        terms *= features.values[:, None]
        sums = reduce_rows(np.add, terms, features.bounds)
        squares = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        interactions = (sums[:, 1:] ** 2).sum(axis=1) - reduce_rows(
            np.add, squares, features.bounds
        )
        return self.bias + sums[:, 0] + interactions / 2, sums, terms

    def score(self, *columns: pa.Array) -> Columns:
        return [sigmoid(self.forward(extract_features(*columns))[0].astype(np.float64))]


def train(
    model: QualityModel,
    features: SparseFeatures,
    labels: np.ndarray,
    batches: np.ndarray,
    learning_rate: float = 0.3,
) -> None:
    """Minimise logistic loss with AdaGrad, updating only the features present in each batch."""
    squared_grad_sums = np.ones(len(model.table), np.float32)
    for rows in batches:
        batch = features.take(rows)
        log_odds, sums, terms = model.forward(batch)
        errors = sigmoid(log_odds) - labels[rows]
        row_indices = offsets_to_row_indices(batch.bounds)
        grads = sums[row_indices] - terms
        grads[:, 0] = 1
        grads *= (errors[row_indices] * batch.values)[:, None]
        indices, inverse = np.unique(batch.places, return_inverse=True)
        grads = np.stack([np.bincount(inverse, column) for column in grads.T], axis=1)
        squared_grad_sums[indices] += (grads**2).sum(axis=1)
        model.table[indices] -= (
            learning_rate * grads / np.sqrt(squared_grad_sums[indices])[:, None]
        )
        model.bias -= learning_rate * float(errors.mean())


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> list[Column]:
    """Hash metadata values, including null, as categories. Numbers are binned on a log scale."""
    hashes = []
    for i, name in enumerate(column_names):
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.round(F.log1p(F.abs(value.cast("double"))))
        hashes.append(
            F.xxhash64(F.lit(name), value.cast("string")).alias(f"metadata_{i}")
        )
    return hashes


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    bound: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    rank: int = 7,
    n_steps: int = 500,
    seed: int = 23,
) -> QualityModel:
    """Fit a quality model on a labelled sample limited by ``bound``.

    ``labels`` has ``doc_id`` and ``label``, where 1 means high quality. ``metadata`` lists extra
    columns of ``docs`` to use as features. With no labelled rows, the model scores every text 0.5.
    """
    sample = collect_labelled_sample(
        docs, labels, bound, _metadata_hashes(docs, metadata)
    )
    shape = (1 << FEATURE_BITS) + 1024, 1 + rank
    model = QualityModel(np.zeros(shape, np.float32), 0.0, tuple(metadata))
    if not len(sample):
        return model
    chunks = [
        extract_features(*batch.columns)
        for batch in chunk_batches([sample.drop_columns("label")])
    ]
    indices, values, offsets = zip(*chunks)
    offsets = counts_to_offsets(
        np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    )
    features = SparseFeatures(np.concatenate(indices), np.concatenate(values), offsets)

    rng = np.random.default_rng(seed)
    seen_indices = np.flatnonzero(np.bincount(features.places))
    model.table[seen_indices, 1:] = rng.normal(0, 0.05, (len(seen_indices), rank))
    n_steps = min(n_steps, -(-MOST_PASSES * len(sample) // BATCH_ROWS))
    batches = np.resize(rng.permutation(len(sample)), (n_steps, BATCH_ROWS))
    train(model, features, sample["label"].cast(pa.int64()).to_numpy() > 0, batches)
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep: Sequence[str] = ("doc_id",),
    name: str = "score",
) -> DataFrame:
    """Return the ``keep`` columns and, as ``name``, each full text's probability of high quality.

    Null text is scored as an empty string, using only its statistics and metadata.
    """
    inputs = [as_string(), *_metadata_hashes(docs, model.metadata)]
    return with_computed_columns(
        spread(docs), inputs, model.score, f"`{name}` double", keep
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    score_column = unique_column_name(docs, "score")
    scored = score_quality(docs, model, docs.columns, score_column)
    return scored.filter(F.col(score_column) >= min_score).drop(score_column)
