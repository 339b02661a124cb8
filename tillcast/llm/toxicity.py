"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, :func:`tag_tokens`
derives token labels from them first. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    counts_to_offsets,
    count_true_per_row,
    distinct,
    unpack_list_column,
    mix64,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    find_run_offsets,
    hash_to_slots,
    struct_list_column,
)
from tillcast.llm.chain import MAX_LOG_ODDS, compute_marginals
from tillcast.llm.fitting import Adam, SampleLimits, collect_labelled_sample
from tillcast.llm.frames import Columns, with_computed_columns, as_string
from tillcast.llm.words import (
    TokenizedTexts,
    fold,
    compute_minhash_signatures,
    tokenize,
    build_ngrams,
)
from tillcast.parallel import spread

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=20_000, text_bytes=12 << 20)
FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7)

# Hash each word to several slots so that a single collision cannot make a clean word look toxic.
SLOTS_PER_WORD = 3

# A word is a toxic marker only if at least this fraction of the documents containing it is toxic.
MIN_PRECISION = 0.75

# Tokens per training run, and the approximate number of runs sampled besides the relevant ones.
RUN_TOKENS, OTHER_RUNS = 8, 10_000


def _iter_prefixes(words: TokenizedTexts) -> Iterator[np.ndarray]:
    leading_bytes = words.bytes_at(words.starts, words.ends - words.starts)
    return (leading_bytes & (1 << 8 * n_bytes) - 1 for n_bytes in PREFIX_BYTES)


def _compute_feature_indices(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the weight table indices of each token's word and prefix features."""
    keys = [words.hashes()] * SLOTS_PER_WORD + list(_iter_prefixes(words))
    return [hash_to_slots(key, FEATURE_BITS, stream) for stream, key in enumerate(keys)]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    coupling: float

    def judge(self, texts: pa.Array) -> Columns:
        words = tokenize(texts, fold)
        emissions = (
            sum(map(self.weights.take, _compute_feature_indices(words))) + self.bias
        )
        marginals, _ = compute_marginals(emissions, self.coupling, words.bounds)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        text_ids = np.searchsorted(words.bounds, toxic_indices, "right")
        span_offsets = find_run_offsets(
            toxic_indices - np.arange(len(toxic_indices)), text_ids
        )
        first = toxic_indices[span_offsets[:-1]]
        last = toxic_indices[span_offsets[1:] - 1]
        start, end = words.character_spans(first, last)
        span_scores = reduce_rows(np.maximum, marginals[toxic_indices], span_offsets)
        row_offsets = np.searchsorted(first, words.bounds)
        return (
            reduce_rows(np.maximum, marginals, words.bounds),
            reduce_rows(np.add, marginals, words.bounds) / np.maximum(words.counts, 1),
            struct_list_column(row_offsets, start=start, end=end, score=span_scores),
        )


def _flag_first_occurrences(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Flag texts that share no MinHash value with an earlier text and so count as independent."""
    shingles = build_ngrams(words, 5, short_as_one=True)
    is_first = np.ones(len(words.counts), bool)
    for minhashes in compute_minhash_signatures(
        shingles.hashes(hashes), shingles.bounds, 4
    ).T:
        _, first_indices, inverse = np.unique(
            minhashes, return_index=True, return_inverse=True
        )
        is_first &= first_indices[inverse] == np.arange(len(minhashes))
    return is_first


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode distinct keys as consecutive integers starting at 0."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _flag_toxic_markers(
    codes: np.ndarray, count_mask: np.ndarray, in_toxic_doc: np.ndarray
) -> np.ndarray:
    """Flag tokens whose code is significantly overrepresented in toxic documents.

    Only tokens in ``count_mask`` are counted. The p-value is a Chernoff bound, multiplied by the
    number of codes that are at least as frequent to correct for multiple testing.
    """
    n_seen = np.bincount(codes[count_mask], minlength=codes.max(initial=0) + 1)
    n_toxic = np.bincount(codes[count_mask & in_toxic_doc], minlength=len(n_seen))
    base_rate = (n_toxic.sum() + 1) / (n_seen.sum() + 2)
    rate = np.clip(n_toxic / np.maximum(n_seen, 1), 1e-9, 1 - 1e-9)
    divergence = rate * np.log(rate / base_rate) + (1 - rate) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    p_values = (
        np.exp(-n_seen * divergence) * np.bincount(n_seen)[::-1].cumsum()[::-1][n_seen]
    )
    return ((rate >= max(MIN_PRECISION, base_rate)) & (p_values < 0.1))[codes]


def tag_tokens(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token labels from document labels.

    A token is toxic if it is in a toxic document and its word is a toxic marker. Words too rare to
    test individually are grouped by prefix. Each word is counted once per document, and
    near-duplicate documents are excluded from the counts.
    """
    hashes = words.hashes()
    doc_ids = offsets_to_row_indices(words.bounds)
    word_ids = _factorize(hashes)
    in_toxic_doc = is_toxic[doc_ids]
    count_mask = np.zeros(len(word_ids), bool)
    count_mask[np.unique(doc_ids << 32 | word_ids, return_index=True)[1]] = True
    count_mask &= _flag_first_occurrences(words, hashes)[doc_ids]
    is_marker = _flag_toxic_markers(word_ids, count_mask, in_toxic_doc)

    count_mask &= ~is_marker
    toxic_only = (np.bincount(word_ids, ~in_toxic_doc) == 0)[word_ids]
    for prefixes in _iter_prefixes(words):
        is_marker |= toxic_only & _flag_toxic_markers(
            _factorize(prefixes), count_mask, in_toxic_doc
        )
    return is_marker & in_toxic_doc


def _sample_training_runs(
    words: TokenizedTexts, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the training tokens and the offsets of their runs.

    Keeps every run in which a token shares a prefix with a toxic token, and samples the rest.
    """
    offsets = distinct(
        np.concatenate([words.bounds, np.arange(0, len(tags), RUN_TOKENS)])
    )
    prefixes = words.bytes_at(
        words.starts, np.minimum(words.ends - words.starts, PREFIX_BYTES[1])
    )
    n_matches = count_true_per_row(np.isin(prefixes, distinct(prefixes[tags])), offsets)
    selected = (n_matches > 0) | (
        mix64(np.arange(len(n_matches))) % len(offsets) < OTHER_RUNS
    )
    lengths = np.diff(offsets)[selected]
    return ranges(offsets[:-1][selected], lengths), counts_to_offsets(lengths)


def fit_tagger(
    words: TokenizedTexts, tags: np.ndarray, n_steps: int = 80, l2_penalty: float = 0.02
) -> ToxicityModel:
    """Fit the CRF by maximising the L2-regularised conditional likelihood of the token tags."""
    weight_table = np.zeros(1 << FEATURE_BITS, np.float32)
    if not tags.any():
        return ToxicityModel(weight_table, -MAX_LOG_ODDS, 0.0)
    prior = np.log(tags.mean())
    indices, offsets = _sample_training_runs(words, tags)
    runs = words._replace(
        starts=words.starts[indices], ends=words.ends[indices], bounds=offsets
    )
    used_slots, features = np.unique(
        np.stack(_compute_feature_indices(runs)), return_inverse=True
    )
    # Drop features that occur only once, so that rare words train the model for unseen words.
    active = np.bincount(features.ravel())[features] > 1
    # Also mask some clean tokens entirely, so that unseen words stay clean next to toxic ones.
    active[:, ~tags[indices] & (mix64(indices) % 10 == 0)] = False
    observed, observed_pairs = compute_marginals(
        np.where(tags[indices], MAX_LOG_ODDS, -MAX_LOG_ODDS), 0.0, offsets
    )

    weights = np.zeros(len(used_slots))
    bias = np.array(prior)
    coupling = np.zeros(())
    optimiser = Adam([weights, bias, coupling], epsilon=0.1)
    for step in range(n_steps):
        emissions = (weights[features] * active).sum(axis=0) + bias
        expected, expected_pairs = compute_marginals(emissions, coupling, offsets)
        errors = expected - observed
        weight_grad = np.bincount(
            features.ravel(), (errors * active).ravel(), len(used_slots)
        )
        gradients = (
            weight_grad + l2_penalty * weights,
            errors.sum(),
            expected_pairs - observed_pairs + coupling,
        )
        optimiser.step(gradients, 0.4 * (1 - step / n_steps))
        # The runs oversample toxic tokens, so cap the bias at the prior.
        np.minimum(bias, prior, out=bias)
    weight_table[used_slots] = weights
    return ToxicityModel(weight_table, float(bias), float(coupling))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> ToxicityModel:
    """Fit the CRF from document labels, on a sample limited by ``bound``.

    ``labels`` has the columns ``doc_id`` and ``label`` (0 or 1). If no toxic markers are found, for
    example with empty input, the model flags nothing as toxic.
    """
    sample = collect_labelled_sample(docs, labels, bound)
    words = tokenize(sample["text"], fold)
    is_toxic = sample["label"].cast(pa.int64()).to_numpy() > 0
    return fit_tagger(words, tag_tokens(words, is_toxic))


def fit_toxicity_from_spans(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> ToxicityModel:
    """Fit the CRF from span labels, on a sample limited by ``bound``.

    ``label`` lists each text's toxic spans as ``start`` and ``end`` character offsets.
    """
    sample = collect_labelled_sample(docs, labels, bound)
    words = tokenize(sample["text"], fold)
    spans, row_offsets = unpack_list_column(sample["label"])
    text_starts = words.characters_before(words.text_bounds)[
        offsets_to_row_indices(row_offsets)
    ]
    word_starts = words.characters_before(words.starts)
    start_indices, end_indices = (
        np.searchsorted(word_starts, text_starts + spans.field(field_name).to_numpy())
        for field_name in ("start", "end")
    )
    tags = np.zeros(len(word_starts), bool)
    tags[ranges(start_indices, end_indices - start_indices)] = True
    return fit_tagger(words, tags)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each full text, returning ``keep`` plus ``score``, ``toxic_share`` and ``spans``.

    ``score`` is the maximum token marginal, so surrounding clean text does not dilute it, and
    ``toxic_share`` is the mean. A span is a run of tokens with marginals of at least 0.5, given as
    zero-based, end-exclusive character offsets. Null texts and texts without words score 0.
    """
    spans_type = "array<struct<start: bigint, end: bigint, score: double>>"
    output_schema = f"score double, toxic_share double, spans {spans_type}"
    return with_computed_columns(
        spread(docs), [as_string()], model.judge, output_schema, keep
    )
