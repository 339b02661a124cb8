"""Language identification using a bidirectional GRU over UTF-8 bytes.

Each text is processed in full, as batches of consecutive windows. Per-byte probabilities combine
both directions and are mean-pooled over the document. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    binary_column,
    unpack_binary_column,
    counts_to_offsets,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    find_run_offsets,
    struct_list_column,
)
from tillcast.llm.fitting import Adam, SampleLimits, collect_labelled_sample
from tillcast.llm.frames import Columns, with_computed_columns, as_string
from tillcast.llm.gru import PAD, Gru, init_gru
from tillcast.llm.words import TokenizedTexts, tokenize
from tillcast.parallel import spread

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=20_000, text_bytes=16 << 20)
WINDOW_BYTES = 64

# Windows per batch, sized so that one step's gate activations fit in a CPU core's cache.
INFERENCE_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 64

SENTENCE_TERMINATORS = list(b".!?")


def _contains_letters(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.int16(PAD)
    )


def _find_sentence_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the word offsets of sentence, line and text boundaries."""
    is_boundary = np.append(
        True, np.isin(words.source[words.ends - 1], SENTENCE_TERMINATORS)
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.source == ord("\n")))
    ] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Gru

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each language's mean byte probability and fraction of assigned bytes, per text."""
        data, offsets = unpack_binary_column(texts)
        window_offsets = counts_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
        text_idx = offsets_to_row_indices(window_offsets)
        starts = offsets[text_idx] + WINDOW_BYTES * ranges(0, np.diff(window_offsets))
        window_sums = np.zeros((len(starts), 2, len(self.languages)))
        for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            symbols = _extract_byte_windows(
                data, starts[batch], offsets[text_idx[batch] + 1]
            )
            probs = self.network.probabilities(symbols)
            max_probs = probs.max(axis=1, keepdims=True)
            probs *= (symbols != PAD)[:, None]
            window_sums[batch, 0] = probs.sum(axis=0).T
            window_sums[batch, 1] = (probs == max_probs).sum(axis=0, dtype=np.uint8).T
        totals = reduce_rows(np.add, window_sums, window_offsets).swapaxes(0, 1)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, texts: pa.Array) -> Columns:
        is_classifiable = _contains_letters(texts) & (self.languages != (UNDETERMINED,))
        probs, shares = self.pooled(texts) * is_classifiable[:, None]
        labels = pa.array([*self.languages, UNDETERMINED])
        text_idx, lang_idx = np.nonzero(shares)
        text_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return (
            labels.take(
                np.where(is_classifiable, probs.argmax(axis=1), len(self.languages))
            ),
            np.minimum(probs.max(axis=1), 1),
            struct_list_column(
                text_offsets,
                lang=labels.take(lang_idx),
                share=shares[text_idx, lang_idx],
            ),
        )

    def spans(self, texts: pa.Array) -> Columns:
        words = tokenize(texts)
        word_offsets = _find_sentence_offsets(words)
        byte_offsets = np.append(words.starts, words.text_bounds[-1])[word_offsets]
        sentences = binary_column(byte_offsets, words.source).view(pa.string())
        valid_idx = np.flatnonzero(
            _contains_letters(sentences) & (self.languages != (UNDETERMINED,))
        )
        probs = self.pooled(sentences.take(valid_idx))[0]
        sizes = np.diff(byte_offsets)[valid_idx]

        lang_idx = probs.argmax(axis=1)
        run_offsets = find_run_offsets(
            lang_idx, np.searchsorted(words.bounds, word_offsets[valid_idx], "right")
        )
        first_word = word_offsets[valid_idx[run_offsets[:-1]]]
        last_word = word_offsets[valid_idx[run_offsets[1:] - 1] + 1] - 1
        start, end = words.character_spans(first_word, last_word)
        prob_sums, n_bytes = (
            reduce_rows(np.add, v, run_offsets)
            for v in (probs.max(axis=1) * sizes, sizes)
        )
        labels = pa.array(self.languages).take(lang_idx[run_offsets[:-1]])
        score = prob_sums / n_bytes
        fields = {
            "lang": labels,
            "start": start,
            "end": end,
            "score": np.minimum(score, 1),
        }
        return [struct_list_column(np.searchsorted(first_word, words.bounds), **fields)]


def fit_language(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    n_units: int = 16,
    n_steps: int = 200,
    seed: int = 23,
) -> LanguageModel:
    """Train on random windows from a sample limited by ``bound``, sampling languages uniformly.

    ``labels`` has ``doc_id`` and ``label`` (the language) columns. Texts without letters are
    ignored. If no labelled texts remain, the model predicts ``und`` for every text.
    """
    sample = collect_labelled_sample(docs, labels, bound, balanced=True)
    sample = sample.filter(_contains_letters(sample["text"])).sort_by("label")
    encoded_labels = sample["label"].cast(pa.string()).dictionary_encode()
    languages = tuple(encoded_labels.dictionary.to_pylist())
    rng = np.random.default_rng(seed)
    if not languages:
        return LanguageModel((UNDETERMINED,), init_gru(1, 1, rng))

    data, offsets = unpack_binary_column(sample["text"])
    class_offsets = counts_to_offsets(np.bincount(encoded_labels.indices.to_numpy()))
    network = init_gru(n_units, len(languages), rng)
    optimiser = Adam(network)
    for step in range(n_steps):
        targets = rng.integers(len(languages), size=TRAINING_BATCH_SIZE)
        text_idx = rng.integers(class_offsets[targets], class_offsets[targets + 1])
        # A window may extend past the end of its text, like the final window at inference time.
        starts = rng.integers(
            offsets[text_idx] - WINDOW_BYTES // 2, offsets[text_idx + 1]
        )
        symbols = _extract_byte_windows(
            data, np.maximum(starts, offsets[text_idx]), offsets[text_idx + 1]
        )
        optimiser.step(network.gradients(symbols, targets), 0.05 * (1 - step / n_steps))
    return LanguageModel(languages, network)


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each document.

    Returns the ``keep`` columns, ``lang_pred``, its pooled probability ``score``, and ``shares``.
    ``shares`` is the fraction of bytes assigned to each language, which identifies mixed-language
    texts. Ties are broken alphabetically. Null texts and texts without letters are labelled
    ``und``, with a score of 0 and empty ``shares``.
    """
    computed_schema = "lang_pred string, score double, shares array<struct<lang: string, share: double>>"
    return with_computed_columns(
        spread(docs), [as_string()], model.predict, computed_schema, keep
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Segment each document by language, returning the ``keep`` columns and ``spans``.

    Byte probabilities are pooled by sentence or line, and adjacent segments in the same language
    are merged. Each span has a ``lang``, its mean probability ``score``, and zero-based character
    offsets ``start`` and ``end`` (exclusive). A sentence without letters never starts or ends a
    span, so null texts and texts without letters have no spans.
    """
    computed_schema = (
        "spans array<struct<lang: string, start: bigint, end: bigint, score: double>>"
    )
    return with_computed_columns(
        spread(docs), [as_string()], model.spans, computed_schema, keep
    )
