"""Detect license notices using winnowed fingerprints and banded local alignment.

Template word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) and stored in an
inverted index. Each hit in a document votes for a template and a diagonal (the template's implied
start position). Candidates with enough votes are verified by word-level alignment around that
diagonal.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import InvertedIndex, distinct, struct_list_column
from tillcast.llm.frames import Columns, with_computed_columns, as_string
from tillcast.llm.license_templates import TEMPLATES, LicenseTemplate
from tillcast.llm.words import TokenizedTexts, fold, tokenize, build_ngrams
from tillcast.parallel import spread

NGRAM_SIZE = 3

# Winnowing keeps the minimum hash in each window of n-grams. Short templates use smaller windows.
WINNOW_GRAMS, LEAST_FINGERPRINTS = 4, 6

# Minimum fraction of a template's fingerprints that a candidate must match.
MIN_VOTE_FRACTION = 0.15

# Maximum distance, in words, between an alignment and its candidate's diagonals.
ALIGNMENT_BAND = 8

MATCH, EDIT = 2, -1


class Alignment(NamedTuple):
    score: int
    matched: int
    first: int
    last: int


def winnow(ngram_hashes: np.ndarray) -> np.ndarray:
    """Return fingerprint positions, selecting the rightmost minimum hash in each window."""
    window_size = min(max(len(ngram_hashes) // LEAST_FINGERPRINTS, 1), WINNOW_GRAMS)
    reversed_argmin = sliding_window_view(ngram_hashes, window_size)[:, ::-1].argmin(
        axis=1
    )
    return distinct(np.arange(len(reversed_argmin)) + window_size - 1 - reversed_argmin)


def align(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best banded local alignment of ``template`` with ``text``.

    Template word ``i`` may align with text words ``i + low`` to ``i + high``. ``matched`` is a
    bitmask of matched template words, and ``first`` and ``last`` are positions in the text. Each
    cell stores these values, so no traceback is needed.
    """
    empty_cell = (0, 0, 0, 0)
    best = empty_cell
    prev_row = [empty_cell] * (high - low + 2)
    for i, word in enumerate(template):
        row = [empty_cell] * len(prev_row)
        for j in range(max(i + low, 0), min(i + high + 1, len(text))):
            k = j - i - low
            if text[j] == word:
                score, match_mask, first, _ = prev_row[k]
                row[k] = (score + MATCH, match_mask | 1 << i, first if score else j, j)
                best = max(best, row[k])
            elif (predecessor := max(prev_row[k], prev_row[k + 1], row[k - 1]))[
                0
            ] + EDIT > 0:
                row[k] = (predecessor[0] + EDIT, *predecessor[1:])
        prev_row = row
    return Alignment(*best)


class _LicenseMatch(NamedTuple):
    first: int
    last: int
    score: int
    coverage: float
    template: int


def _drop_overlapping_matches(matches: Iterator[_LicenseMatch]) -> list[_LicenseMatch]:
    """Resolve overlaps by keeping the highest-scoring match, breaking ties by coverage."""
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first)
    ):
        insert_idx = bisect.bisect(selected, match)
        neighbours = selected[max(insert_idx - 1, 0) : insert_idx + 1]
        if all(
            other.last < match.first or match.last < other.first for other in neighbours
        ):
            selected.insert(insert_idx, match)
    return selected


def _get_word_hash_lists(words: TokenizedTexts) -> list[list[int]]:
    hashes = words.hashes().tolist()
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


class LicenseIndex:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = tokenize(pa.array([t.text for t in templates], pa.string()), fold)
        if not templates or words.counts.min() < NGRAM_SIZE:
            raise ValueError(
                f"give at least one template, each of {NGRAM_SIZE} words or more"
            )
        self.least_coverage = min_coverage
        self.licenses = pa.array([template.license for template in templates])
        self.wordings = _get_word_hash_lists(words)
        self.key_words = _get_word_hash_lists(
            tokenize(pa.array([t.key_words for t in templates]), fold)
        )

        ngrams = build_ngrams(words, NGRAM_SIZE)
        hashes = ngrams.hashes(words.hashes())
        fingerprint_positions = [
            winnow(hashes[start:end]) for start, end in pairwise(ngrams.bounds)
        ]
        self.n_fingerprints = np.array(
            [len(positions) for positions in fingerprint_positions]
        )
        self.template_of = np.repeat(np.arange(len(templates)), self.n_fingerprints)
        self.place_of = np.concatenate(fingerprint_positions)
        self.fingerprints = InvertedIndex(
            hashes[ngrams.bounds[self.template_of] + self.place_of]
        )

    def _candidates(self, words: TokenizedTexts, hashes: np.ndarray) -> list[list[int]]:
        """Return the clusters of fingerprint hits that meet the vote threshold.

        Each cluster is ``[text_idx, template_idx, min_diagonal, max_diagonal]``.
        """
        ngrams = build_ngrams(words, NGRAM_SIZE)
        ngram_idx, entry_idx = self.fingerprints.find(ngrams.hashes(hashes))
        text_idx = np.searchsorted(ngrams.bounds, ngram_idx, "right") - 1
        votes = np.stack(
            [
                ngrams.first[ngram_idx] - self.place_of[entry_idx],
                self.template_of[entry_idx],
                text_idx,
            ]
        )
        diagonal, template_idx, text_idx = votes = votes[:, np.lexsort(votes)]
        deltas = np.abs(np.diff(votes, prepend=-1, append=-1))
        cluster_offsets = np.flatnonzero(
            (deltas > [[ALIGNMENT_BAND], [0], [0]]).any(axis=0)
        )
        first = cluster_offsets[:-1]
        last = cluster_offsets[1:] - 1
        clusters = np.stack(
            [text_idx[first], template_idx[first], diagonal[first], diagonal[last]], 1
        )
        min_votes = MIN_VOTE_FRACTION * self.n_fingerprints[template_idx[first]]
        return clusters[np.diff(cluster_offsets) >= min_votes].tolist()

    def _matches(self, words: TokenizedTexts) -> Iterator[_LicenseMatch]:
        hashes = words.hashes()
        for text_idx, template_idx, min_diagonal, max_diagonal in self._candidates(
            words, hashes
        ):
            template_words, key_words = self.wordings[template_idx], set(
                self.key_words[template_idx]
            )
            # Consecutive repeats of a notice form one long cluster, so align it in chunks.
            for low in range(min_diagonal, max_diagonal + 1, len(template_words)):
                margin = min(ALIGNMENT_BAND, len(template_words) // 2)
                high = (
                    min(low + len(template_words) - 1 - margin, max_diagonal) + margin
                )
                start = max(low - margin, int(words.bounds[text_idx]))
                text_window = hashes[
                    start : min(high + len(template_words), words.bounds[text_idx + 1])
                ].tolist()
                alignment = align(
                    template_words, text_window, low - margin - start, high - start
                )
                matched_words = [
                    word
                    for i, word in enumerate(template_words)
                    if alignment.matched >> i & 1
                ]
                coverage = len(matched_words) / len(template_words)
                if coverage >= self.least_coverage and key_words <= set(matched_words):
                    span = start + alignment.first, start + alignment.last
                    yield _LicenseMatch(*span, alignment.score, coverage, template_idx)

    def scan(self, texts: pa.Array) -> Columns:
        words = tokenize(texts, fold)
        matches = np.array(_drop_overlapping_matches(self._matches(words))).reshape(
            -1, len(_LicenseMatch._fields)
        )
        first_word, last_word, _, _, template_idx = matches.T.astype(np.int64)
        start, end = words.character_spans(first_word, last_word)
        fields = {
            "license": self.licenses.take(template_idx),
            "coverage": matches[:, 3],
        }
        text_offsets = np.searchsorted(first_word, words.bounds)
        return [struct_list_column(text_offsets, **fields, start=start, end=end)]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each document for license notices, without a shuffle.

    Returns the ``keep`` columns, ``matches`` in text order, and the sorted, distinct ``licenses``.
    Each match has a ``license``, its ``coverage`` (the fraction of template words matched), and
    zero-based character offsets ``start`` and ``end`` (exclusive). Matching ignores case and
    punctuation. Matches never overlap, and ties go to the earlier template. Null and empty texts
    have no matches.
    """
    index = LicenseIndex(templates, min_coverage)
    computed_schema = "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
    scanned_df = with_computed_columns(
        spread(docs), [as_string()], index.scan, computed_schema, keep
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )
