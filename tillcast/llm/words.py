"""Tokenization and word and n-gram hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    unpack_binary_column,
    counts_to_offsets,
    mix64,
    hash_multipliers,
    ranges,
    reduce_rows,
)

SPACE_BYTE = 0x20
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _fold_character(character: str) -> bytes:
    """Lowercase a letter or digit and replace anything else with spaces, preserving byte length."""
    original = character.encode()
    lower = character.lower().encode()
    if not character.isalnum():
        return b" " * len(original)
    return lower if len(lower) == len(original) else original


_ASCII_FOLD_TABLE = b"".join(_fold_character(chr(c)) for c in range(0x80)) + bytes(
    range(0x80, 0x100)
)
_TWO_BYTE_NORMALIZATION_TABLE = np.array(
    [list(_fold_character(chr(c)).rjust(2)) for c in range(0x800)], np.uint8
)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def fold(data: np.ndarray) -> np.ndarray:
    """Lowercase letters and replace punctuation with spaces, preserving byte offsets."""
    folded = np.frombuffer(bytearray(data).translate(_ASCII_FOLD_TABLE), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    lead = data[lead_offsets].astype(np.int64)
    second = data[lead_offsets + 1]
    is_two_byte = lead < 0xE0
    pairs = _TWO_BYTE_NORMALIZATION_TABLE[
        (lead[is_two_byte] & 0x1F) << 6 | second[is_two_byte] & 0x3F
    ]
    folded[lead_offsets[is_two_byte]], folded[lead_offsets[is_two_byte] + 1] = pairs.T
    # U+2000 to U+203F and U+3000 to U+303F: spaces, dashes, quotes and East Asian punctuation.
    punctuation_offsets = lead_offsets[
        ((lead == 0xE2) | (lead == 0xE3)) & (second == 0x80)
    ]
    folded[punctuation_offsets[:, None] + np.arange(3)] = SPACE_BYTE
    return folded


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds each text's offset into the word arrays. ``source`` holds the raw texts at the
    byte offsets ``text_bounds``, each followed by a space. ``data`` is the normalised ``source``.
    """

    source: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.bytes_at(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        chunks = self.bytes_at(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        chunks = mix64(chunks - offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] = mix64(
            hashes[long_words]
            + reduce_rows(np.add, chunks, counts_to_offsets(n_extra_chunks))
        )
        return hashes

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the UTF-8 characters that start before each byte offset."""
        return offsets - np.searchsorted(
            np.flatnonzero(self.source & 0xC0 == 0x80), offsets
        )

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based, end-exclusive character offsets within their texts."""
        text_starts = self.text_bounds[np.searchsorted(self.bounds, first, "right") - 1]
        byte_offsets = np.stack([text_starts, self.starts[first], self.ends[last]])
        base_offset, start, end = self.characters_before(byte_offsets)
        return start - base_offset, end - base_offset


def tokenize(
    texts: pa.Array, normalise: Callable[[np.ndarray], np.ndarray] | None = None
) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and bytes 9 to 13). Null texts produce no words."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    source, text_bounds = unpack_binary_column(
        pc.binary_join_element_wise(texts, b"", b" ")
    )
    source = np.concatenate([source, np.full(8, SPACE_BYTE, np.uint8)])
    data = normalise(source) if normalise else source
    in_word = (data != SPACE_BYTE) & (data - 9 > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        source, data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


class NGrams(NamedTuple):
    """N-grams as word index ranges ``[first, beyond)``, with per-text offsets in ``bounds``."""

    first: np.ndarray
    beyond: np.ndarray
    bounds: np.ndarray

    def hashes(self, word_hashes: np.ndarray, stream: int = 0) -> np.ndarray:
        """Return the Rabin-Karp polynomial hash of each n-gram, modulo 2 ** 64.

        Each hash is the difference of two prefix sums, rescaled to be position-independent, so the
        cost does not depend on the n-gram width. Each stream uses a different base.
        """
        base = int(hash_multipliers(1, stream)[0]) & ~7 | 3
        powers, inverses = (
            np.full(len(word_hashes), factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[self.beyond] - prefix_sums[self.first]) * inverses[self.first]
        )


def build_ngrams(
    words: TokenizedTexts, width: int, short_as_one: bool = False
) -> NGrams:
    """Build all n-grams of ``width`` words for each text.

    A shorter text produces none, or a single n-gram of all its words if ``short_as_one`` is set.
    """
    n_words = words.counts
    counts = np.maximum(n_words - width + 1, (n_words > 0) & short_as_one)
    starts = ranges(words.bounds[:-1], counts)
    return NGrams(
        starts,
        starts + np.repeat(np.minimum(n_words, width), counts),
        counts_to_offsets(counts),
    )


def hash_shingles(
    words: TokenizedTexts, width: int, short_as_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes, and the per-text offsets."""
    shingles = build_ngrams(words, width, short_as_one)
    hashes = shingles.hashes(words.hashes())
    for start, end in pairwise(shingles.bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[shingles.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, shingles.bounds)


def permute_hashes(hashes: np.ndarray, n_permutations: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit ranks of shingle hashes under ``n_permutations`` fixed permutations."""
    high_bits = (hashes >> 32).astype(np.uint32)
    return (
        high_bits * factor
        for factor in hash_multipliers(n_permutations).astype(np.uint32)
    )


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return the MinHash signature of each ragged row of hashes. Empty rows produce zeros."""
    signatures = np.zeros((len(offsets) - 1, n_permutations), np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_rows]
    minhashes = [
        np.minimum.reduceat(ranks, starts)
        for ranks in permute_hashes(hashes, n_permutations)
    ]
    signatures[nonempty_rows] = np.stack(minhashes, axis=1)
    return signatures
