"""Sampled SentencePiece segmentations (Kudo, 2018), and their lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the path weights into
every position, and backward sampling then draws a path from the exact distribution. Wherever no
piece can span two adjacent bytes, the lattice splits into independent segments, mostly words. A
task therefore runs the forward pass once per distinct segment and vectorises sampling over all its
occurrences.

Each random draw is a hash of the seed, the row's key and the byte position. Results are therefore
deterministic across partitionings and task retries. Change the seed to resample for a new epoch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    unpack_binary_column,
    counts_to_offsets,
    list_column,
    unpack_list_column,
    mix64,
    ranges,
    find_run_offsets,
)
from tillcast.llm.frames import Columns, with_computed_columns, named, as_string
from tillcast.llm.piece_vocabulary import PieceVocabulary
from tillcast.llm.words import SPACE_BYTE
from tillcast.parallel import spread

ENCODE_CHUNK_BYTES = 1 << 20
DECODE_CHUNK_PIECES = 1 << 17

# UTF-8 character length indexed by leading byte, and a sentinel that never occurs in valid UTF-8.
UTF8_CHAR_LENGTHS = np.repeat(np.uint8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])
SENTINEL_BYTE = b"\xff"

START_NODE = -1


class _Lattice(NamedTuple):
    """Segmentation lattice with a node at the end of each byte, sorted by depth in its segment.

    ``levels`` holds node offsets per depth, and ``edge_bounds`` edge offsets per target node. Each
    edge has a ``piece`` id and a source node ``origin``, which may be ``START_NODE``.
    """

    levels: np.ndarray
    edge_bounds: np.ndarray
    origin: np.ndarray
    piece: np.ndarray
    last_nodes: np.ndarray


def _find_pieces_ending_at(
    vocabulary: PieceVocabulary, data: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(nodes, start offsets, piece ids)`` for pieces ending at ``positions``, by length.

    The final batch is the byte fallback. It excludes bytes that end a single-character piece.
    """
    ends_char_piece = np.zeros(len(data), bool)
    node = np.arange(len(positions))
    cursor = positions
    branch = np.zeros_like(positions)
    length = 1
    while len(node):
        branch = vocabulary.branches.get_indexer(branch << 8 | data.take(cursor)) + 1
        active = np.flatnonzero(branch > 0)
        node = node.take(active)
        cursor = cursor.take(active)
        branch = branch.take(active)
        piece = vocabulary.piece_at.take(branch)
        matched = np.flatnonzero(piece >= 0)
        starts = cursor.take(matched)
        yield node.take(matched), starts, piece.take(matched)
        char_starts = starts[UTF8_CHAR_LENGTHS.take(data.take(starts)) == length]
        ends_char_piece[char_starts + length - 1] = True
        cursor, length = cursor - 1, length + 1
    fallback = np.flatnonzero(~ends_char_piece.take(positions))
    yield fallback, positions[fallback], vocabulary.byte_pieces[
        data[positions[fallback]]
    ]


def _build_lattice(vocabulary: PieceVocabulary, segments: pa.Array) -> _Lattice:
    data, offsets = unpack_binary_column(
        pc.binary_join_element_wise(b"", segments, SENTINEL_BYTE)
    )
    depths = ranges(0, np.diff(offsets))
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
    positions = np.argsort(depths, kind="stable")[len(segments) :]
    node_at = np.full(len(data), START_NODE, np.int32)
    node_at[positions] = np.arange(len(positions))

    matches = []
    in_degree = np.zeros(len(positions), np.int16)
    for node, starts, piece in _find_pieces_ending_at(vocabulary, data, positions):
        rank = in_degree.take(node)
        in_degree[node] = rank + 1
        matches.append((node, rank, node_at.take(starts - 1), piece))
    edge_offsets = counts_to_offsets(in_degree)
    origins, pieces = np.empty((2, edge_offsets[-1]), np.int32)
    for node, rank, origin, piece in matches:
        edge = edge_offsets.take(node) + rank
        origins[edge], pieces[edge] = origin, piece
    levels = find_run_offsets(depths.take(positions))
    return _Lattice(levels, edge_offsets, origins, pieces, node_at[offsets[1:] - 1])


def _filter_forward(lattice: _Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Return each edge's probability: its share of the total path weight into its target node."""
    edge_probs = log_weights.take(lattice.piece)
    # Log of the total path weight into each node. The last entry is for the start node.
    log_totals = np.zeros(len(lattice.edge_bounds))
    for low, high in pairwise(lattice.levels.tolist()):
        offsets = lattice.edge_bounds[low : high + 1]
        level = slice(offsets[0], offsets[-1])
        starts = offsets[:-1] - offsets[0]
        counts = np.diff(offsets)
        path_weights = log_totals.take(lattice.origin[level]) + edge_probs[level]
        maxima = np.maximum.reduceat(path_weights, starts)
        path_weights = np.exp(path_weights - maxima.repeat(counts))
        sums = np.add.reduceat(path_weights, starts)
        log_totals[low:high] = maxima + np.log(sums)
        edge_probs[level] = path_weights / sums.repeat(counts)
    # Each node's last edge absorbs rounding error, so sampling always selects an edge.
    edge_probs[lattice.edge_bounds[1:] - 1] = 1
    return edge_probs


def sample_pieces(
    vocabulary: PieceVocabulary, sharpness: float, texts: pa.Array, seeds: pa.Array
) -> Columns:
    """Sample a segmentation per text with probability proportional to ``weight ** sharpness``."""
    raw = texts.cast(pa.binary())
    prefixed = pc.if_else(
        pc.equal(raw, b""), raw, pc.binary_join_element_wise(b"", raw, b" ")
    )
    data, offsets = unpack_binary_column(prefixed)
    splits = np.ones(len(data) + 1, bool)
    splits[1:-1] = ~vocabulary.joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    segments = binary_column(splits, data).dictionary_encode()
    lattice = _build_lattice(vocabulary, segments.dictionary)
    edge_probs = _filter_forward(lattice, sharpness * vocabulary.log_weights)

    lengths = np.diff(vocabulary.spelling_bounds)
    sampled_ids = np.full(len(data), -1, np.int32)
    node = lattice.last_nodes.take(segments.indices.to_numpy())
    position = splits[1:]
    row_streams = mix64(seeds.to_numpy()) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
    stream = np.repeat(row_streams, np.diff(np.searchsorted(splits, offsets)))
    while len(node):
        edge = lattice.edge_bounds.take(node)
        draws = (mix64(stream + position.view(np.uint64) * GOLDEN_GAMMA) >> 11).view(
            np.int64
        ) * 2.0**-53
        pending, candidates = np.arange(len(edge)), edge
        while len(pending):
            draws -= edge_probs.take(candidates)
            rejected = np.flatnonzero(draws >= 0)
            pending = pending[rejected]
            candidates = candidates[rejected] + 1
            draws = draws[rejected]
            edge[pending] = candidates
        piece = lattice.piece.take(edge)
        node = lattice.origin.take(edge)
        position = position - lengths.take(piece)
        sampled_ids[position] = piece
        active = np.flatnonzero(node != START_NODE)
        node = node[active]
        position = position[active]
        stream = stream[active]

    starts = np.flatnonzero(sampled_ids >= 0)
    pieces = list_column(np.searchsorted(starts, offsets), sampled_ids[starts])
    return [_propagate_nulls(texts, pieces)]


def _propagate_nulls(source: pa.Array, result: pa.Array) -> pa.Array:
    return pc.if_else(source.is_valid(), result, None) if source.null_count else result


def spell(vocabulary: PieceVocabulary, piece_lists: pa.Array) -> Columns:
    """Decode each list of piece ids to bytes, stripping the leading space added by encoding."""
    pieces, offsets = unpack_list_column(piece_lists)
    pieces = pieces.fill_null(-1).to_numpy().astype(np.int64)
    starts = vocabulary.spelling_bounds.take(pieces, mode="clip")
    lengths = vocabulary.spelling_bounds.take(pieces + 1, mode="clip") - starts
    data = vocabulary.spellings[ranges(starts, lengths)]
    offsets = counts_to_offsets(lengths)[offsets]
    prefixes = offsets[:-1][np.diff(offsets) > 0]
    prefixes = prefixes[data[prefixes] == SPACE_BYTE]
    texts = binary_column(
        offsets - np.searchsorted(prefixes, offsets), np.delete(data, prefixes)
    )
    return [_propagate_nulls(piece_lists, texts)]


def _sample_and_verify(
    vocabulary: PieceVocabulary, sharpness: float, texts: pa.Array, seeds: pa.Array
) -> Columns:
    (pieces,) = sample_pieces(vocabulary, sharpness, texts, seeds)
    (decoded,) = spell(vocabulary, pieces)
    return pieces, pc.equal(decoded, texts.cast(pa.binary())).fill_null(True)


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    seed: int = 0,
    sharpness: float = 0.5,
    key: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and sampled ``piece_ids`` for each full text, without a shuffle.

    A ``sharpness`` of 0 samples segmentations uniformly, and a large value picks the most likely.
    The text is not normalised. Null text returns null, and empty text an empty list. Rows with the
    same text and ``key``, including a null key, get the same pieces. With ``verify``, the pieces
    are decoded in the same task, and ``lossless`` reports whether the text round-trips.
    """
    inputs = [as_string(), F.xxhash64(F.lit(seed), named(key).cast("string"))]
    sample = partial(
        _sample_and_verify if verify else sample_pieces, vocabulary, sharpness
    )
    added_schema = (
        "piece_ids array<int>, lossless boolean" if verify else "piece_ids array<int>"
    )
    return with_computed_columns(
        spread(docs), inputs, sample, added_schema, keep, ENCODE_CHUNK_BYTES
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` losslessly decoded from ``piece_ids``.

    A null list returns null. Control pieces, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    inputs = [F.col("piece_ids")]
    decode = partial(spell, vocabulary)
    decoded = with_computed_columns(
        df, inputs, decode, "text binary", keep, DECODE_CHUNK_PIECES
    )
    return decoded.withColumn("text", F.make_valid_utf8(as_string()))
