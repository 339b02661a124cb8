"""A SentencePiece model as arrays: a byte trie of its pieces, their weights and their text."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece

from tillcast.llm.arrays import counts_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces stored in a reversed trie, so one traversal finds all that end at a given position.

    Entry ``i`` of ``branches`` is ``256 * node + byte``, and leads to node ``i + 1``. ``piece_at``
    is the piece id for a terminal node, or -1 otherwise. ``joined`` flags the byte pairs that are
    adjacent in at least one piece.
    """

    branches: pd.Index
    piece_at: np.ndarray
    joined: np.ndarray
    byte_pieces: np.ndarray
    log_weights: np.ndarray
    spellings: np.ndarray
    spelling_bounds: np.ndarray


def _log_weights(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Convert piece scores to log-probabilities.

    Unigram scores are already log-probabilities. BPE scores are integers that only rank the pieces,
    in id order, so probabilities are derived from that rank using Zipf's law. Byte fallback pieces
    get the weight of the rarest text piece.
    """
    if (scores == np.round(scores)).all():
        ranks = np.maximum(np.cumsum(is_text), 1)
        scores = -np.log(ranks * np.sum(1 / ranks[is_text]))
    return np.where(is_text, scores, scores[is_text].min())


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must have byte fallback, which is required for lossless encoding.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(f"{path} has no byte fallback")

    ids = list(range(model.get_piece_size()))
    special_piece_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_text = ~np.any([check(ids) for check in special_piece_checks], axis=0)
    encoded_pieces = [b""] * len(ids)
    for byte, piece_id in enumerate(byte_pieces):
        encoded_pieces[piece_id] = bytes([byte])

    branches = {}
    terminal_nodes = {}
    byte_pairs = set()
    for piece_id in np.flatnonzero(is_text).tolist():
        encoded = encoded_pieces[piece_id] = (
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
        )
        node = 0
        for byte in reversed(encoded):
            node = branches.setdefault(node << 8 | byte, len(branches) + 1)
        terminal_nodes[node] = piece_id
        byte_pairs.update(
            left << 8 | right for left, right in zip(encoded, encoded[1:])
        )
    return PieceVocabulary(
        branches=pd.Index(list(branches)),
        piece_at=np.array(
            [terminal_nodes.get(node, -1) for node in range(len(branches) + 1)],
            np.int32,
        ),
        joined=np.isin(np.arange(1 << 16), list(byte_pairs)),
        byte_pieces=np.array(byte_pieces, np.int32),
        log_weights=_log_weights(np.array(model.get_score(ids)), is_text),
        spellings=np.frombuffer(b"".join(encoded_pieces), np.uint8),
        spelling_bounds=counts_to_offsets(
            np.array([len(encoded) for encoded in encoded_pieces])
        ),
    )
