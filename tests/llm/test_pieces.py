"""Tests for subword sampling: distribution, determinism and lossless round trips."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_sentences,
)
from tillcast.llm.piece_vocabulary import DEFAULT_MODEL, load_vocabulary
from tillcast.llm.pieces import decode_pieces, encode_pieces, sample_pieces, spell


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def sample_piece_ids(vocabulary, texts, sharpness=0.5):
    return sample_pieces(
        vocabulary, sharpness, pa.array(texts), pa.array(range(len(texts)))
    )[0]


def all_segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := piece_to_id.get(text[:end]):
            yield from (
                (piece_id, *rest) for rest in all_segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("sharpness", [0.0, 0.2, 1.0])
def test_sampled_segmentations_match_expected_distribution(vocabulary, sharpness):
    pieces = [
        bytes(vocabulary.spellings[a:b])
        for a, b in pairwise(vocabulary.spelling_bounds)
    ]
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(pieces) if piece_id > 258
    }
    weights = {
        path: math.exp(sharpness * vocabulary.log_weights[list(path)].sum())
        for path in all_segmentations(" thé rest".encode(), piece_to_id)
    }
    n_samples = 40_000
    counts = Counter(
        map(
            tuple,
            sample_piece_ids(
                vocabulary, ["thé rest"] * n_samples, sharpness
            ).to_pylist(),
        )
    )
    assert len(weights) > 50 and set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) <= 5 * math.sqrt(expected) + 2


def test_round_trip_preserves_arbitrary_characters(vocabulary):
    rng = random.Random(13)
    alphabet = [
        *"  \n\r\taeht▁<>0x",
        *map(chr, rng.sample(range(0xD000), 300)),
        "\U0001f600",
    ]
    weights = [40] * 14 + [1] * 301
    texts = [
        "".join(rng.choices(alphabet, weights, k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts += ["<s>", "<0x41>", " " * 100]
    decoded = spell(vocabulary, sample_piece_ids(vocabulary, texts))[0].to_pylist()
    assert decoded == [text.encode() for text in texts]


def test_sentencepiece_decodes_sampled_pieces(vocabulary):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [
        generate_sentences(random.Random(14), 30),
        "  two blanks\n\tand 梦 \U0010ffff ",
    ]
    assert model.decode(sample_piece_ids(vocabulary, texts).to_pylist()) == texts


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    docs = documents(spark, [generate_sentences(random.Random(15), 10)] * 30)
    pieces = dict(encode_pieces(docs, vocabulary).collect())
    subset = dict(
        encode_pieces(docs.filter("doc_id > 20").repartition(3), vocabulary).collect()
    )
    assert len(subset) == 9 and all(
        pieces[doc_id] == subset[doc_id] for doc_id in subset
    )
    reseeded = dict(encode_pieces(docs, vocabulary, seed=1).collect())
    assert len({tuple(ids) for ids in (*pieces.values(), *reseeded.values())}) == 60


def test_handles_edge_cases_and_empty_input(spark, vocabulary):
    docs = create_edge_case_documents(spark)
    encoded_df = encode_pieces(docs, vocabulary, keep=docs.columns, verify=True)
    rows = collect_by_id(decode_pieces(encoded_df, vocabulary, keep=encoded_df.columns))
    assert [
        rows[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert (rows[0].piece_ids, rows[1].piece_ids) == (None, [])
    assert all(row.lossless for row in rows.values())

    invalid_ids_df = spark.sql(
        "SELECT array(1, 272, NULL, -5, 32000, 258, 2) AS piece_ids"
    )
    assert decode_pieces(invalid_ids_df, vocabulary, keep=[]).collect() == [("the�",)]
    assert decode_pieces(
        encode_pieces(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
