"""Tests for the toxicity conditional random field. The "toxic" words are nonsense placeholders."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    collect_by_id,
    documents,
    labels,
    create_edge_case_documents,
    generate_words,
)
from tillcast.llm.chain import compute_marginals
from tillcast.llm.toxicity import fit_toxicity, fit_toxicity_from_spans, score_toxicity

RNG = random.Random(4)
NEUTRAL_WORDS = generate_words(RNG, 300).split()
TOXIC_WORDS = ["grümbold", "snarfle", "blargh"]


def usual(n_words):
    return " ".join(RNG.choices(NEUTRAL_WORDS, k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{usual(20)} {RNG.choice(TOXIC_WORDS)} {usual(20)}" for _ in range(60)
    ]
    duplicated_text = f"{usual(30)} bystander {TOXIC_WORDS[0]} {usual(30)}"
    toxic_texts += [f"{duplicated_text} {usual(1)}" for _ in range(40)]
    texts = toxic_texts + [usual(40) for _ in range(300)] + [None, ""]
    return fit_toxicity(
        documents(spark, texts), labels(spark, [1] * 100 + [0] * 300 + [1, None])
    )


def test_marginals_match_brute_force_enumeration():
    rng, coupling = np.random.default_rng(0), 1.7
    bounds = np.cumsum([0, 0, 1, *rng.integers(0, 9, 300)])
    emissions = rng.normal(0, 2, bounds[-1])
    expected, expected_pairs = [], 0.0
    for start, end in pairwise(bounds):
        tags = np.array(list(product((0, 1), repeat=end - start)))
        pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ emissions[start:end] + coupling * pairs)
        expected += list(weights @ tags / weights.sum())
        expected_pairs += weights @ pairs / weights.sum()
    actual, actual_pairs = compute_marginals(emissions, coupling, bounds)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
    assert actual_pairs == pytest.approx(expected_pairs)


def test_span_offsets_match_toxic_words(spark, model):
    texts = [
        f"梦 {usual(90_000)} «GRÜMBOLD, snarfle!» {usual(5)} blargh",
        "Blargh",
        usual(90_000),
    ]
    long_row, short_row, clean_row = sorted(
        score_toxicity(documents(spark, texts), model).collect()
    )
    assert [texts[0][start:end] for start, end, _ in long_row.spans] == [
        "GRÜMBOLD, snarfle",
        "blargh",
    ]
    assert [(span.start, span.end) for span in short_row.spans] == [(0, 6)]
    assert (
        min(long_row.score, short_row.score) > 0.9
        and long_row.toxic_share < short_row.toxic_share
    )
    assert clean_row.score < 0.1 and not clean_row.spans


def test_toxic_near_duplicates_do_not_inflate_neutral_word_scores(spark, model):
    assert score_toxicity(documents(spark, ["bystander"]), model).first().score < 0.1


def test_fit_from_spans_learns_context_dependent_toxicity(spark):
    texts, spans = [], []
    for i in range(300):
        prefix = f"é {usual(9)} "
        phrase = ("snarfle face", "face", "face")[i % 3]
        texts.append(f"{prefix}{phrase} {usual(5)}")
        spans.append(
            [] if i % 3 else [{"start": len(prefix), "end": len(prefix + phrase)}]
        )
    labels_df = labels(spark, spans, "array<struct<start: int, end: int>>")
    model = fit_toxicity_from_spans(documents(spark, texts), labels_df)
    unseen_docs = documents(spark, ["a snarfle face", "a happy face"])
    toxic_row, clean_row = sorted(score_toxicity(unseen_docs, model).collect())
    assert [(span.start, span.end) for span in toxic_row.spans] == [(2, 14)]
    assert clean_row.score < 0.5 and model.coupling > 1


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark)
    rows = collect_by_id(score_toxicity(docs, model, keep=docs.columns))
    assert [rows[doc_id].score for doc_id in (0, 1, 2, None)] == [0, 0, 0, 0]
    assert rows[3]["a.b"] == "a.b" and rows[3].spans == []
    untrained_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        max(row.score for row in score_toxicity(docs, untrained_model).collect()) < 1e-9
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
