"""Tests for GRU-based language identification, using synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.texts import collect_by_id, documents, labels, create_edge_case_documents
from tillcast.llm.gru import PAD, Gru, init_gru
from tillcast.llm.language import fit_language, identify_language, detect_language_spans

RNG = random.Random(6)

# The first two languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "up": ["ab", "bc", "ca"],
    "down": ["ba", "cb", "ac"],
    "far": ["жи", "梦", "ло"],
}


def generate_text(language, n_words):
    return " ".join(
        "".join(RNG.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 20
    texts = [generate_text(language, 60) for language in languages] + [None, "42", "ab"]
    labels_df = labels(spark, [*languages, "up", "numbers", None], "string")
    return fit_language(documents(spark, texts), labels_df)


def test_bptt_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Gru(*(weights.astype(np.float64) for weights in init_gru(3, 2, rng)))
    symbols = np.array([[1, 2, 1, 0, 2], [2, 0, 0, PAD, PAD]]).T
    classes = np.array([1, 0])

    def compute_loss():
        return -np.log(network.probabilities(symbols)[:, classes, [0, 1]])[
            symbols != PAD
        ].mean()

    for weights, gradient in zip(network, network.gradients(symbols, classes)):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        weights += delta


def test_gru_is_bidirectional_and_ignores_padding():
    network = init_gru(4, 2, np.random.default_rng(1))
    windows = [[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]]
    mid_probs = network.probabilities(np.array(windows).T)[1, 0]
    assert len(set(mid_probs.round(5))) == 3
    assert network.probabilities(np.array([[1], [2], [3]]))[1, 0, 0] == pytest.approx(
        mid_probs[0]
    )


def test_classifies_unseen_texts_by_character_order(spark, model):
    languages = [*SYLLABLES] * 10
    docs = documents(spark, [generate_text(language, 25) for language in languages])
    assert [
        row.lang_pred for row in sorted(identify_language(docs, model).collect())
    ] == languages


def test_mixed_language_prediction_uses_full_text(spark, model):
    docs = documents(
        spark, [f"{generate_text('up', 10_000)} {generate_text('down', 30_000)}"]
    )
    row = identify_language(docs, model).first()
    assert row.lang_pred == "down" and row.score == pytest.approx(0.75, abs=0.05)
    assert dict(row.shares)["up"] == pytest.approx(0.25, abs=0.03)


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark)
    rows = collect_by_id(identify_language(docs, model, keep=docs.columns))
    for doc_id, row in rows.items():
        if doc_id in (0, 1, 2, 4, None):
            assert (row.lang_pred, row.score, row.shares) == ("und", 0, [])
        else:
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
    empty_model = fit_language(documents(spark, []), labels(spark, [], "string"))
    assert {row[1:3] for row in identify_language(docs, empty_model).collect()} == {
        ("und", 0)
    }
    assert identify_language(documents(spark, []), model).isEmpty()


def test_spans_mark_language_boundaries(spark, model):
    parts = [
        ("far", f"{generate_text('far', 20)}. 1984. {generate_text('far', 20)}!"),
        ("up", f"{generate_text('up', 30)}\n{generate_text('up', 30)}"),
        ("down", generate_text("down", 400)),
    ]
    text = f" {parts[0][1]} {parts[1][1]} \r\n---\n{parts[2][1]}\n"
    rows = sorted(
        detect_language_spans(documents(spark, [text, parts[2][1]]), model).collect()
    )
    assert [(span.lang, text[span.start : span.end]) for span in rows[0].spans] == parts
    assert [span[:3] for span in rows[1].spans] == [("down", 0, len(parts[2][1]))]
    assert all(0.9 < span.score <= 1 for span in rows[0].spans)


def test_span_detection_handles_edge_cases_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark)
    for doc_id, row in collect_by_id(
        detect_language_spans(docs, model, keep=docs.columns)
    ).items():
        assert (row.spans == []) == (doc_id in (0, 1, 2, 4, None))
        assert all(0 <= span.start < span.end <= len(row.text) for span in row.spans)
    assert detect_language_spans(documents(spark, [None]), model).first().spans == []
    assert detect_language_spans(documents(spark, []), model).isEmpty()
