"""Tests for the quality factorisation machine. Low-quality texts are deliberately corrupted."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    collect_by_id,
    documents,
    labels,
    create_edge_case_documents,
    generate_sentences,
)
from tillcast.llm.quality import (
    QualityModel,
    fit_quality,
    extract_features,
    score_quality,
)


def test_linear_time_score_matches_pairwise_sum():
    features = extract_features(
        pa.array(["One two. One!", None, "a\na\nb $$"]), pa.array([4, 5, -6])
    )
    weights = np.random.default_rng(0).normal(size=(features.places.max() + 1, 4))
    log_odds = QualityModel(weights, 0.25, ()).forward(features)[0]
    for actual, (start, end) in zip(log_odds, pairwise(features.bounds), strict=True):
        terms = weights[features.places[start:end]] * features.values[start:end, None]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert actual == pytest.approx(0.25 + terms[:, 0].sum() + interactions)


def test_learns_interaction_between_word_and_metadata(spark):
    docs = documents(spark, ["tea", "tea", "coffee", "coffee"] * 50)
    docs = docs.withColumn("site", F.when(F.col("doc_id") % 2 == 0, "teahouse"))
    model = fit_quality(docs, labels(spark, [1, 0, 0, 1] * 50), metadata=["site"])
    scores = [
        row.score
        for row in sorted(score_quality(docs.filter("doc_id < 4"), model).collect())
    ]
    assert np.round(scores).tolist() == [1, 0, 0, 1]


def test_detects_unseen_low_quality_text_by_structure_and_scores_edge_cases(spark):
    rng = random.Random(10)
    texts = [generate_sentences(rng, rng.randint(2, 20)) for _ in range(300)]
    texts[::3] = [
        text.upper().replace(" ", rng.choice([" | ", "$$$ "])) for text in texts[::3]
    ]
    docs = documents(spark, texts)
    model = fit_quality(docs, labels(spark, [0, 1, 1] * 70), metadata=["n_chars"])
    for row in score_quality(docs.filter("doc_id >= 210"), model).collect():
        assert (row.score >= 0.3) == (row.doc_id % 3 > 0)

    edge_case_docs = create_edge_case_documents(spark)
    rows = collect_by_id(
        score_quality(edge_case_docs, model, keep=edge_case_docs.columns)
    )
    assert (
        all(0 <= row.score <= 1 for row in rows.values())
        and rows[0].score == rows[1].score
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_fit_handles_edge_cases_and_empty_input(spark):
    edge_case_docs = create_edge_case_documents(spark)
    model = fit_quality(
        edge_case_docs,
        labels(spark, [0, 0, 0, 1, 0, 1, 1, None, 0, 1]),
        ["n_chars", "a.b"],
    )
    assert np.isfinite(model.table).all()
    untrained_model = fit_quality(documents(spark, []), labels(spark, []))
    assert {
        row.score for row in score_quality(edge_case_docs, untrained_model).collect()
    } == {0.5}
