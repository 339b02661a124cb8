"""Save/load round-trip tests for models and indexes. Texts and labels are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.test_neighbours import create_embeddings_df
from tests.llm.texts import documents, labels, generate_words
from tillcast.llm.language import fit_language, identify_language
from tillcast.llm.neighbours import IndexSettings, build_index, search
from tillcast.llm.quality import fit_quality, score_quality
from tillcast.llm.saved import load_index, load_model, save_index, save_model
from tillcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


@pytest.mark.parametrize(
    "fit, options, apply",
    [
        (fit_toxicity, {}, score_toxicity),
        (fit_quality, {"metadata": ["n_chars"]}, score_quality),
        (fit_language, {"n_steps": 5}, identify_language),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_loaded_model_returns_same_predictions(spark, tmp_path, fit, options, apply):
    rng = random.Random(3)
    path = str(tmp_path / "model")
    docs = documents(
        spark, [generate_words(rng, 30) + " snarfle" * (i % 4 == 0) for i in range(120)]
    )
    model = fit(docs, labels(spark, [int(i % 4 == 0) for i in range(120)]), **options)
    save_model(spark, model, path)
    before, after = (
        sorted(apply(docs, m).collect()) for m in (model, load_model(spark, path))
    )
    assert before == after and len({row.score for row in after}) > 1


def test_save_model_does_not_overwrite_existing_path(spark, tmp_path):
    path = str(tmp_path / "model")
    save_model(spark, ToxicityModel(np.zeros(4), -1.0, 0.5), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, ToxicityModel(np.ones(4), -2.0, 0.0), path)
    assert load_model(spark, path).bias == -1.0


def test_loaded_index_returns_same_neighbours(spark, tmp_path):
    vectors = create_embeddings_df(
        spark, np.random.default_rng(5).normal(size=(900, 8))
    )
    path = str(tmp_path)
    index = build_index(
        vectors, 5, IndexSettings(list_size=20, least_probes=2, target_recall=0.7)
    )
    save_index(index, path)
    loaded = load_index(spark, path)
    query_vectors = vectors.filter("vec_id % 30 = 0")
    before, after = (
        sorted(search(ann_index, query_vectors, 5).collect())
        for ann_index in (index, loaded)
    )
    assert before == after and len(after) == 150
    assert loaded.router.settings == index.router.settings
    with pytest.raises(ValueError, match="holds no"):
        load_model(spark, f"{path}/router")
