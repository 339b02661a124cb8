"""Tests for the vector index against brute-force nearest-neighbour search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import limited
from tests.llm.texts import with_conflicting_columns
from tests.made_up import INF, NAN
from tillcast.llm.centroids import fit_balanced_centroids, build_centroid_graph
from tillcast.llm.neighbours import (
    VECTORS_PER_TILE,
    IndexSettings,
    build_index,
    extend_index,
    measure_recall,
    search,
)
from tillcast.sources.storage import create_small_dataframe


def create_embeddings_df(spark, vectors):
    rows = vectors if isinstance(vectors, list) else enumerate(vectors.tolist())
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_small_dataframe(
        spark, records, "vec_id bigint, embedding array<float>"
    )


def l2_normalize(points):
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_inverted_lists_are_balanced_on_skewed_data():
    rng = np.random.default_rng(0)
    points = l2_normalize(
        np.vstack([rng.normal(size=(4000, 16)), 1 + rng.normal(size=(2000, 16)) / 30])
    )
    centroids = fit_balanced_centroids(points, 60, rng)
    assert np.bincount((points @ centroids.T).argmax(axis=1)).max() < 200


def test_graph_finds_nearest_centroids_and_replicates_boundary_points():
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(2000, 12)))
    points = l2_normalize(rng.normal(size=(300, 12)))
    graph = build_centroid_graph(centroids, rng)
    assignments = graph.homes(points, replicas=8, ratio=1.25)
    assert (assignments[:, 0] == (points @ centroids.T).argmax(axis=1)).mean() > 0.97
    assert 1.2 < (assignments >= 0).sum(axis=1).mean() < 4
    assert graph.homes(centroids[:1], replicas=8, ratio=1.25).tolist() == [
        [0] + [-1] * 7
    ]


@pytest.mark.parametrize("spread", [0.15, 3.0])
def test_recall_and_exact_scores_with_unnormalized_vectors(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 24)).repeat(100, axis=0) + spread * rng.normal(
        size=(4000, 24)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (4000, 1))).astype(np.float32)
    df = create_embeddings_df(spark, vectors)
    index = build_index(df, 10, IndexSettings(list_size=40))
    queries = df.filter("vec_id % 40 = 0")
    scores = vectors.astype(np.float64) @ vectors.T
    np.fill_diagonal(scores, -np.inf)

    actual = defaultdict(list)
    for row in sorted(search(index, queries, 10).collect()):
        actual[row.query_id].append(row.vec_id)
        assert row.rank == len(actual[row.query_id])
        assert row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
    assert all(
        ids == sorted(set(ids), key=lambda n: -scores[q, n])
        for q, ids in actual.items()
    )
    hits = [
        len(set(actual[q]) & set(np.argsort(-scores[q])[:10]))
        for q in range(0, 4000, 40)
    ]
    assert np.mean(hits) >= 9
    assert measure_recall(index, queries, 10) == pytest.approx(np.mean(hits) / 10)


def test_splits_duplicate_vectors_across_tiles_and_breaks_ties_by_id(spark):
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(900, 8)))
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, vectors)
    with limited(spark, {VECTORS_PER_TILE: 64}):
        index = build_index(df, 5, IndexSettings(list_size=30))
        rows = search(index, df.filter("vec_id % 9 = 0"), 5).collect()
    for query_id in range(0, 900, 9):
        actual = [row.vec_id for row in sorted(rows) if row.query_id == query_id]
        assert actual == [n for n in range(0, 18, 3) if n != query_id][:5]


def test_handles_edge_cases_and_empty_input(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0]),
        (3, [2.0, 0.0, 5.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]]
    df = create_embeddings_df(
        spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 4)]
    )
    df = with_conflicting_columns(df).withColumn("lists", df.vec_id)
    index = build_index(df)
    assert sorted(search(index, df.filter("vec_id NOT IN (2, 3)")).collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -1.0),
        (1, 1, 3, 4.0),
        (1, 2, 0, 2.0),
        (1, 3, 2, -2.0),
    ]
    empty_df = create_embeddings_df(spark, [])
    assert (
        search(index, empty_df).isEmpty()
        and search(build_index(empty_df), df).isEmpty()
    )


def test_extended_index_finds_new_vectors_with_larger_norms(spark):
    vectors = np.random.default_rng(7).normal(size=(3000, 12)).astype(np.float32)
    vectors[2000:] *= 1.3
    df = create_embeddings_df(spark, vectors)
    index = build_index(df.filter("vec_id < 2000"), 10, IndexSettings(list_size=30))
    extended = extend_index(index, df.filter("vec_id >= 2000"))
    actual = search(extended, df.filter("vec_id % 50 = 0"), 10).collect()
    scores = vectors.astype(np.float64) @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (q, n) for q in range(0, 3000, 50) for n in np.argsort(-scores[q])[:10].tolist()
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert {row.vec_id < 2000 for row in actual} == {True, False}
    with pytest.raises(ValueError, match="at most 12"):
        extend_index(index, create_embeddings_df(spark, np.ones((1, 13))))
