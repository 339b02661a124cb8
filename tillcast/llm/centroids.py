"""The in-memory part of a vector index: balanced centroids and their nearest-neighbor graph.

All points are L2-normalized, and all distances are squared Euclidean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import distinct, ranges, find_run_offsets

LLOYD_ITERATIONS = 5
NEAR_LINKS, RANDOM_LINKS = 16, 3
POINTS_PER_BLOCK = 512


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=-1, keepdims=True), 1e-30)


def iter_blocks(
    rows: np.ndarray, block_size: int = POINTS_PER_BLOCK
) -> Iterator[np.ndarray]:
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _bisect(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Find centroids by recursive 2-means, sizing each side in proportion to its cluster count."""
    if n_clusters == 1:
        # Use the median: outliers could pull the mean out of a dense region, whose points would
        # then be assigned to other centroids.
        return [np.median(points, axis=0)]
    n_left = n_clusters // 2
    split_idx = len(points) * n_left // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(6):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, n_left, rng) + _bisect(right, n_clusters - n_left, rng)


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids for approximately ``n_clusters`` equal-sized clusters.

    Lloyd iterations refine the boundaries from hierarchical bisection. After each iteration,
    oversized clusters are split evenly and undersized clusters are dropped.
    """
    target_size, clusters = len(points) / n_clusters, [points]
    for iteration in range(LLOYD_ITERATIONS + 1):
        groups = (
            _bisect(cluster, max(round(len(cluster) / target_size), 1), rng)
            for cluster in clusters
        )
        centroids = _l2_normalize(
            np.stack([centroid for group in groups for centroid in group])
        )
        if iteration < LLOYD_ITERATIONS:
            clusters = [
                c
                for c in _group_by_nearest_centroid(centroids, points)
                if len(c) > target_size / 4
            ]
    return centroids


def _group_by_nearest_centroid(
    centroids: np.ndarray, points: np.ndarray
) -> list[np.ndarray]:
    nearest = np.concatenate(
        [(block @ centroids.T).argmax(axis=1) for block in iter_blocks(points)]
    )
    order = np.argsort(nearest, kind="stable")
    return np.split(points[order], find_run_offsets(nearest[order])[1:-1])


class CentroidMatches(NamedTuple):
    """Nearest-centroid search results, sorted by point and then by zero-based ``rank``."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray
    rank: np.ndarray


@dataclass(frozen=True)
class CentroidGraph:
    """A search graph over centroids, where ``links[i]`` is the adjacency list of centroid ``i``."""

    centroids: np.ndarray
    links: np.ndarray

    def _distances(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        dot_products = [
            np.einsum(
                "ij,ij->i", points.take(p, axis=0), self.centroids.take(c, axis=0)
            )
            for p, c in zip(
                iter_blocks(point_ids, 2048), iter_blocks(centroid_ids, 2048)
            )
        ]
        return np.maximum(2 - 2 * np.concatenate(dot_products), 0)

    def search(
        self, points: np.ndarray, beam_width: int, ratio: float = 0.0
    ) -> CentroidMatches:
        """Find each point's ``beam_width`` nearest centroids by beam search.

        Centroids within ``ratio`` times the beam's mean distance are also returned. All points are
        searched as one batch. Each iteration expands the centroids newly added to a point's
        results, until no more are added.
        """
        n_nodes = len(self.centroids)
        visited = np.zeros(len(points) * n_nodes, bool)
        entry_nodes = np.arange(0, n_nodes, math.isqrt(n_nodes))
        frontier = (np.arange(len(points))[:, None] * n_nodes + entry_nodes).ravel()
        pairs = frontier[:0]
        distances = np.zeros(0, np.float32)
        while len(frontier):
            visited[frontier], n_previous = True, len(pairs)
            distances = np.append(
                distances, self._distances(points, *np.divmod(frontier, n_nodes))
            )
            pairs = np.append(pairs, frontier)
            order = np.argsort(
                pairs // n_nodes << 32 | distances.view(np.uint32), kind="stable"
            )
            rank = ranges(0, np.bincount(pairs // n_nodes))
            point_ids = pairs[order] // n_nodes
            in_beam = rank < beam_width
            mean_distance = np.bincount(
                point_ids, distances[order] * in_beam
            ) / np.bincount(point_ids, in_beam)
            keep_mask = in_beam | (distances[order] <= ratio * mean_distance[point_ids])
            order, rank = order[keep_mask], rank[keep_mask]
            pairs, distances = pairs[order], distances[order]
            point_ids, centroid_ids = np.divmod(pairs[order >= n_previous], n_nodes)
            neighbors = (
                point_ids[:, None] * n_nodes + self.links[centroid_ids]
            ).ravel()
            frontier = distinct(neighbors[~visited[neighbors]])
        return CentroidMatches(*np.divmod(pairs, n_nodes), distances, rank)

    def homes(self, points: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Assign each point to posting lists, nearest first, with -1 for unused slots.

        Boundary points are replicated to centroids within ``ratio`` times the nearest distance. A
        candidate is pruned if it is closer to an already selected centroid than to the point,
        since a query would probe both lists anyway.
        """
        matches = self.search(points, replicas)
        assignments = matches.centroid[matches.rank < replicas].reshape(len(points), -1)
        distances = matches.distance[matches.rank < replicas].reshape(assignments.shape)
        candidates = self.centroids[assignments]
        pairwise_distances = 2 - 2 * candidates @ candidates.swapaxes(1, 2)
        for i in range(1, assignments.shape[1]):
            is_redundant = (
                (assignments[:, :i] >= 0)
                & (pairwise_distances[:, i, :i] < distances[:, [i]])
            ).any(axis=1)
            assignments[
                is_redundant | (distances[:, i] > ratio * distances[:, 0]), i
            ] = -1
        return assignments


def build_centroid_graph(
    centroids: np.ndarray, rng: np.random.Generator
) -> CentroidGraph:
    """Link each centroid to its nearest neighbors, random centroids and its successor in a ring."""
    n_nodes = len(centroids)
    n_nearest = min(NEAR_LINKS + 1, n_nodes)
    partitioned = (
        np.argpartition(-block @ centroids.T, n_nearest - 1)
        for block in iter_blocks(centroids)
    )
    nearest_links = np.vstack(
        [indices[:, :n_nearest].copy() for indices in partitioned]
    )
    random_links = rng.integers(n_nodes, size=(n_nodes, RANDOM_LINKS))
    return CentroidGraph(
        centroids,
        np.column_stack(
            [nearest_links, random_links, (np.arange(n_nodes) + 1) % n_nodes]
        ),
    )
