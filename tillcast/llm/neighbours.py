"""Approximate nearest neighbours by inner product, in balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample, and every task holds them as a graph. Each vector is
assigned to its nearest centroid's posting list, or replicated to several lists near a cluster
boundary. A query probes the lists whose centroids are within a multiple of the distance to its
nearest centroids. That ratio is calibrated for a target recall.

Posting lists are joined with their queries in tiles of bounded size. Oversized or frequently probed
lists are split, and every vector shard is paired with every query block, so that skew from
duplicate vectors cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.batches import group_batches_by_key
from tillcast.limits import Limit
from tillcast.llm.arrays import (
    counts_to_offsets,
    list_column,
    unpack_list_column,
    offsets_to_row_indices,
    ranges,
)
from tillcast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    iter_blocks,
    build_centroid_graph,
)
from tillcast.llm.frames import Columns, with_computed_columns, map_batches
from tillcast.parallel import spread
from tillcast.sources.storage import materialize

# Number of indexed vectors per tile. Each tile holds a quarter as many queries.
VECTORS_PER_TILE = Limit("spark.tillcast.llm.tileVectors", 2048)

MIN_SAMPLES_PER_LIST = 16
CALIBRATION_QUERIES = 256
ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """``list_size`` is the target size before replication. A larger sample allows more lists."""

    list_size: int = 256
    replicas: int = 8
    closure_ratio: float = 1.25
    least_probes: int = 8
    target_recall: float = 0.97
    sample_bytes: int = 32 << 20
    seed: int = 23


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding them to ``width``."""
    values, offsets = unpack_list_column(vectors)
    lengths = np.diff(offsets)
    if (lengths == width).all():
        return values.to_numpy().astype(np.float64).reshape(-1, width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[offsets_to_row_indices(offsets), ranges(0, lengths)] = values.to_numpy()
    return matrix[:, :width]


def _project_to_sphere(matrix: np.ndarray, max_norm: float = 1e-300) -> np.ndarray:
    """Add a coordinate so that the largest inner product becomes the smallest distance.

    Indexed vectors are scaled by the ``max_norm`` that the index was fitted with. Queries, and
    vectors added later with a larger norm, are each scaled by their own norm.
    """
    scale = np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), max_norm)
    extra_coordinate = np.sqrt(np.maximum(1 - ((matrix / scale) ** 2).sum(axis=1), 0))
    return np.column_stack([matrix / scale, extra_coordinate]).astype(np.float32)


@dataclass(frozen=True)
class Router:
    """Map vectors to the posting lists that store them, and queries to the lists they probe."""

    graph: CentroidGraph
    width: int
    longest: float
    probe_ratio: float
    settings: IndexSettings

    def homes(self, vectors: pa.Array) -> Columns:
        points = _project_to_sphere(_to_matrix(vectors, self.width), self.longest)
        list_ids = self.graph.homes(
            points, self.settings.replicas, self.settings.closure_ratio
        )
        return [
            list_column(
                counts_to_offsets((list_ids >= 0).sum(axis=1)), list_ids[list_ids >= 0]
            )
        ]

    def probes(self, vectors: pa.Array) -> Columns:
        points = _project_to_sphere(_to_matrix(vectors, self.width))
        hits = self.graph.search(points, self.settings.least_probes, self.probe_ratio)
        return [list_column(counts_to_offsets(np.bincount(hits.point)), hits.centroid)]


@dataclass(frozen=True)
class VectorIndex:
    """``vectors`` is a materialized table of ``vec_id``, ``embedding`` and assigned ``lists``."""

    router: Router
    vectors: DataFrame


def _calibrate_probe_ratio(
    graph: CentroidGraph, points: np.ndarray, k: int, settings: IndexSettings
) -> float:
    """Return the smallest probe ratio at which sample queries reach the target recall."""
    required_ratios = []
    for row in range(0, len(points), -(-len(points) // CALIBRATION_QUERIES)):
        query = _project_to_sphere(points[[row], :-1].astype(np.float64))[0]
        nearest = np.argpartition(-(points @ query), min(k, len(points) - 1))[: k + 1]
        list_ids = graph.homes(
            points[nearest], settings.replicas, settings.closure_ratio
        )
        distances = np.maximum(2 - 2 * graph.centroids @ query, 1e-6)
        always_probed = np.argsort(distances)[: settings.least_probes]
        ratios = distances / distances[always_probed].mean()
        ratios[always_probed] = 1
        required_ratios.append(
            np.where(list_ids >= 0, ratios[list_ids], np.inf).min(axis=1)
        )
    return float(
        np.quantile(
            np.concatenate(required_ratios), settings.target_recall, method="higher"
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _route_vectors(vectors: DataFrame, route: Callable, width: int) -> DataFrame:
    inputs = [F.col("embedding")]
    added_schema = "lists array<bigint>"
    chunk_size = ROUTING_BATCH_SIZE * width
    routed = with_computed_columns(
        spread(vectors), inputs, route, added_schema, vectors.columns, chunk_size
    )
    return materialize(routed, "routed")


def build_index(
    vectors: DataFrame, k: int = 20, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding``, tuned for about ``k`` neighbours per query.

    Rows with a null id are excluded, as are vectors that are null, all zeros, or contain a null or
    non-finite value. Short vectors are zero-padded.
    """
    vectors = _filter_valid_vectors(vectors)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    count, width, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    width, max_norm = width or 1, max_norm or 1.0
    sample_df = vectors.orderBy(F.xxhash64("vec_id")).limit(
        settings.sample_bytes // (8 * width) + 1
    )
    sample = (
        _to_matrix(sample_df.toArrow()["embedding"].combine_chunks(), width)
        if count
        else np.eye(1)
    )
    points = np.unique(_project_to_sphere(sample, max_norm), axis=0)

    rng = np.random.default_rng(settings.seed)
    n_lists = max(
        1, min(count // settings.list_size, len(points) // MIN_SAMPLES_PER_LIST)
    )
    graph = build_centroid_graph(fit_balanced_centroids(points, n_lists, rng), rng)
    router = Router(
        graph,
        width,
        max_norm,
        _calibrate_probe_ratio(graph, points, k, settings),
        settings,
    )
    return VectorIndex(router, _route_vectors(vectors, router.homes, width))


def extend_index(index: VectorIndex, vectors: DataFrame) -> VectorIndex:
    """Return the index with ``vectors`` added to its existing lists, without reading earlier rows.

    Rows are filtered as in :func:`build_index`. A vector with more dimensions than the index raises
    ``ValueError``. Use :func:`measure_recall` to detect drift from the fitted vectors.
    """
    router = index.router
    vectors = _filter_valid_vectors(vectors)
    if not vectors.filter(F.size("embedding") > router.width).isEmpty():
        raise ValueError(
            f"the index takes vectors of at most {router.width} components"
        )
    new_vectors = _route_vectors(vectors, router.homes, router.width)
    return VectorIndex(router, index.vectors.unionByName(new_vectors))


def _top_k_per_group(
    group: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return group, 1-based rank, id and score arrays for each group's top ``k`` distinct ids."""
    order = np.lexsort([-scores, ids, group])
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort([-scores[order], group[order]])]
    rank = ranges(1, np.bincount(group[order]))
    order = order[rank <= k]
    return group[order], rank[rank <= k], ids[order], scores[order]


def _select_candidates(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, width: int, k: int
) -> Columns:
    """Select candidates with one matrix multiplication, then rescore each pair.

    Rounding in the matrix product depends on a vector's position, which would break ties
    arbitrarily.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    left = _to_matrix(queries["embedding"], width)
    right = _to_matrix(vectors["embedding"], width)
    approx_scores = left @ right.T
    is_not_self = query_ids[:, None] != ids
    n_candidates = min(k + 1 + len(ids) - len(np.unique(ids)), len(ids))
    tolerance = (
        1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
    )
    min_scores = (
        np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates] - tolerance
    )
    query_idx, vector_idx = np.nonzero(
        is_not_self & (approx_scores >= min_scores[:, None])
    )
    pairs = zip(iter_blocks(query_idx), iter_blocks(vector_idx))
    scores = np.concatenate([[], *((left[q] * right[v]).sum(axis=1) for q, v in pairs)])
    query_idx, _, ids, scores = _top_k_per_group(query_idx, ids[vector_idx], scores, k)
    offsets = np.searchsorted(query_idx, np.arange(len(query_ids) + 1))
    return query_ids, list_column(offsets, ids), list_column(offsets, scores)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[Columns]:
    for tile_batches in group_batches_by_key(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        is_query = tile["asks"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            yield _select_candidates(
                tile.filter(is_query), tile.filter(~is_query), width, k
            )


def _merge_candidates(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    for query_batches in group_batches_by_key(batches, "query_id"):
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for batch in query_batches:
            ids = np.append(ids, batch["ids"].flatten())
            scores = np.append(scores, batch["scores"].flatten())
            _, rank, ids, scores = _top_k_per_group(np.zeros_like(ids), ids, scores, k)
        yield np.full(len(ids), batch["query_id"][0].as_py()), rank, ids, scores


def _search_shared_lists(
    vectors: DataFrame, queries: DataFrame, width: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` among the vectors that share one of its posting ``lists``."""
    vectors_per_tile = VECTORS_PER_TILE.of(vectors.sparkSession)
    is_query = F.col("asks")
    row_hash = F.xxhash64("vec_id", "list_id")
    vectors = vectors.withColumn("asks", F.lit(False))
    queries = queries.withColumn("asks", F.lit(True))
    rows = vectors.unionByName(queries).withColumn("list_id", F.explode("lists"))
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    split_counts = rows.groupBy("list_id").agg(
        F.ceil(F.count_if(~is_query) / vectors_per_tile).alias("n_shards"),
        F.ceil(4 * F.count_if(is_query) / vectors_per_tile).alias("n_blocks"),
    )
    rows = rows.join(
        F.broadcast(split_counts.filter("n_shards > 0 AND n_blocks > 0")), "list_id"
    )
    n_partners = F.when(is_query, F.col("n_shards")).otherwise(F.col("n_blocks"))
    rows = rows.withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    tile = F.when(
        is_query, F.xxhash64("list_id", "partner", F.pmod(row_hash, "n_blocks"))
    )
    tile = tile.otherwise(
        F.xxhash64("list_id", F.pmod(row_hash, "n_shards"), "partner")
    )

    tiles = rows.select(tile.alias("tile"), is_query, "vec_id", "embedding")
    candidates = map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        partial(_search_tiles, width=width, k=k),
        "query_id bigint, ids array<bigint>, scores array<double>",
    )
    return map_batches(
        candidates.repartition("query_id").sortWithinPartitions("query_id"),
        partial(_merge_candidates, k=k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours found per query.

    ``score`` is the double-precision inner product of the original vectors, with ties broken by the
    smaller id. A query never matches its own id, and invalid queries return no rows. Duplicate ids
    on either side are merged, keeping the highest score.
    """
    router = index.router
    routed_queries = _route_vectors(
        _filter_valid_vectors(queries), router.probes, router.width
    )
    return _search_shared_lists(index.vectors, routed_queries, router.width, k)


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 20, n_queries: int = 500
) -> float:
    """Measure recall@k against a brute-force search on a sample of queries."""
    sample = (
        _filter_valid_vectors(queries).orderBy(F.xxhash64("vec_id")).limit(n_queries)
    )
    sample = materialize(sample, "queries")
    single_list_dfs = (
        df.withColumn("lists", F.array(F.lit(0))) for df in (index.vectors, sample)
    )
    ground_truth = _search_shared_lists(*single_list_dfs, index.router.width, k).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(search(index, sample, k), ground_truth.columns, "left")
    n_found, n_true = joined.agg(F.count("rank"), F.count("*")).first()
    return n_found / n_true if n_true else 1.0
