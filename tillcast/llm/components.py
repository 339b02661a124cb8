"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.limits import Limit
from tillcast.llm.frames import Columns, map_batches
from tillcast.sources.storage import materialize

# Distributed contraction runs until at most this many edges remain. A single task does the rest.
MAX_EDGES_PER_TASK = Limit("spark.tillcast.llm.taskLinks", 500_000)


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    yield nodes, nodes[roots]


def connected_components(edges_df: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its ``component``, the smallest reachable node.

    Each level contracts nodes that select the same neighbor by random priority, removing a constant
    fraction of the nodes. High-degree nodes need only a partial aggregation and a join whose
    skewed partitions Spark can split.
    """
    edges_df = materialize(
        edges_df.select("a", "b").filter("a <> b").distinct(), "links"
    )
    if edges_df.count() <= MAX_EDGES_PER_TASK.of(edges_df.sparkSession):
        components_df = map_batches(
            edges_df.coalesce(1),
            _compute_local_components,
            "node bigint, component bigint",
        )
        return materialize(components_df, "components")

    min_endpoint = F.least(
        *(F.struct(F.xxhash64(e, F.lit(level)), F.col(e).alias("id")) for e in "ab")
    )
    parents_df = materialize(
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("end")
        )
        .groupBy("node")
        .agg(F.min("end")["id"].alias("pick")),
        "picks",
    )
    for endpoint in "ab":
        edges_df = edges_df.join(
            parents_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = edges_df.drop(endpoint).withColumnRenamed("pick", endpoint)
    parent_roots_df = connected_components(edges_df, level + 1).toDF("pick", "root")
    roots_df = parents_df.join(parent_roots_df, "pick", "left").selectExpr(
        "node", "coalesce(root, pick) AS root"
    )
    min_nodes_df = roots_df.groupBy("root").agg(F.min("node").alias("component"))
    components_df = roots_df.join(materialize(min_nodes_df, "roots"), "root").select(
        "node", "component"
    )
    return materialize(components_df, "components")
