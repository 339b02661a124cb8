"""Find connected components of matching nodes in groups of any size, without materializing pairs.

Each group is split into blocks of bounded weight. The first pass compares nodes within each block
and with the group's leader, which connects a group of near-duplicates in linear time. The second
pass compares only unmatched members (those outside the group's main component) with the rest, one
tile per pair of blocks. No match is lost, and tasks emit only edges that merge two components.

The tile count is quadratic in a group's unmatched members. Skewed groups with many of them, such
as pages from one template, are therefore first split into finer groups that preserve all matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.batches import group_batches_by_key
from tillcast.limits import Limit
from tillcast.llm.components import connected_components
from tillcast.llm.frames import Columns, broadcast_if_small, map_batches
from tillcast.sources.storage import materialize

# Takes member payloads and returns a predicate for which of the ``candidates`` match member ``i``.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# Maps a materialized ``node`` table to distinct ``(group, node)`` rows in which any two matching
# nodes share a group. The member with the lowest ``rank`` is the most likely to match the others.
Regroup = Callable[[DataFrame], DataFrame]

# A group with more blocks of unmatched members than this is considered skewed.
MAX_UNMATCHED_BLOCKS = Limit("spark.tillcast.llm.strayBlocks", 16)

EDGES_PER_BATCH = 65_536


def _find_spanning_edges(
    tile: pa.RecordBatch, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components, comparing each probe with later, unconnected targets."""
    matches = matcher(tile["payload"])
    components = tile["component"].to_numpy().copy()
    is_probe, is_target = (
        tile[c].to_numpy(zero_copy_only=False) for c in ("probe", "target")
    )
    for i in np.flatnonzero(is_probe[:-1]).tolist():
        current, later = components[i], slice(i + 1, None)
        candidates = (
            i + 1 + np.flatnonzero(is_target[later] & (components[later] != current))
        )
        if len(candidates) and len(
            matched := components[candidates[matches(i, candidates)]]
        ):
            components[np.isin(components, matched)] = current
            yield from ((current, other) for other in set(matched.tolist()))


def _compare_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edges = []
        for tile in group_batches_by_key(batches, "tile"):
            edges += _find_spanning_edges(pa.concat_batches(list(tile)), matcher)
            if len(edges) >= EDGES_PER_BATCH:
                yield np.array(edges, np.int64).T
                edges = []
        yield np.array(edges, np.int64).reshape(-1, 2).T

    tiles = payloads.join(broadcast_if_small(materialize(assignments, "seats")), "node")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "target", "node"
    )
    return map_batches(sorted_tiles, find_edges, "a bigint, b bigint")


def _select_group_leaders(
    members: DataFrame, block_weight: int, *order_by: str
) -> DataFrame:
    """Return each group's ``leader`` (first by ``order_by`` and node), block count and ``load``."""
    groups = members.groupBy("group").agg(
        (
            F.min(F.struct(*order_by, "node"))["node"] if order_by else F.min("node")
        ).alias("leader"),
        F.sum("weight").alias("load"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    # Deduplicate groups with identical members.
    groups = groups.groupBy("leader", "load", "roster").agg(
        F.min("group").alias("group")
    )
    groups = groups.withColumn("n_blocks", F.ceil(F.col("load") / block_weight))
    return materialize(groups.drop("roster"), "groups")


def _assign_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, and replicate the leader to every block."""
    blocks = F.when(
        F.col("node") == F.col("leader"), F.expr("sequence(0L, n_blocks - 1)")
    )
    blocks = blocks.otherwise(F.array(F.pmod(F.xxhash64("node", "group"), "n_blocks")))
    assigned = members.join(groups, "group").withColumn("block", F.explode(blocks))
    return assigned.selectExpr(
        "xxhash64(group, block) AS tile",
        "node",
        "node AS component",
        "true probe",
        "true target",
    )


class _UnresolvedGroups(NamedTuple):
    """The ``groups`` with unmatched nodes, and their ``members`` labelled by ``component``."""

    members: DataFrame
    groups: DataFrame


def _find_unresolved_groups(
    members: DataFrame, leaders: DataFrame, components: DataFrame, block_weight: int
) -> _UnresolvedGroups:
    """Return the groups left unresolved by the first pass, with the ``load`` of their tiles."""
    labelled = members.join(leaders.filter("n_blocks > 1"), "group", "left_semi")
    labelled = labelled.select("group", "node", "weight").join(
        components, "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node")), "placed"
    )
    weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight") / block_weight).alias("n_main"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_stray"),
    )
    load = F.expr("double(n_stray) * (n_stray + 2 * n_main)") * block_weight
    return _UnresolvedGroups(
        labelled,
        materialize(groups.filter("n_stray > 0").withColumn("load", load), "open"),
    )


def _assign_unmatched_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each unmatched block with every block in its group."""
    is_unmatched = F.col("component") != F.col("main")
    node_hash = F.xxhash64("node", "group")
    n_unmatched = F.col("n_stray")
    n_main = F.col("n_main")
    block = F.when(is_unmatched, F.pmod(node_hash, n_unmatched)).otherwise(
        n_unmatched + F.pmod(node_hash, n_main)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_unmatched, n_unmatched + n_main).otherwise(n_unmatched) - 1
    )
    assigned = members.join(groups, "group").withColumn("block", block)
    return assigned.withColumn("partner", F.explode(partners)).selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "node",
        "component",
        "block <= partner AS probe",
        "block >= partner AS target",
    )


def _estimate_shuffle_weight(groups: DataFrame) -> float:
    """Estimate the total weight shuffled by assigning these groups to tiles."""
    return groups.agg(F.sum("load")).first()[0] or 0


def _refine_groups(skewed: _UnresolvedGroups, regroup: Regroup) -> DataFrame:
    """Split skewed groups into finer ones, dropping any whose members are all already connected."""
    nodes = (
        skewed.members.join(skewed.groups, "group", "left_semi")
        .drop("group")
        .distinct()
    )
    nodes = materialize(nodes, "crowd")
    refined = materialize(
        regroup(nodes.select("node")).join(nodes, "node"), "regrouped"
    )
    group_flags = refined.groupBy("group").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return materialize(
        refined.join(group_flags.filter("mixed"), "group", "left_semi"), "finer"
    )


def find_match_components(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int,
    regroup: Regroup,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that matches another in a shared group.

    ``members`` is a materialized table of distinct ``(group, node, weight)`` rows. ``payloads``
    holds the ``payload`` that ``matcher`` compares for each ``node``. Skewed groups are replaced by
    the output of ``regroup`` when that lowers the estimated shuffle weight.
    """

    def merge_components(existing: DataFrame, assignments: DataFrame) -> DataFrame:
        return connected_components(
            existing.toDF("a", "b").union(
                _compare_tiles(assignments, payloads, matcher)
            )
        )

    leaders = _select_group_leaders(members, block_weight)
    components = connected_components(
        _compare_tiles(_assign_blocks(members, leaders), payloads, matcher)
    )
    if leaders.filter("n_blocks > 1").isEmpty():
        return components

    unresolved = _find_unresolved_groups(members, leaders, components, block_weight)
    is_skewed = F.col("n_stray") > MAX_UNMATCHED_BLOCKS.of(members.sparkSession)
    skewed = unresolved._replace(groups=unresolved.groups.filter(is_skewed))
    if skewed_load := _estimate_shuffle_weight(skewed.groups):
        members = _refine_groups(skewed, regroup)
        leaders = _select_group_leaders(members, block_weight, "rank")
        if _estimate_shuffle_weight(leaders) < skewed_load:
            components = merge_components(components, _assign_blocks(members, leaders))
            refined = _find_unresolved_groups(
                members, leaders, components, block_weight
            )
            if _estimate_shuffle_weight(refined.groups) < skewed_load:
                groups = unresolved.groups.filter(~is_skewed).unionByName(
                    refined.groups
                )
                unresolved = _UnresolvedGroups(
                    unresolved.members.unionByName(refined.members), groups
                )
    return (
        components
        if unresolved.groups.isEmpty()
        else merge_components(components, _assign_unmatched_tiles(*unresolved))
    )
