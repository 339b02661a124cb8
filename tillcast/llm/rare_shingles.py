"""Generate candidate groups for a set similarity join from each set's rarest shingles.

This is prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008), which prunes most dissimilar
pairs with no false negatives. Sort all shingles by ascending frequency. Suppose the first shingle
that two sets share has zero-based rank ``p`` in the set of size ``n`` and ``q`` in the other. Their
Jaccard similarity is then at most ``(n - p) / (n + q)``. A set is assigned to a shingle's group only
if that bound meets the threshold for the minimum ``q`` of any set. Boilerplate shingles sort last,
so they group only sets that could still meet the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.frames import broadcast_if_small
from tillcast.sources.storage import materialize


def group_by_rare_shingles(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return candidate group memberships as distinct ``(group, node)`` pairs with their ``rank``.

    Any two sets with a Jaccard similarity of at least ``threshold_percent`` share a group.
    ``sets`` has a unique ``set_id``, its ``node``, and an array of distinct ``shingles``. The
    ``rank`` counts a member's shingles that are rarer than the group's. Empty sets get no group.
    """

    def can_meet_threshold(other_rank: Column | int) -> Column:
        size = F.col("size")
        return 100 * (size - F.col("rank")) >= threshold_percent * (size + other_rank)

    exploded = sets.selectExpr(
        "set_id", "node", "bigint(size(shingles)) AS size", "explode(shingles) AS group"
    )
    shared_counts = materialize(
        exploded.groupBy("group").count().filter("count > 1"), "shared-shingles"
    )
    # Count down from the most frequent shingle so ranks stay correct with singletons filtered out.
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "group")
    ranked = exploded.join(broadcast_if_small(shared_counts), "group").select(
        "group",
        "node",
        "size",
        (F.col("size") - F.row_number().over(frequency_window)).alias("rank"),
    )
    prefixes = materialize(ranked.filter(can_meet_threshold(0)), "rarest-shingles")
    min_ranks = materialize(
        prefixes.groupBy("group").agg(F.min("rank").alias("least")), "least-ranks"
    )
    members = prefixes.join(broadcast_if_small(min_ranks), "group").filter(
        can_meet_threshold(F.col("least"))
    )
    return members.groupBy("group", "node").agg(F.min("rank").alias("rank"))
