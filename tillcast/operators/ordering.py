"""Running aggregates and ranks over groups that are too large for one task.

A plain window sends a whole group to one task. Here a large table is range-partitioned into blocks
of roughly equal row count, regardless of its value distribution. The window runs within each block
and is combined with the aggregates of preceding blocks, held as one row per group and block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.limits import FILE_ROWS
from tillcast.sources.storage import materialize

BLOCK_COLUMN = "_block"


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, giving 0 for the first row."""
    return F.coalesce(F.sum(column).over(preceding_rows_window(window)), F.lit(0))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n_rows: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    least_blocks: int = 1,
) -> DataFrame:
    """Add running sums and maxima grouped by ``keys``, up to and including the current row.

    The approximate row count ``n_rows`` determines the number of blocks, with ``least_blocks`` as
    the minimum. ``order_by`` must have no ties. Keys and summed values must not be null. Maxima
    ignore nulls.
    """
    maxima = maxima or {}
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    df = df.withColumns({**sums, **maxima})

    def build_running_columns(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: agg_fn(name).over(window) for name, agg_fn in agg_fns.items()}

    n_blocks = max(-(-n_rows // FILE_ROWS.of(df.sparkSession)), least_blocks)
    if n_blocks <= 1:
        return df.withColumns(build_running_columns(*keys))

    # Range boundaries are sampled, so materialize the blocks to keep them stable when reused.
    partitioned = df.repartitionByRange(n_blocks, *keys, *order_by)
    blocks = materialize(
        partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()), "ranges"
    )
    preceding_blocks = preceding_rows_window(
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    )
    totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *[f(c).alias(c) for c, f in agg_fns.items()]
    )
    prefix_aggs = F.struct(
        *[f(c).over(preceding_blocks).alias(c) for c, f in agg_fns.items()]
    )
    prefix = F.col("_before")
    return (
        blocks.withColumns(build_running_columns(*keys, BLOCK_COLUMN))
        .join(
            totals.select(*keys, BLOCK_COLUMN, prefix_aggs.alias("_before")),
            [*keys, BLOCK_COLUMN],
        )
        .withColumns(
            {name: F.col(name) + F.coalesce(prefix[name], F.lit(0)) for name in sums}
        )
        .withColumns({name: F.greatest(name, prefix[name]) for name in maxima})
        .drop(BLOCK_COLUMN, "_before")
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_column: str,
    n_rows: int,
    least_blocks: int = 1,
) -> DataFrame:
    """Add a zero-based row number within each group. ``order_by`` must have no ties."""
    ones = {rank_column: F.lit(1).cast("long")}
    ranked = with_running_aggregates(
        df, keys, order_by, n_rows, ones, least_blocks=least_blocks
    )
    return ranked.withColumn(rank_column, F.col(rank_column) - 1)
