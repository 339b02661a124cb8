"""Read and write named checkpoints in a single table, the interchange format for models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.model.checkpoint import STATE_FIELDS, Checkpoint
from tillcast.model.spec import Network
from tillcast.sources.storage import exists, replace_table
from tillcast.sources.tables import MODEL_WEIGHTS

BEST, LAST = "best", "last"


def _infer_network_dimensions(
    network: Network, name: str, tensor_stats: list[Row]
) -> Network:
    """Infer the dimensions of ``network`` from the stored tensors, raising on any mismatch."""
    stats_by_tensor = {row.tensor: row for row in tensor_stats}
    missing = [tensor for tensor in network.shapes() if tensor not in stats_by_tensor]
    if missing:
        raise ValueError(f"checkpoint {name!r} lacks the tensors {', '.join(missing)}")
    row_counts = {tensor: row.n_rows for tensor, row in stats_by_tensor.items()}
    sized_network = network.sized(
        row_counts, row_counts[f"{network.layers[-1].name}_weight"]
    )
    for tensor, row in stats_by_tensor.items():
        n_rows, width = sized_network.shapes().get(tensor, (0, 0))
        actual = (row.n_rows, row.first_row, row.last_row, row.narrowest, row.widest)
        if actual != (n_rows, 0, n_rows - 1, width, width):
            raise ValueError(
                f"checkpoint {name!r} does not fit the network: {tensor} should have {n_rows} rows "
                f"of {width}, but has {row.n_rows} rows, numbered {row.first_row} to "
                f"{row.last_row}, of {row.narrowest} to {row.widest}"
            )
    return sized_network


def read_checkpoints(
    spark: SparkSession, path: str, *names: str
) -> dict[str, Checkpoint]:
    """Read the named checkpoints from the table at ``path``, or all if no names are given."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no checkpoints at {path}")
    checkpoints = extract_checkpoints(MODEL_WEIGHTS.read(spark, path), *names)
    for name in names:
        if name not in checkpoints:
            raise FileNotFoundError(f"no checkpoint {name!r} at {path}")
    return checkpoints


def extract_checkpoints(
    df: DataFrame, *names: str, network: Network = Network()
) -> dict[str, Checkpoint]:
    """Extract the named checkpoints that exist in ``df``, or all if no names are given.

    Each is validated against its stored network spec, falling back to ``network`` if it has none.
    """
    network_aggs = (
        [F.max("network").alias("network")] if "network" in df.columns else []
    )

    def resolve_network(row: Row) -> Network:
        return (
            Network.from_dict(json.loads(row.network))
            if network_aggs and row.network
            else network
        )

    selected_df = df.filter(F.col("checkpoint_name").isin(*names)) if names else df
    stats_df = selected_df.groupBy("checkpoint_name", "tensor").agg(
        F.count("*").alias("n_rows"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
        F.min(F.array_size("vec")).alias("narrowest"),
        F.max(F.array_size("vec")).alias("widest"),
        F.max("epochs_done").alias("epochs_done"),
        F.max("updates_done").alias("updates_done"),
        *network_aggs,
    )
    stats_by_checkpoint: dict[str, list[Row]] = {}
    for row in stats_df.collect():
        stats_by_checkpoint.setdefault(row.checkpoint_name, []).append(row)
    return {
        name: Checkpoint(
            _infer_network_dimensions(
                resolve_network(tensor_stats[0]), name, tensor_stats
            ),
            df.filter(F.col("checkpoint_name") == name).select(
                "tensor", "row_no", *STATE_FIELDS
            ),
            tensor_stats[0].epochs_done,
            tensor_stats[0].updates_done,
        )
        for name, tensor_stats in sorted(stats_by_checkpoint.items())
    }


def write_checkpoints(checkpoints: Mapping[str, Checkpoint], path: str) -> DataFrame:
    """Write checkpoints with their optimiser state and progress, and return the stored table.

    The first row of each tensor holds the ``network`` spec as JSON.
    """
    checkpoint_dfs = [
        checkpoint.vectors().select(
            F.lit(name).alias("checkpoint_name"),
            "*",
            F.lit(checkpoint.epochs_done).alias("epochs_done"),
            F.lit(checkpoint.updates_done).cast("long").alias("updates_done"),
            F.when(
                F.col("row_no") == 0, json.dumps(checkpoint.network.to_dict())
            ).alias("network"),
        )
        for name, checkpoint in checkpoints.items()
    ]
    stored_df = replace_table(
        reduce(DataFrame.unionByName, checkpoint_dfs), path, "checkpoint_name"
    )
    return stored_df.select(*MODEL_WEIGHTS.columns, "network")
