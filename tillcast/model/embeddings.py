"""Extract learned embeddings for examples, for inspection or as input to other models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SET_COLUMN
from tillcast.functions.ids import id_or_unknown
from tillcast.model.arithmetic import Batch, Tensors, embed, pool_embeddings
from tillcast.model.arrays import to_lists
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.model.spec import POOLING_MODES
from tillcast.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join
from tillcast.parallel import spread


def lookup_category_embeddings(
    df: DataFrame, checkpoint: Checkpoint, keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, ``feature``, ``row_no`` and ``vec`` per input row and category feature."""
    categories = checkpoint.network.categories
    lookup_keys = [
        F.struct(
            F.lit(f.name).alias("feature"),
            id_or_unknown(f.name, f.size - 1).alias("row_no"),
        )
        for f in categories
    ]
    embeddings_df = checkpoint.vectors(["vec"], [f.name for f in categories])
    joined_df = lookup_join(
        df.select(*keep, F.inline(F.array(*lookup_keys))),
        embeddings_df.select(F.col("tensor").alias("feature"), "row_no", "vec"),
        "feature",
        "row_no",
        table_bytes=sum(
            f.size * (ROW_OVERHEAD_BYTES + 8 * f.width) for f in categories
        ),
    )
    return joined_df.select(*keep, "feature", "row_no", "vec")


def pool_set_embeddings(
    df: DataFrame,
    checkpoint: Checkpoint,
    keep: Sequence[str],
    feature: str = SET_COLUMN,
    modes: Sequence[str] = POOLING_MODES,
) -> DataFrame:
    """Pool a set feature's embeddings into one ``<mode>_vec`` column for each of ``modes``."""
    set_feature = {f.name: f for f in checkpoint.network.sets}[feature]
    variants = [replace(set_feature, pooling=mode) for mode in modes]
    subnetwork = replace(
        checkpoint.network, categories=(), sets=(set_feature,), numbers=()
    )

    def pool_batch(weights: Tensors, batch: Batch) -> dict:
        table, ids = weights[feature], batch.ids[feature]
        return {
            f"{f.pooling}_vec": to_lists(pool_embeddings(f, table, ids))
            for f in variants
        }

    scorer = Scorer(replace(checkpoint, network=subnetwork), with_layers=False)
    output_schema = ", ".join(f"{mode}_vec array<double>" for mode in modes)
    return scorer.apply(spread(df), keep, output_schema, pool_batch)


def build_network_inputs(
    examples: DataFrame, checkpoint: Checkpoint, keep: Sequence[str]
) -> DataFrame:
    """Build the first layer's ``inputs``: category embeddings, pooled sets, then numeric values."""
    network = checkpoint.network
    return Scorer(checkpoint, with_layers=False).apply(
        spread(examples),
        keep,
        "inputs array<double>",
        lambda weights, batch: {"inputs": to_lists(embed(network, weights, batch))},
    )
