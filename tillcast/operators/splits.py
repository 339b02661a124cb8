"""Train, validation and test splits."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SEED, SPLIT_WEIGHTS, SPLITS, TRAIN
from tillcast.functions.draws import hash_uniform
from tillcast.functions.integers import int_div


def assign_splits(
    df: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str = "idx",
) -> DataFrame:
    """Assign each row a ``split`` with probability proportional to ``weights``.

    The assignment depends only on ``key`` and ``seed``, so an example keeps its split when the
    table is reordered, grows, or arrives as a stream.
    """
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"split weights must not be negative or all zero: {dict(weights)}"
        )
    key_hash = hash_uniform("split", seed, key)
    bounds = list(accumulate(weights.values()))
    cases = [
        F.when(key_hash < bound / bounds[-1], name)
        for name, bound in zip(weights, bounds)
    ]
    return df.withColumn("split", F.coalesce(*cases))


def one_pass(examples: DataFrame, split: str = TRAIN, epoch: int = 0) -> DataFrame:
    """Filter to one split and epoch. The defaults return each training example once."""
    return examples.filter((F.col("split") == split) & (F.col("epoch") == epoch))


def filter_first_epoch(examples: DataFrame) -> DataFrame:
    """Keep epoch 0 of every split, dropping the reshuffled copies for later epochs."""
    return examples.filter(F.col("epoch") == 0)


def split_sizes(examples: DataFrame, batch_size: int) -> DataFrame:
    """Compute the row count, steps per pass and share of each split, including empty splits."""
    counts = filter_first_epoch(examples).agg(
        *[F.count_if(F.col("split") == split).alias(split) for split in SPLITS]
    )
    with_total = counts.withColumn("total", sum(F.col(split) for split in SPLITS))
    return with_total.unpivot("total", list(SPLITS), "split", "n_rows").select(
        "split",
        "n_rows",
        int_div(F.col("n_rows"), batch_size).alias("n_steps"),
        F.try_divide("n_rows", "total").alias("share"),
    )
