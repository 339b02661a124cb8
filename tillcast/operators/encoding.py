"""Encode examples as fixed-shape model inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    CATEGORY_COLUMNS,
    SET_COLUMN,
    SET_MAX_ITEMS,
    SET_PADDED_LENGTH,
    TRAIN,
)
from tillcast.functions.ids import is_known, id_or_unknown, padded_set, set_length
from tillcast.operators.batching import Schedule, stack_batches, within_budget


def pad_sets(
    df: DataFrame,
    n_classes: int,
    kept: int = SET_MAX_ITEMS,
    padded: int = SET_PADDED_LENGTH,
) -> DataFrame:
    """Add ``padded_set`` and the counts of merchant set entries kept and dropped by truncation."""
    length = set_length(F.col(SET_COLUMN))
    return df.withColumns(
        {
            "padded_set": padded_set(SET_COLUMN, n_classes, kept, padded),
            "n_kept": F.least(length, F.lit(kept)),
            "n_dropped": F.greatest(length - kept, F.lit(0)),
        }
    )


def encode_examples(
    examples_df: DataFrame,
    vocab_sizes: Mapping[str, int],
    n_classes: int,
    kept: int = SET_MAX_ITEMS,
    padded: int = SET_PADDED_LENGTH,
) -> DataFrame:
    """Add ``codes``, ``padded_set`` and ``numerics``, and map an invalid ``label`` to unknown.

    None of these columns contains nulls.
    """
    codes = [id_or_unknown(name, size - 1) for name, size in vocab_sizes.items()]
    return examples_df.withColumns(
        {
            "codes": F.array(*codes),
            "padded_set": padded_set(SET_COLUMN, n_classes, kept, padded),
            "numerics": F.col("numeric_features").cast("array<float>"),
            "label": id_or_unknown("label", n_classes),
        }
    )


def mask_labels(df: DataFrame, n_classes: int) -> DataFrame:
    """Add the ``is_known`` mask for labels used in loss and accuracy, and its total ``n_known``."""
    known_mask = is_known(F.col("label"), n_classes)
    return df.withColumns(
        {"is_known": known_mask, "n_known": df.agg(F.count_if(known_mask)).scalar()}
    )


def build_training_batches(
    examples_df: DataFrame,
    n_classes: int,
    batch_size: int,
    readers: int,
    kept: int = SET_MAX_ITEMS,
    padded: int = SET_PADDED_LENGTH,
    first_steps: int | None = None,
) -> DataFrame:
    """Return one row per padded mini-batch within each training epoch's step budget.

    ``first_steps`` overrides the budget, for example to preview the start of each epoch.
    """
    train_df = examples_df.filter(F.col("split") == TRAIN)
    schedule = Schedule(train_df, batch_size, readers)
    if not schedule.n_rows:
        raise ValueError("the list of training files is empty")
    in_budget = within_budget() if first_steps is None else F.col("step") < first_steps
    return stack_batches(
        schedule.assign(train_df).filter(in_budget),
        {
            "idxs": F.col("idx"),
            "codes": F.array(*CATEGORY_COLUMNS),
            "merchant_sets": padded_set(SET_COLUMN, n_classes, kept, padded),
            "numerics": F.col("numeric_features").cast("array<float>"),
            "labels": id_or_unknown("label", n_classes),
        },
    )
