"""Vocabulary sizes for the embedding tables, computed from the training split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import CATEGORY_COLUMNS, SET_COLUMN
from tillcast.functions.ids import is_known, set_length
from tillcast.model.spec import Network
from tillcast.operators.splits import filter_first_epoch, one_pass


def _distinct_values(train_df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    """Return each expression's distinct non-null values in one scan. ``place`` is its index."""
    return (
        train_df.select(F.posexplode(F.array(*exprs)).alias("place", "value"))
        .dropna()
        .distinct()
    )


def _vocab_size_at(index: int) -> Column:
    """Count the distinct values of the feature at ``index``, plus one for the unknown bucket."""
    return F.count_if(F.col("place") == index) + 1


def _literal_struct(**fields: object) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def compute_vocab_sizes(
    train_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> dict[str, int]:
    """Return the vocabulary size of each encoded categorical column."""
    if not columns:
        return {}
    sizes = [_vocab_size_at(i).alias(name) for i, name in enumerate(columns)]
    return (
        _distinct_values(train_df, [F.col(c) for c in columns])
        .agg(*sizes)
        .first()
        .asDict()
    )


def build_vocabulary_report(
    train_df: DataFrame, n_classes: int, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Report each feature's ``vocab_size`` and whether all its training values are in range.

    Non-contiguous codes do not fit, and the highest ones are mapped to the unknown bucket.
    """
    set_bounds = [F.array_min(SET_COLUMN), F.array_max(SET_COLUMN)]
    values = _distinct_values(train_df, [*map(F.col, columns), *set_bounds])

    def build_report(feature: str, size: Column, is_feature: Column) -> Column:
        value = F.when(is_feature, F.col("value"))
        in_range = F.coalesce((F.min(value) >= 0) & (F.max(value) < size), F.lit(True))
        return _literal_struct(
            feature=feature, vocab_size=size.cast("long"), fits=in_range
        )

    index = F.col("place")
    reports = [
        build_report(name, _vocab_size_at(i), index == i)
        for i, name in enumerate(columns)
    ]
    reports.append(
        build_report(SET_COLUMN, F.lit(n_classes + 1), index >= len(columns))
    )
    return values.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def build_feature_layout(
    train_df: DataFrame, n_classes: int, network: Network = Network()
) -> DataFrame:
    """Return each feature's offset in the network input and its number of embedding weights."""
    feature_specs = [
        *[
            (f.name, "categorical", _vocab_size_at(i), f.width)
            for i, f in enumerate(network.categories)
        ],
        *[(f.name, "set", F.lit(n_classes + 1), f.width) for f in network.sets],
        ("numeric_features", "numeric", F.lit(None), network.n_numbers),
    ]
    records, offset = [], 0
    for position, (name, kind, size, width) in enumerate(feature_specs):
        records.append(
            _literal_struct(
                position=position,
                feature=name,
                kind=kind,
                vocab_size=size.cast("long"),
                width=width,
                input_offset=offset,
            )
        )
        offset += width
    values = _distinct_values(train_df, [F.col(f.name) for f in network.categories])
    layout = values.agg(F.array(*records).alias("records")).select(F.inline("records"))
    n_weights = F.coalesce(F.col("vocab_size") * F.col("width"), F.lit(0))
    return layout.withColumns(
        {"input_size": F.lit(network.input_size), "n_weights": n_weights}
    )


def compute_unknown_rates(
    examples: DataFrame, n_classes: int, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the out-of-vocabulary count and rate per split and feature."""
    sizes = compute_vocab_sizes(one_pass(examples), columns) | {"label": n_classes + 1}
    records = [
        _literal_struct(
            feature=name,
            n_values=F.count("*"),
            n_known=F.count_if(is_known(F.col(name), size - 1)),
        )
        for name, size in sizes.items()
    ]
    known_entries = F.filter(SET_COLUMN, lambda entry: entry.between(0, n_classes - 1))
    records.append(
        _literal_struct(
            feature=SET_COLUMN,
            n_values=F.sum(set_length(F.col(SET_COLUMN))),
            n_known=F.sum(set_length(known_entries)),
        )
    )
    per_split = (
        filter_first_epoch(examples)
        .groupBy("split")
        .agg(F.array(*records).alias("records"))
    )
    n_unknown = F.col("n_values") - F.col("n_known")
    return per_split.select("split", F.inline("records")).select(
        "split",
        "feature",
        "n_values",
        n_unknown.alias("n_unknown"),
        F.try_divide(n_unknown, "n_values").alias("unknown_rate"),
    )
