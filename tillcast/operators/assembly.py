"""Assemble the joined table's vector columns into one numeric feature array per example."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import UserDefinedType

from tillcast.columns import VECTOR_COLUMNS
from tillcast.functions.vectors import (
    all_finite,
    finite_or_null,
    concat_vectors,
    vector_to_array,
)
from tillcast.model.spec import Network, NumberFeature


def _unwrap_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unwrap Spark ML vector UDTs into their underlying structs."""
    udt_cols = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, UserDefinedType)
    ]
    return (
        df.withColumns({name: F.unwrap_udt(name) for name in udt_cols})
        if udt_cols
        else df
    )


def with_raw_numeric_features(
    df: DataFrame, features: Sequence[NumberFeature] = Network.numbers
) -> DataFrame:
    """Add the ``numeric_features`` array, where non-finite elements represent missing values."""
    df = _unwrap_vectors(df, [feature.name for feature in features])
    feature_array = concat_vectors(
        (df.schema[feature.name], feature.width) for feature in features
    )
    # Wrap the array in explode() so it is evaluated once per row. A plain column expression would
    # be inlined into every filter on it, making the generated code too large for the JIT compiler.
    return df.withColumn("numeric_features", F.explode(F.array(feature_array)))


def _is_complete(features: Sequence[NumberFeature]) -> Column:
    return all_finite(F.col("numeric_features")) if features else F.lit(True)


def _missing_columns(features: Sequence[NumberFeature]) -> Column:
    values = F.col("numeric_features")
    source_cols = F.lit([f.name for f in features for _ in range(f.n_numbers)]).cast(
        "array<string>"
    )
    return F.array_distinct(
        F.filter(source_cols, lambda _, i: finite_or_null(values[i]).isNull())
    )


def assemble_numeric(
    df: DataFrame, features: Sequence[NumberFeature] = Network.numbers
) -> DataFrame:
    """Add ``numeric_features`` (null if any value is missing) and ``missing_columns``."""
    is_complete = _is_complete(features)
    return with_raw_numeric_features(df, features).withColumns(
        {
            "numeric_features": F.when(is_complete, F.col("numeric_features")),
            "missing_columns": F.when(is_complete, F.array()).otherwise(
                _missing_columns(features)
            ),
        }
    )


def select_valid_examples(
    joined_df: DataFrame, network: Network = Network(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``network`` examples whose numeric features are all finite, plus ``keep`` columns."""
    valid_df = with_raw_numeric_features(joined_df, network.numbers).filter(
        _is_complete(network.numbers)
    )
    column_types = {"idx": "bigint", **network.id_columns, "label": "bigint"}
    cast_exprs = [
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
    ]
    return valid_df.selectExpr(*cast_exprs, "numeric_features", *keep)


def select_rejected_rows(
    joined_df: DataFrame, network: Network = Network()
) -> DataFrame:
    """Return input rows with missing or non-finite numeric features, adding ``missing_columns``."""
    rejected_df = with_raw_numeric_features(joined_df, network.numbers).filter(
        ~_is_complete(network.numbers)
    )
    missing_cols = _missing_columns(network.numbers)
    return rejected_df.select(
        *network.joined_columns, missing_cols.alias("missing_columns")
    )


def vectors_to_arrays(
    df: DataFrame, columns: Sequence[str] = VECTOR_COLUMNS
) -> DataFrame:
    """Convert dense or sparse vectors of any length to plain arrays."""
    df = _unwrap_vectors(df, columns)
    return df.withColumns({name: vector_to_array(df.schema[name]) for name in columns})
