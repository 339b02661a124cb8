"""Load network specs from two config tables: a feature layout and a list of layers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession

from tillcast.model.spec import (
    CategoryFeature,
    Layer,
    Network,
    NumberFeature,
    SetFeature,
)
from tillcast.parallel import run_concurrently
from tillcast.sources.tables import NETWORK_FEATURES, NETWORK_LAYERS


def _group_by_network(df: DataFrame) -> dict[int, list[Row]]:
    rows_by_network = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.network_id, row.position)):
        rows_by_network[row.network_id].append(row)
    return rows_by_network


def _layer(row: Row) -> Layer:
    if row.kind == "linear":
        return Layer("linear", row.layer, row.width, row.bias)
    return Layer(row.kind, rate=row.dropout if row.kind == "dropout" else 0.0)


def _network(features: list[Row], layers: list[Row]) -> Network:
    categorical_rows, set_rows, numeric_rows = (
        [row for row in features if row.kind == kind]
        for kind in ("categorical", "set", "numeric")
    )
    if features != [*categorical_rows, *set_rows, *numeric_rows]:
        raise ValueError(
            "a layout lists its categorical features, then sets, then numeric ones"
        )
    if not layers or layers[-1].kind != "log_softmax":
        raise ValueError("a list of layers must end with log_softmax")
    return Network(
        categories=tuple(
            CategoryFeature(row.feature, row.width) for row in categorical_rows
        ),
        sets=tuple(
            SetFeature(row.feature, row.width, pooling=row.pooling) for row in set_rows
        ),
        numbers=tuple(NumberFeature(row.feature, row.width) for row in numeric_rows),
        layers=tuple(map(_layer, layers[:-1])),
    )


def load_networks(spark: SparkSession, data_dir: str) -> dict[int, Network]:
    """Load all networks, keyed by ID. The two config tables have one row per feature or layer."""
    features_by_network, layers_by_network = run_concurrently(
        spark,
        lambda: _group_by_network(NETWORK_FEATURES.load(spark, data_dir)),
        lambda: _group_by_network(NETWORK_LAYERS.load(spark, data_dir)),
    )
    return {
        network_id: _network(rows, layers_by_network[network_id])
        for network_id, rows in features_by_network.items()
    }
