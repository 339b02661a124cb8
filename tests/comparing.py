"""Compare results with DuckDB or with each other, ignoring row order and floating-point noise."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        lengths = [pc.list_value_length(array) for array in (actual, expected)]
        assert lengths[0].equals(lengths[1]), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=tolerance, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and values match, sorting by the non-float scalar columns."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_nested(field.type) or pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        columns = actual[name].combine_chunks(), expected[name].combine_chunks()
        _assert_same_values(name, *columns, tolerance)
