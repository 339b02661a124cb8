"""Conversions to and from numeric feature vectors.

A vector is the struct underlying Spark ML's ``VectorUDT``: type 1 is dense, and type 0 is sparse
(zeros omitted). Array and scalar numeric columns are also accepted.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

VECTOR_TYPE = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
NAN_SQL = "double('NaN')"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null.

    Spark orders NaN above infinity, so one comparison covers both.
    """
    return F.when(F.abs(value) < float("inf"), value)


def all_finite(values: Column) -> Column:
    """Return whether an array contains no NaN or infinite values."""
    return (F.array_max(values) < float("inf")) & (F.array_min(values) > float("-inf"))


def _vector_to_scalar_sql(field: StructField) -> str:
    """Build SQL that extracts the value of a one-element vector.

    The result is 0 if no value is stored, and NaN for a null or multiple stored values.
    """
    name = f"`{field.name}`"
    if isinstance(field.dataType, NumericType):
        return f"coalesce(double({name}), {NAN_SQL})"
    values_sql = name if isinstance(field.dataType, ArrayType) else f"{name}.values"
    scalar_sql = f"CASE array_size({values_sql}) WHEN 1 THEN get({values_sql}, 0) WHEN 0 THEN 0 END"
    return f"coalesce(double({scalar_sql}), {NAN_SQL})"


def _vector_to_array_sql(field: StructField) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, NumericType):
        return f"if({name} IS NULL, NULL, array(double({name})))"
    if isinstance(field.dataType, ArrayType):
        return f"CAST({name} AS array<double>)"
    return f"""
        if({name}.type = 1, {name}.values, transform(
            array_repeat(0D, {name}.size),
            (zero, i) -> if(array_contains({name}.indices, i),
                            get({name}.values, int(array_position({name}.indices, i)) - 1), zero)))
    """


def _vector_to_fixed_array_sql(field: StructField, width: int) -> str:
    """Build SQL that converts a vector to an array of length ``width``.

    Null elements become NaN. A length mismatch produces an all-NaN array.
    """
    name = f"`{field.name}`"
    array_sql = _vector_to_array_sql(field)
    length_sql = f"array_size({array_sql})"
    if isinstance(field.dataType, StructType):
        length_sql = f"if({name}.type = 1, array_size({name}.values), {name}.size)"
    filled_sql = f"transform({array_sql}, number -> coalesce(number, {NAN_SQL}))"
    return f"if({length_sql} = {width}, {filled_sql}, array_repeat({NAN_SQL}, {width}))"


def concat_vectors(vectors: Iterable[tuple[StructField, int | None]]) -> Column:
    """Concatenate vectors, given as ``(field, width)`` pairs, into one array.

    A width of None denotes a scalar. Missing values become NaN.
    """
    parts = []
    for is_scalar, group in groupby(vectors, lambda entry: entry[1] is None):
        if is_scalar:
            parts.append(
                f"array({', '.join(_vector_to_scalar_sql(field) for field, _ in group)})"
            )
        else:
            parts += [
                _vector_to_fixed_array_sql(field, width) for field, width in group
            ]
    if len(parts) > 1:
        return F.expr(f"concat({', '.join(parts)})")
    return F.expr(parts[0] if parts else "CAST(array() AS array<double>)")


def vector_to_array(field: StructField) -> Column:
    """Convert a dense or sparse vector of any length to a dense array."""
    return F.expr(_vector_to_array_sql(field))


def dense_vector(column: str) -> Column:
    """Convert a numeric column to one-element dense vectors, preserving nulls."""
    vector_sql = f"CAST(struct(1, NULL, NULL, array(`{column}`)) AS {VECTOR_TYPE})"
    return F.expr(f"if(`{column}` IS NULL, NULL, {vector_sql})")
