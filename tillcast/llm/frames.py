"""DataFrame helpers that let corpus operators process Arrow batches in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillcast.limits import LOOKUP_BYTES
from tillcast.llm.arrays import counts_to_offsets, find_run_offsets
from tillcast.sources.storage import materialize

# Bytes of text a task processes at once. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 1 << 19

# Estimated size of a narrow numeric row in a broadcast join's hash table.
HASHED_ROW_BYTES = 96

Columns = Sequence[pa.Array | np.ndarray]


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, sized by the first column's bytes or list elements."""
    for batch in batches:
        first_column = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        offsets = counts_to_offsets(length_fn(first_column).fill_null(0).to_numpy())[
            :-1
        ]
        for start, end in pairwise(find_run_offsets(offsets // chunk_size).tolist()):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    compute_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute_fn(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    compute_fn: Callable[..., Columns],
    computed_schema: str,
    keep: Sequence[str],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by those ``compute_fn`` derives from ``input_cols``.

    Produces one row per input row. A computed column replaces a ``keep`` column of the same name.
    """
    new_fields = StructType.fromDDL(computed_schema).fields
    new_names = {field.name.lower() for field in new_fields}
    passthrough_cols = [named(name) for name in keep if name.lower() not in new_names]
    passthrough_fields = [
        StructField(f.name, f.dataType) for f in df.select(*passthrough_cols).schema
    ]
    n_inputs = len(input_cols)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in chunk_batches(batches, chunk_size):
            yield [*batch.columns[n_inputs:], *compute_fn(*batch.columns[:n_inputs])]

    projected_df = df.select(
        *(
            column.alias(f"c{i}")
            for i, column in enumerate([*input_cols, *passthrough_cols])
        )
    )
    return map_batches(
        projected_df, process_partition, StructType(passthrough_fields + new_fields)
    )


def as_string(column: str = "text") -> Column:
    return named(column).cast("string")


def _is_broadcastable(df: DataFrame, extra_bytes: Column | None = None) -> bool:
    row_bytes = F.lit(HASHED_ROW_BYTES) + (0 if extra_bytes is None else extra_bytes)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= LOOKUP_BYTES.of(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Mark a materialized numeric table for broadcast if its estimated size is within the limit.

    Broadcasting avoids shuffling the texts on the other side of the join. ``extra_bytes`` is the
    per-row size of any array columns.
    """
    return F.broadcast(df) if _is_broadcastable(df, extra_bytes) else df


def picked(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with a materialized table of numeric keys, for reuse across jobs.

    If ``keys_df`` is too large to broadcast, the join shuffles all rows. The result is then
    materialized so that the shuffle runs only once.
    """
    if _is_broadcastable(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return materialize(df.join(keys_df, keys_df.columns, "left_semi"), "picked")
