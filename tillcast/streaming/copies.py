"""Map-side deduplication for stateful streams, which Spark does not do automatically."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_each_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle. Requires a flat schema.

    This stops a heavily duplicated record from overloading the task that holds its state.
    Duplicates across batches remain, so the stateful operator must still handle them.
    """
    return df.mapInArrow(_deduplicate_each_batch, df.schema)
