"""Left joins to a lookup table with unique keys, safe for any table size and any key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillcast.functions.integers import ceil_div
from tillcast.limits import FILE_ROWS, LOOKUP_BYTES
from tillcast.operators.hot_keys import find_hot_keys

# Memory per row in a join's hash table, excluding strings and arrays.
ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df``, in bytes."""
    size = F.lit(ROW_OVERHEAD_BYTES).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return size


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, table_bytes: int | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``join_keys``.

    The lookup table is broadcast if ``table_bytes``, estimated when omitted, is within the limit.
    Otherwise both sides are shuffled, with hot keys (including null) salted across several tasks.
    """
    if table_bytes is None:
        table_bytes = (
            lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
        )
    if table_bytes <= LOOKUP_BYTES.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return _salted_lookup_join(df, lookup_df, join_keys)


def _salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    # Match hot keys by hash, so only two numbers per key are broadcast. A collision is harmless:
    # it just salts one extra key, consistently on both sides.
    key_hash = F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in keys]
    )
    max_rows = FILE_ROWS.of(df.sparkSession)
    hot_keys = find_hot_keys(df, key_hash, max_rows)
    if hot_keys is None:
        return df.join(lookup_df.hint("merge"), list(keys), "left")
    hot_keys = hot_keys.toDF("_hot_key", "_hot_rows")
    n_salts = F.coalesce(ceil_div(F.col("_hot_rows"), max_rows), F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    # Hashing the partition id spreads even exact duplicates. Unlike a random salt, it is retry-safe.
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), n_salts)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )
