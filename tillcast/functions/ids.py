"""Map category indices, set items and labels into the ID ranges that a model accepts.

Large expressions are built as SQL strings, which take one Py4J call instead of hundreds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import SET_MAX_ITEMS, SET_PADDED_LENGTH


def is_known(value: Column, vocab_size: int | Column) -> Column:
    """Return whether ``value`` is in [0, vocab_size). The result is never null."""
    return F.coalesce((value >= 0) & (value < vocab_size), F.lit(False))


def in_range_or_default_sql(value: str, vocab_size: int, default: int) -> str:
    """Build SQL that replaces ``value`` with ``default`` if null or outside [0, vocab_size)."""
    return f"bigint(if({value} >= 0 AND {value} < {vocab_size}, {value}, {default}))"


def id_or_unknown(column: str, unknown_id: int) -> Column:
    """Map nulls and IDs outside [0, unknown_id) to the out-of-vocabulary bucket ``unknown_id``."""
    return F.expr(in_range_or_default_sql(f"`{column}`", unknown_id, unknown_id))


def set_length(items: Column) -> Column:
    """Return the number of items, treating a null set as empty."""
    return F.coalesce(F.array_size(items), F.lit(0))


def padded_set_sql(column: str, unknown_id: int, kept: int, padded: int) -> str:
    if not 0 < kept <= padded:
        raise ValueError(
            f"kept length {kept} must lie between 1 and the padded length {padded}"
        )
    items = [
        in_range_or_default_sql(f"get(`{column}`, {i})", unknown_id, unknown_id)
        for i in range(kept)
    ]
    padding = [f"bigint({unknown_id})"] * (padded - kept)
    return f"array({', '.join(items + padding)})"


def padded_set(
    column: str,
    unknown_id: int,
    kept: int = SET_MAX_ITEMS,
    padded: int = SET_PADDED_LENGTH,
) -> Column:
    """Truncate to the first ``kept`` items and right-pad to length ``padded`` with ``unknown_id``."""
    return F.expr(padded_set_sql(column, unknown_id, kept, padded))
