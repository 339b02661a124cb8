"""Exact integer division for columns, where ``/`` performs floating-point division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(value: Column, divisor: int | Column) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    return int_div(value + (divisor - 1), divisor)
