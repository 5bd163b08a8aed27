"""Numeric and aggregate column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null values stay null and null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def row_count() -> Column:
    return F.count("*").alias("row_count")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]
