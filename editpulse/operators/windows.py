"""Moving averages, running totals and rankings.

The time series functions sort their input in a single partition. They expect daily or monthly
aggregates, which are limited to a few thousand rows regardless of the source size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(value_col: str, order_by: str, window_size: int) -> Column:
    """Return the mean of the last ``window_size`` rows, allowing partial windows at the start."""
    return F.avg(value_col).over(
        Window.orderBy(order_by).rowsBetween(1 - window_size, 0)
    )


def full_window_mean(value_col: str, order_by: str, window_size: int) -> Column:
    """Return the trailing mean, or null if the window has fewer than ``window_size`` values."""
    window = Window.orderBy(order_by).rowsBetween(1 - window_size, 0)
    return F.when(
        F.count(value_col).over(window) == window_size, F.avg(value_col).over(window)
    )


def running_total(value_col: str, order_by: str) -> Column:
    return F.sum(value_col).over(
        Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    )


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a leading 1-based ``rank`` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so a task writes at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key, breaking ties arbitrarily."""
    return top_n_per_group(df, keys, [F.desc(order_by)], 1).drop("rank")
