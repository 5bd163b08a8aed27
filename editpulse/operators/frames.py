"""Helpers for unioning DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, with each one's key in a first column. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
