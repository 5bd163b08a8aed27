"""Grouped aggregation that also computes the centroid of each group's distinct points."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An aggregate that gives the same result when applied to its own partial results.
MergeableAggregate = Callable[[Column | str], Column]


def build_agg_exprs(measures: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build one aggregate expression per column, aliased to the column's name."""
    return [agg_fn(name).alias(name) for name, agg_fn in measures.items()]


def group_with_centroid(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, MergeableAggregate],
    count_distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate measures per key, with the centroid of its distinct points as ``lon``, ``lat``.

    ``measures`` maps columns to ``F.sum``, ``F.min`` or ``F.max``; ``count_distinct`` maps a result
    name to the column whose distinct values it counts. Points must be non-null. Rows are aggregated
    per point first and then per key, so no group is ever held in memory.
    """
    distinct_cols = dict(count_distinct or {})
    point_keys = [*keys, "lon", "lat"]
    if distinct_cols:
        grouping_sets = [
            point_keys,
            *([*keys, column] for column in distinct_cols.values()),
        ]
        grouped = df.groupingSets(grouping_sets, *point_keys, *distinct_cols.values())
    else:
        grouped = df.groupBy(*point_keys)
    partial_aggs = grouped.agg(*build_agg_exprs(measures))

    is_point = F.col("lon").isNotNull()
    return partial_aggs.groupBy(*keys).agg(
        *(F.count(column).alias(name) for name, column in distinct_cols.items()),
        *(
            agg_fn(F.when(is_point, F.col(name))).alias(name)
            for name, agg_fn in measures.items()
        ),
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
    )
