"""Exact medians of groups that are too large for one task.

Spark's built-in median buffers all the distinct values of a group. Here an oversized group is first
narrowed, using histogram bucket counts, to a range around its median. Clamping the values to that
range preserves the median and leaves few distinct values to buffer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.numbers import clamp
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import checkpoint

# Maximum number of values that a task should buffer for one group.
GATHER_LIMIT = 100_000

_BUCKETS = 4096


def exact_medians(
    rows: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute per key the ``median`` of a column of finite or null values, plus ``extra_aggs``.

    ``rows`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    values = rows.withColumn("_value", F.col(column))
    group_stats = values.groupBy(*keys).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("_value").alias("_between"),
    )
    is_oversized = F.col("_between") > GATHER_LIMIT
    ranges = checkpoint(group_stats.filter(is_oversized))
    narrowed = False
    while not ranges.filter(is_oversized).isEmpty():
        ranges = checkpoint(
            _narrow_median_ranges(_clamp_to_ranges(values, ranges, keys, "inner"), keys)
        )
        narrowed = True
    if narrowed:
        values = _clamp_to_ranges(values, ranges, keys, "left")
    return values.groupBy(*keys).agg(F.median("_value").alias("median"), *extra_aggs)


def _clamp_to_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    joined = lookup_join(
        values, ranges, keys, how, spread_by=["_value"], null_safe=True
    )
    return joined.withColumn(
        "_value", clamp(F.col("_value"), F.col("_low"), F.col("_high"))
    )


def _narrow_median_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a tighter range containing both middle values, and a bound on its interior count."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bucket = (
        F.when(value == low, -1)
        .when(value == high, _BUCKETS + 1)
        .otherwise(F.floor((value - low) / (high - low) * _BUCKETS))
    )
    histogram = (
        values.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("_bucket"))
        .agg(
            F.count("*").alias("_size"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
    )

    window = Window.partitionBy(*keys)
    bucket_size = F.col("_size")
    total = F.sum(bucket_size).over(window)
    last_rank = F.sum(bucket_size).over(window.orderBy("_bucket"))
    ranked = histogram.withColumns(
        {
            "_first": last_rank - bucket_size + 1,
            "_last": last_rank,
            "_lower_middle": F.shiftright(total + 1, 1),
            "_upper_middle": F.shiftright(total, 1) + 1,
        }
    )
    # A middle value that ends or starts a bucket is known exactly. If the two middle values lie in
    # different buckets, both are known, so the range shrinks however far apart they are.
    median_buckets = ranked.filter("_last >= _lower_middle AND _first <= _upper_middle")
    return median_buckets.groupBy(*keys).agg(
        F.expr("min(if(_last = _lower_middle, _high, _low)) AS _low"),
        F.expr("max(if(_first = _upper_middle, _low, _high)) AS _high"),
        F.expr(
            "if(count(*) = 1 AND min(_low) < max(_high), sum(_size), 0) AS _between"
        ),
    )
