"""Daily and monthly activity. Days and months without edits are omitted unless noted."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.operators.windows import full_window_mean, running_total, trailing_mean
from editpulse.plans.edits import (
    CLASSES,
    distinct_chapter_id_count,
    distinct_chapter_name_count,
    distinct_mapper_count,
)

# Rolling average window sizes in rows, including the current row.
DASHBOARD_WINDOW = 8
REPORT_WINDOW = 7

# Lookback for each website chart, in days before the start of the current month.
PERIODS = {"all_time": None, "last_1200_days": 1200, "last_year": 365}


def daily_activity(edits: DataFrame) -> DataFrame:
    """Return daily feature, mapper and chapter counts with their trailing averages."""
    daily = edits.groupBy(F.col("edit_day").alias("day")).agg(
        *sum_columns("all_feats", *CLASSES),
        distinct_mapper_count("users"),
        distinct_chapter_id_count(),
    )
    columns = ["day"]
    for name in daily.columns[1:]:
        columns += [
            trailing_mean(name, "day", DASHBOARD_WINDOW).alias(f"{name}_rolling_avg"),
            name,
        ]
    return daily.select(*columns)


def aggregate_complete_months(edits: DataFrame, today: date) -> DataFrame:
    """Count new and edited features by class, mappers and chapters for each complete month."""
    counters = [f"{prefix}_{name}" for prefix in ("new", "edited") for name in CLASSES]
    filtered = edits.filter(F.col("edit_day") < today.replace(day=1))
    return filtered.groupBy("month").agg(
        *sum_columns(*counters),
        distinct_mapper_count("users"),
        distinct_chapter_name_count(),
    )


def filter_months_by_period(monthly: DataFrame, today: date, period: str) -> DataFrame:
    if PERIODS[period] is None:
        return monthly
    return monthly.filter(
        F.col("month") > today.replace(day=1) - timedelta(PERIODS[period])
    )


def growth_totals(edits: DataFrame, key: str) -> DataFrame:
    """Return new and edited feature totals with chapter and mapper counts, grouped by ``key``."""
    new_counters = [f"new_{name}" for name in ("features", *CLASSES)]
    return edits.groupBy(key).agg(
        *sum_columns(*new_counters, "edited_features"),
        distinct_chapter_name_count(),
        distinct_mapper_count(),
    )


def rolling_participation(edits: DataFrame) -> DataFrame:
    monthly = edits.groupBy("month").agg(
        distinct_chapter_name_count(), distinct_mapper_count()
    )
    return monthly.withColumns(
        {
            f"{name}_rolling_avg": full_window_mean(name, "month", REPORT_WINDOW)
            for name in ("chapters", "mappers")
        }
    )


def daily_users(edits: DataFrame) -> DataFrame:
    daily = edits.groupBy(F.col("edit_day").alias("day")).agg(
        distinct_mapper_count("users")
    )
    return daily.withColumn(
        "users_rolling_avg", full_window_mean("users", "day", REPORT_WINDOW)
    )


def cumulative_features(edits: DataFrame) -> DataFrame:
    daily = edits.groupBy(F.col("edit_day").alias("day")).agg(*sum_columns("all_feats"))
    return daily.withColumn("cumulative_feats", running_total("all_feats", "day"))


def trailing_mappers(edits: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Count distinct mappers over trailing windows of the given lengths, for every calendar day.

    A mapper is counted from an edit until a full window passes without another. A running total of
    these +1/-1 deltas gives exact counts without collecting a set of mappers per window. No mapper
    can expire within a bucket of the shortest length, so its first and last edit days are enough.
    """
    bucket = F.floor(F.unix_date("edit_day") / min(window_lengths))
    intervals = edits.groupBy("uid", bucket).agg(
        F.min("edit_day").alias("first"), F.max("edit_day").alias("last")
    )
    mapper_window = Window.partitionBy("uid").orderBy("first")
    intervals = intervals.withColumn("next", F.lead("first").over(mapper_window))

    # An interval ends when the next one starts or its last edit falls out of the window.
    events = ["(last AS day, 0 AS length, 0 AS change)"]
    for length in window_lengths:
        events.append(f"(first AS day, {length} AS length, 1 AS change)")
        events.append(
            f"(least(next, last + {length}) AS day, {length} AS length, -1 AS change)"
        )
    metrics = {f"mappers_{length}d": length for length in window_lengths}
    deltas = (
        intervals.selectExpr(f"inline(array({', '.join(events)}))")
        .groupBy("day")
        .agg(
            F.expr("max(if(change = 0, day, NULL)) AS last_edit"),
            *(
                F.expr(f"sum(if(length = {n}, change, 0)) AS {name}")
                for name, n in metrics.items()
            ),
        )
    )

    day_window = Window.orderBy("day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_day = F.least(
        F.lead("day").over(day_window) - 1, F.max("last_edit").over(unbounded_window)
    )
    totals = deltas.select(
        "day",
        end_day.alias("until"),
        *(running_total(name, "day").alias(name) for name in metrics),
    )
    return totals.filter("day <= until").selectExpr(
        "explode(sequence(day, until)) AS day", *metrics
    )
