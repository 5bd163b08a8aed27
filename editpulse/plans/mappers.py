"""Mapper first edit dates, cohort retention and milestones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_first_edit_days(edits: DataFrame) -> DataFrame:
    return edits.groupBy("uid").agg(F.min("edit_day").alias("first_day"))


def cohort_retention(edits: DataFrame) -> DataFrame:
    """Return the active share of each monthly cohort by months since the first edit.

    ``collect_set`` is bounded by the number of calendar months, regardless of edit volume.
    """
    mapper_months = edits.groupBy("uid").agg(F.collect_set("month").alias("months"))
    activity = mapper_months.selectExpr(
        "array_min(months) AS cohort", "explode(months) AS month"
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = activity.groupBy("cohort", months_since).agg(F.count("*").alias("mappers"))
    # Every mapper is active in their first month, so the maximum count is the cohort size.
    size = F.max("mappers").over(Window.partitionBy("cohort"))
    return counts.withColumns(
        {"cohort_size": size, "retention": F.col("mappers") / size}
    )


def compute_milestones(edits: DataFrame, min_days: int) -> DataFrame:
    """Return the date each mapper reached ``min_days`` mapping days. Supports streaming input."""
    per_mapper = edits.groupBy("uid").agg(
        F.sort_array(F.collect_set("edit_day")).alias("calendar")
    )
    first_day = F.get("calendar", 0)
    milestone_day = F.get("calendar", min_days - 1)
    return per_mapper.filter(F.size("calendar") >= min_days).select(
        "uid",
        first_day.alias("first_day"),
        milestone_day.alias("milestone_day"),
        F.datediff(milestone_day, first_day).alias("days_to_milestone"),
        F.size("calendar").cast("bigint").alias("days"),
    )
