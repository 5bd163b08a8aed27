"""Participation by self-reported gender, for edits located within a country.

Gender values are free text. They are lowercased but not trimmed or translated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.plans.edits import distinct_chapter_id_count, distinct_mapper_count

NAMED_GENDERS = ("female", "male")


def _aggregate_by_gender(edits: DataFrame, *keys: str) -> DataFrame:
    gender = F.lower(F.coalesce("gender", F.lit(""))).alias("gender")
    return edits.groupBy(*keys, gender).agg(
        distinct_mapper_count(),
        distinct_chapter_id_count(),
        *sum_columns("highways", "buildings", "amenities", "all_feats")
    )


def compute_totals(edits: DataFrame) -> DataFrame:
    """Compute all-time totals by gender, grouping missing values under the empty string."""
    return _aggregate_by_gender(edits)


def compute_monthly_totals(edits: DataFrame) -> DataFrame:
    """Compute monthly totals by gender, excluding null and empty values."""
    return _aggregate_by_gender(edits.filter(F.col("gender") != ""), "month")


def pivot_monthly_mappers(edits: DataFrame) -> DataFrame:
    """Pivot monthly mapper counts by ``NAMED_GENDERS``, summing remaining values as ``other``."""
    category = F.when(F.col("gender").isin(*NAMED_GENDERS), F.col("gender")).otherwise(
        "other"
    )
    totals = compute_monthly_totals(edits).withColumn("gender", category)
    return (
        totals.groupBy("month")
        .pivot("gender", [*NAMED_GENDERS, "other"])
        .sum("mappers")
    )
