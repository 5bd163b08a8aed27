"""Member activity by campaign hashtag and editing tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import tags
from editpulse.functions.numbers import sum_columns
from editpulse.plans.edits import (
    distinct_chapter_id_count,
    first_and_last_day,
    distinct_mapper_count,
)

WINDOW_DAYS = 7


def hashtag_counts(edits: DataFrame) -> DataFrame:
    """Count hashtags without normalizing them, most frequent first."""
    exploded = edits.select(F.explode("hashtags").alias("hashtag"))
    return exploded.groupBy("hashtag").count().orderBy(F.desc("count"), "hashtag")


def hashtag_histograms(edits: DataFrame) -> DataFrame:
    histograms = edits.withColumn("hashtags_hist", tags.histogram(F.col("hashtags")))
    return histograms.select(
        "edit_day",
        "uid",
        "quadkey",
        "hashtags_hist",
        F.size("hashtags_hist").alias("distinct_hashtags"),
        F.coalesce(F.array_size("hashtags"), F.lit(0)).alias("total_hashtags"),
    )


def campaign_summary(edits: DataFrame) -> DataFrame:
    """Summarize campaign duration, reach and features. Edits count fully in all their campaigns."""
    exploded = edits.withColumn(
        "hashtag", F.explode(tags.normalize_hashtags(F.col("hashtags")))
    )
    return exploded.groupBy("hashtag").agg(
        *first_and_last_day(),
        distinct_mapper_count(),
        distinct_chapter_id_count(),
        F.count_distinct("quadkey").alias("tiles"),
        *sum_columns("all_feats"),
    )


def campaign_windows(changesets: DataFrame) -> DataFrame:
    """Aggregate changesets per campaign over 7-day sliding windows starting each midnight UTC."""
    campaigns = tags.normalize_hashtags(tags.parse_hashtags(F.col("tags")))
    window = F.window("created_at", f"{WINDOW_DAYS} days", "1 day")
    return (
        changesets.select(
            "created_at", "num_changes", F.explode(campaigns).alias("hashtag")
        )
        .groupBy(window, "hashtag")
        .agg(F.count("*").alias("changesets"), F.sum("num_changes").alias("changes"))
        .select(
            F.to_date("window.start").alias("window_start"),
            "hashtag",
            "changesets",
            "changes",
        )
    )


def tool_shares(edits: DataFrame) -> DataFrame:
    """Compute each editing tool's monthly changeset count and share of the monthly total."""
    usage = edits.select("month", "uid", F.explode("tools").alias("tool", "changesets"))
    totals = usage.groupBy("month", "tool").agg(
        *sum_columns("changesets"), distinct_mapper_count()
    )
    month_total = F.sum("changesets").over(Window.partitionBy("month"))
    return totals.withColumn("share", F.try_divide("changesets", month_total))
