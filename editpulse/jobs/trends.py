"""Jobs that report trends in activity, participation, campaigns and tool usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from editpulse.defaults import FOCUS_AFTER, FOCUS_CONTINENT, SNAPSHOT
from editpulse.jobs.inputs import read_countries, read_edits
from editpulse.plans import campaigns, mappers, timeline
from editpulse.plans.countries import filter_by_continent


def monthly_totals(spark: SparkSession, data_dir: str, ds: str = SNAPSHOT) -> DataFrame:
    """Count new and edited features, active chapters and active mappers worldwide per month."""
    return timeline.growth_totals(read_edits(spark, data_dir, ds), "month")


def monthly_rolling_participation(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Count monthly active chapters and mappers, with seven-month rolling averages."""
    return timeline.rolling_participation(read_edits(spark, data_dir, ds))


def approx_trailing_mappers(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    lengths: tuple[int, ...] = (30, 365),
) -> DataFrame:
    """Count distinct active mappers in each day's trailing windows (30 and 365 days by default).

    An approximation would be enough for the chart, but the exact count is just as cheap.
    """
    return timeline.trailing_mappers(read_edits(spark, data_dir, ds), lengths)


def continent_daily_users(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    continent: str = FOCUS_CONTINENT,
    after: date = FOCUS_AFTER,
) -> DataFrame:
    """Count daily active mappers on one continent, with a rolling average over seven active days."""
    edits = read_edits(spark, data_dir, ds)
    countries = read_countries(spark, data_dir)
    return timeline.daily_users(filter_by_continent(edits, countries, continent, after))


def continent_cumulative_features(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    continent: str = FOCUS_CONTINENT,
    after: date = FOCUS_AFTER,
) -> DataFrame:
    """Compute the running total of features edited on one continent."""
    edits = read_edits(spark, data_dir, ds)
    countries = read_countries(spark, data_dir)
    return timeline.cumulative_features(
        filter_by_continent(edits, countries, continent, after)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Compute month-by-month retention for each monthly cohort of first-time mappers."""
    return mappers.cohort_retention(read_edits(spark, data_dir, ds))


def tool_share_by_month(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Compute each editing tool's monthly share of usage among members."""
    return campaigns.tool_shares(read_edits(spark, data_dir, ds))


def hashtag_counts(spark: SparkSession, data_dir: str, ds: str = SNAPSHOT) -> DataFrame:
    """Count occurrences of each hashtag without normalization, most frequent first."""
    return campaigns.hashtag_counts(read_edits(spark, data_dir, ds))


def row_hashtag_histograms(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Convert each edit's list of hashtags to a map from hashtag to occurrence count."""
    return campaigns.hashtag_histograms(read_edits(spark, data_dir, ds))


def hashtag_campaign_summary(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Summarize duration, participants and features per hashtag, ignoring case and padding."""
    return campaigns.campaign_summary(read_edits(spark, data_dir, ds))
