"""Prediction, segmentation and anomaly detection jobs for programme staff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from editpulse import defaults
from editpulse.jobs.inputs import read_edits
from editpulse.models import anomalies, forecast, newcomers, reviews, segments
from editpulse.sources.tables import read_raw_tables, read_table, read_tables


def newcomer_return_model(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    first: date = defaults.FIRST_SCORED_DAY,
    last: date = defaults.LAST_SCORED_DAY,
) -> DataFrame:
    """Predict newcomers' first-year retention from their first month of activity."""
    return newcomers.predict_returns(read_edits(spark, data_dir, ds), first, last)


def daily_mappers_forecast(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    start: date = defaults.FORECAST_START,
    days: int = defaults.FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily active mappers over a horizon of ``days`` days, alongside the actuals."""
    return forecast.forecast_daily_mappers(read_edits(spark, data_dir, ds), start, days)


def mapper_segments(
    spark: SparkSession, data_dir: str, ds: str = defaults.SNAPSHOT, count: int = 6
) -> DataFrame:
    """Segment mappers by what they edit, so that training can be tailored to each segment."""
    return segments.segment(read_edits(spark, data_dir, ds), count)


def unusual_changesets(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Score every member changeset for signs of a bulk import, a bot or a mass deletion.

    A moderator should review changesets flagged ``unusual`` before they count in the statistics.
    """
    return anomalies.score(
        anomalies.build_member_activity_features(*read_raw_tables(spark, data_dir)),
        threshold,
    )


def predicted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a moderator's verdict on every member changeset to prioritise the review queue.

    Probabilities are biased upwards because reviewed changesets are more often faulty than others.
    """
    reviewed_tables = read_tables(
        spark, data_dir, "reviewed_changesets", "reviewed_history"
    )
    return reviews.predict_verdicts(
        anomalies.build_activity_features(*reviewed_tables),
        read_table(spark, data_dir, "changeset_reviews"),
        anomalies.build_member_activity_features(*read_raw_tables(spark, data_dir)),
    )
