"""Jobs that compare members with other mappers and measure member engagement."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.plans import community
from editpulse.sources.tables import read_tables


def member_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute members' share of all mapping activity by country and year to show their impact."""
    tables = read_tables(spark, data_dir, "changesets", "members", "countries")
    return community.share_by_country(*tables)


def campus_surroundings(
    spark: SparkSession, data_dir: str, km: float = 25.0
) -> DataFrame:
    """Summarize the mappers near each campus, including how many the chapter could recruit."""
    return community.campus_surroundings(
        *read_tables(spark, data_dir, "changesets", "members"), km
    )


def chapter_engagement(
    spark: SparkSession, data_dir: str, recent_days: int = 90
) -> DataFrame:
    """Count active, lapsed and never-active members per chapter to find chapters needing support."""
    return community.compute_engagement(
        *read_tables(spark, data_dir, "changesets", "members"), recent_days
    )
