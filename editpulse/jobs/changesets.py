"""Jobs that expose each stage between the raw tables and the rollup as a separate dataset."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.jobs.inputs import build_rollup
from editpulse.plans import changesets, rollup
from editpulse.sources.tables import read_raw_tables, read_tables


def member_changesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member changesets with their day, hashtags, editor, centre, tile, diameter and area."""
    return changesets.member_changesets(
        *read_tables(spark, data_dir, "changesets", "members")
    )


def changeset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, edited and deleted map elements per member changeset."""
    return changesets.changeset_totals(*read_raw_tables(spark, data_dir))


def enriched_changesets(
    spark: SparkSession, data_dir: str, view: str = "enriched_changesets"
) -> DataFrame:
    """Enrich snapshot-eligible changesets with geometry and counts, and register a temp view."""
    enriched = changesets.enriched_changesets(*read_raw_tables(spark, data_dir))
    enriched.createOrReplaceTempView(view)
    return enriched


def mapper_tile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup without the roster join, so members of multiple chapters count once."""
    enriched = changesets.enriched_changesets(*read_raw_tables(spark, data_dir))
    return rollup.mapper_tile_days(enriched).drop("centroid")


def daily_rollup(
    spark: SparkSession, data_dir: str, view: str = "daily_rollup"
) -> DataFrame:
    """Aggregate edits by member, tile and day, and register the result as a temp view.

    Includes the roster columns and the distance to campus.
    """
    rollup_df = build_rollup(spark, data_dir).drop("centroid")
    rollup_df.createOrReplaceTempView(view)
    return rollup_df


def tile_day_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the convex hull vertices of each mapper's edits per tile and day."""
    return rollup.hull_corners(
        changesets.enriched_changesets(*read_raw_tables(spark, data_dir))
    )


def changeset_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changesets excluded from the rollup, with reasons, and mismatches with the history."""
    return changesets.audit_filters(*read_raw_tables(spark, data_dir))
