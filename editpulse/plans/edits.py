"""The base edits dataset and aggregate expressions shared by reports.

An *edit* is a snapshot row with a centroid: one member's activity in one tile on one day. Rows
without a centroid cannot be shown on the map, so they are excluded from all metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions import wkb
from editpulse.functions.dates import mid_month
from editpulse.operators.polygons import PolygonIndex
from editpulse.sources.schemas import COUNTRY_COLUMNS

CLASSES = ("buildings", "highways", "amenities")


def prepare_edits(snapshot: DataFrame) -> DataFrame:
    """Keep rows with a centroid and add ``month`` and feature totals (new + edited) by class."""
    return snapshot.filter(F.col("centroid").isNotNull()).select(
        "*",
        mid_month("edit_day").alias("month"),
        F.expr("new_features + edited_features AS all_feats"),
        *(F.expr(f"new_{name} + edited_{name} AS {name}") for name in CLASSES),
    )


def with_position(df: DataFrame) -> DataFrame:
    """Add the centroid's ``lon`` and ``lat`` unless they are already present, as in extracts."""
    if "lon" in df.columns:
        return df
    return wkb.with_point_coordinates(df, "centroid")


def build_country_index(countries: DataFrame, *attributes: str) -> PolygonIndex:
    """Build a spatial index of countries with only the country code and requested attributes."""
    columns = [name for name in COUNTRY_COLUMNS if name in ("edit_a3", *attributes)]
    return PolygonIndex.build(countries.select(*columns, "rings"))


def join_countries(
    edits: DataFrame, countries: DataFrame, *attributes: str
) -> DataFrame:
    """Join each edit to every country containing it, dropping unmatched edits (e.g. at sea)."""
    return build_country_index(countries, *attributes).join(with_position(edits))


def distinct_mapper_count(alias: str = "mappers") -> Column:
    return F.count_distinct("uid").alias(alias)


def distinct_chapter_name_count() -> Column:
    """Count distinct chapter names. Ids sharing a name count once; a renamed chapter, twice."""
    return F.count_distinct("chapter").alias("chapters")


def distinct_chapter_id_count() -> Column:
    return F.count_distinct("chapter_id").alias("chapters")


def first_and_last_day() -> tuple[Column, Column]:
    return F.min("edit_day").alias("first_day"), F.max("edit_day").alias("last_day")
