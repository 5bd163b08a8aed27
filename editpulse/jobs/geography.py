"""Geospatial jobs that analyse edits by country, tile, area and distance from campus."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from editpulse.defaults import COMPARED_CONTINENTS, SNAPSHOT
from editpulse.jobs.inputs import read_countries, read_edits, resolve_report_date
from editpulse.plans import areas, chapters, countries
from editpulse.plans.edits import with_position
from editpulse.storage.releases import replacing
from editpulse.storage.scratch import resolve_output_folder


def _inputs(spark: SparkSession, data_dir: str, ds: str) -> tuple[DataFrame, DataFrame]:
    return read_edits(spark, data_dir, ds), read_countries(spark, data_dir)


def edits_with_country(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Spatially join edits to countries. Border edits match both; edits at sea are dropped."""
    return countries.attribute_to_countries(*_inputs(spark, data_dir, ds))


def chapters_in_top_country(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    today: date | None = None,
    count: int = 5,
) -> DataFrame:
    """Return the most active chapters in the latest month's most edited country."""
    today = resolve_report_date(spark, data_dir, ds, today)
    return countries.chapters_in_top_country(
        *_inputs(spark, data_dir, ds), today, count
    )


def median_distance_by_continent(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    continents: tuple[str, ...] = COMPARED_CONTINENTS,
) -> DataFrame:
    """Compute the exact median distance from campus in km, per month and edited continent."""
    return countries.median_distances(*_inputs(spark, data_dir, ds), continents)


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Estimate quantiles of distance from campus, per month and continent, in a single pass."""
    return countries.distance_quantiles(*_inputs(spark, data_dir, ds))


def local_editing_by_chapter(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Return domestic, foreign and no-country features and median km from campus per chapter."""
    return countries.local_editing(*_inputs(spark, data_dir, ds))


def chapter_footprints(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Return the convex hull vertices of each chapter's edit locations."""
    return chapters.compute_footprints(with_position(read_edits(spark, data_dir, ds)))


def chapter_overlap_pairs(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Find pairs of chapters that edit the same tiles and could coordinate their work."""
    return chapters.compute_tile_overlaps(read_edits(spark, data_dir, ds))


def mapathon_days(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT, min_mappers: int = 2
) -> DataFrame:
    """Detect mapathons: days on which several members of a chapter edited the same area."""
    return chapters.mapathon_days(read_edits(spark, data_dir, ds), min_mappers)


def tile_pyramid(spark: SparkSession, data_dir: str, ds: str = SNAPSHOT) -> DataFrame:
    """Compute heatmap totals for every edited tile at zoom levels 1 to 15."""
    return areas.build_tile_pyramid(read_edits(spark, data_dir, ds))


def hexagon_activity(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT, resolution: int = 5
) -> DataFrame:
    """Compute heatmap totals per H3 cell. Unlike tiles, cells do not shrink towards the poles."""
    return areas.aggregate_by_hexagon(read_edits(spark, data_dir, ds), resolution)


def mapped_area_components(
    spark: SparkSession, data_dir: str, ds: str = SNAPSHOT
) -> DataFrame:
    """Group adjacent edited tiles into connected components and aggregate the edits in each."""
    return areas.aggregate_mapped_areas(read_edits(spark, data_dir, ds))


def edit_hotspot_centres(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    count: int = 20,
    iterations: int = 10,
) -> DataFrame:
    """Cluster all edit locations with k-means to find regional centres of activity."""
    return areas.find_hotspot_centres(
        read_edits(spark, data_dir, ds), count, iterations
    )


def approx_mappers_by_tile(
    spark: SparkSession,
    data_dir: str,
    ds: str = SNAPSHOT,
    zoom: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Write a cardinality sketch per tile and year, and estimate distinct mappers from it.

    The sketches in ``mapper_sketches`` can be merged across any tiles and years without rescanning
    the edits. The all-years rows, which have a null year, are computed this way.
    """
    sketches = areas.build_mapper_sketches(read_edits(spark, data_dir, ds), zoom)
    target = resolve_output_folder(spark, output) / "mapper_sketches"
    with replacing(target) as staging:
        sketches.write.parquet(str(staging))
    return areas.estimate_distinct_mappers(
        spark.read.schema(sketches.schema).parquet(str(target))
    )
