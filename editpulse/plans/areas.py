"""Spatial aggregations of edits: heatmaps per zoom level, contiguous areas and hotspot centres."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import tiles
from editpulse.functions.hexagons import with_h3_index
from editpulse.functions.numbers import row_count, sum_columns
from editpulse.operators.clusters import k_means
from editpulse.operators.joins import lookup_join
from editpulse.operators.regions import label_regions
from editpulse.plans.edits import (
    first_and_last_day,
    distinct_mapper_count,
    with_position,
)
from editpulse.storage.scratch import materialize

# The pyramid is built in two zoom bands. Within a band, a tile at the coarsest zoom covers at most
# 4^7 tiles at the finest.
_FINE_ZOOMS = range(8, tiles.SNAPSHOT_ZOOM + 1)
_COARSE_ZOOMS = range(1, 8)

# The most edited tiles at this zoom seed the k-means hotspot centres.
HOTSPOT_ZOOM = 6

# A sketch retains 2^12 hashes: exact up to that many mappers, then typically within 1.6%.
SKETCH_SIZE_BITS = 12


def build_tile_pyramid(edits: DataFrame) -> DataFrame:
    """Compute totals and exact distinct mapper counts for every edited tile at every zoom."""
    df = edits.selectExpr(
        "uid", "quadkey", "1 AS row_count", "all_feats", "edit_day AS last_day"
    )
    fine = materialize(_aggregate_mapper_tiles(df, _FINE_ZOOMS[-1]))
    coarse = _aggregate_mapper_tiles(fine, _COARSE_ZOOMS[-1])
    bands = _rollup_zoom_levels(fine, _FINE_ZOOMS).union(
        _rollup_zoom_levels(coarse, _COARSE_ZOOMS)
    )
    return bands.select(
        "quadkey",
        F.length("quadkey").alias("zoom"),
        tiles.quadkey_x("quadkey").alias("x"),
        tiles.quadkey_y("quadkey").alias("y"),
        "row_count",
        "mappers",
        "all_feats",
        "last_day",
    )


def _tile_agg_exprs() -> list[Column]:
    return [*sum_columns("row_count", "all_feats"), F.max("last_day").alias("last_day")]


def _aggregate_mapper_tiles(df: DataFrame, zoom: int) -> DataFrame:
    return df.groupBy("uid", tiles.parent("quadkey", zoom).alias("quadkey")).agg(
        *_tile_agg_exprs()
    )


def _rollup_zoom_levels(mapper_tiles: DataFrame, zooms: range) -> DataFrame:
    """Roll up per-mapper aggregates at the finest zoom into tile totals for each of ``zooms``.

    Sorted by quadkey, a mapper's tiles with the same parent are consecutive. Counting only the
    first one turns the distinct count into a sum, which avoids a shuffle per zoom level.
    """
    window = Window.partitionBy("uid", tiles.parent("quadkey", zooms[0])).orderBy(
        "quadkey"
    )
    return (
        mapper_tiles.withColumn("previous", F.lag("quadkey", default="").over(window))
        .selectExpr("*", f"explode(sequence({zooms[0]}, {zooms[-1]})) AS zoom")
        .withColumn("quadkey", F.left("quadkey", "zoom"))
        .groupBy("quadkey")
        .agg(
            *_tile_agg_exprs(),
            F.count_if(~F.startswith("previous", "quadkey")).alias("mappers"),
        )
    )


def aggregate_by_hexagon(edits: DataFrame, resolution: int) -> DataFrame:
    """Compute totals for every edited H3 hexagon."""
    points = with_position(edits).select("lon", "lat", "uid", "all_feats", "edit_day")
    cells = with_h3_index(points, resolution).groupBy("h3")
    return cells.agg(
        row_count(),
        distinct_mapper_count(),
        *sum_columns("all_feats"),
        *first_and_last_day(),
    )


def aggregate_mapped_areas(edits: DataFrame) -> DataFrame:
    """Aggregate edits by contiguous tile region, using the minimum quadkey as ``area_id``."""
    grid = edits.select("quadkey").distinct()
    grid = grid.select(
        tiles.quadkey_x("quadkey").alias("x"), tiles.quadkey_y("quadkey").alias("y")
    )
    quadkey = tiles.quadkey(F.col("x"), F.col("y"), tiles.SNAPSHOT_ZOOM).alias(
        "quadkey"
    )
    regions = materialize(label_regions(grid).select(quadkey, "region"))

    # Take the minimum as a bigint to avoid a sort-based aggregation.
    min_quadkey = F.min(F.col("quadkey").cast("bigint")).cast("string")
    return (
        lookup_join(
            edits, regions, ["quadkey"], spread_by=["uid", "arbitrary_changeset"]
        )
        .groupBy("region")
        .agg(
            F.lpad(min_quadkey, tiles.SNAPSHOT_ZOOM, "0").alias("area_id"),
            F.count_distinct("quadkey").alias("tiles"),
            distinct_mapper_count(),
            *sum_columns("all_feats"),
            *first_and_last_day(),
        )
        .drop("region")
    )


def find_hotspot_centres(
    edits: DataFrame, num_clusters: int, iterations: int
) -> DataFrame:
    """Find k-means cluster centres over all edits, seeded from the most edited tiles."""
    seed_tile = tiles.parent("quadkey", HOTSPOT_ZOOM).alias("tile")
    points = materialize(
        with_position(edits).select("lon", "lat", "all_feats", seed_tile)
    )
    tile_stats = points.groupBy("tile").agg(row_count(), F.avg("lon"), F.avg("lat"))
    top_tiles = tile_stats.orderBy(F.desc("row_count"), "tile").take(num_clusters)
    seeds = [(lon, lat) for *_, lon, lat in top_tiles]
    return k_means(
        points, seeds, iterations, row_count(), *sum_columns("all_feats")
    ).fillna(0)


def build_mapper_sketches(edits: DataFrame, zoom: int) -> DataFrame:
    """Build a theta sketch of mappers per tile and year, unaffected by row order or duplicates."""
    tile = tiles.parent("quadkey", zoom).alias("quadkey")
    year = F.year("edit_day").alias("year")
    sketch = F.theta_sketch_agg("uid", SKETCH_SIZE_BITS).alias("sketch")
    return edits.groupBy(tile, year).agg(row_count(), sketch)


def estimate_distinct_mappers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct mappers per tile and year from sketches. All-time rows have a null year."""
    all_years = sketches.groupBy("quadkey").agg(
        *sum_columns("row_count"),
        F.theta_union_agg("sketch", SKETCH_SIZE_BITS).alias("sketch"),
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "quadkey",
        "year",
        "row_count",
        F.theta_sketch_estimate("sketch").alias("mappers_estimate"),
    )
