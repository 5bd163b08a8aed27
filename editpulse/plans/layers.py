"""Web map layers, from coarse weekly points to per-edit bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions import tiles
from editpulse.functions.dates import epoch_seconds, week_start
from editpulse.operators.centroids import group_with_centroid
from editpulse.plans.edits import with_position

# Feature properties for summary points and for individual edits.
SUMMARY_PROPERTIES = ("chapter_id", "timestamp", "all_feats")
EDIT_PROPERTIES = (*SUMMARY_PROPERTIES, "amenities", "buildings", "highways")

CHAPTER_MAP_ZOOM = 8


def chapter_activity(
    edits: DataFrame, zoom: int, count_mappers: bool = False
) -> DataFrame:
    """Return one point per day, chapter and tile with feature counts by class, sorted by key.

    ``other`` is the total minus the class counts. Classes overlap, so it can be negative.
    """
    classes = ("amenities", "buildings", "highways")
    distinct_counts = {"mappers": "uid"} if count_mappers else {}
    tiled_edits = with_position(edits).withColumn(
        "quadkey", tiles.parent("quadkey", zoom)
    )
    keys = ["edit_day", "chapter", "quadkey"]
    measures = dict.fromkeys(("all_feats", *classes), F.sum)
    aggregated = group_with_centroid(tiled_edits, keys, measures, distinct_counts)
    return aggregated.orderBy(*map(F.asc_nulls_last, keys)).select(
        F.col("edit_day").cast("string").alias("date"),
        "chapter",
        "quadkey",
        *distinct_counts,
        *(F.col(name).cast("int") for name in classes),
        F.expr(" - ".join(("all_feats", *classes))).cast("int").alias("other"),
        "lon",
        "lat",
    )


def weekly_points(edits: DataFrame, zoom: int) -> DataFrame:
    """Return one point per mapper, week and tile."""
    return _mapper_points(edits, week_start("edit_day"), zoom)


def daily_points(edits: DataFrame, zoom: int) -> DataFrame:
    """Return one point per mapper, day and tile."""
    return _mapper_points(edits, F.col("edit_day"), zoom)


def _mapper_points(edits: DataFrame, period_start: Column, zoom: int) -> DataFrame:
    """Aggregate by mapper, period and tile, using the lowest chapter id if a mapper has several."""
    tiled_edits = with_position(edits).withColumns(
        {
            "timestamp": epoch_seconds(period_start),
            "quadkey": tiles.parent("quadkey", zoom),
        }
    )
    measures = {"chapter_id": F.min, "all_feats": F.sum}
    return group_with_centroid(tiled_edits, ["timestamp", "uid", "quadkey"], measures)


def edit_points(edits: DataFrame) -> DataFrame:
    timestamped = with_position(edits).withColumn(
        "timestamp", epoch_seconds("edit_day")
    )
    return timestamped.select(*EDIT_PROPERTIES, "lon", "lat")


def edit_boxes(edits: DataFrame) -> DataFrame:
    bbox_renames = {
        "min_lon": "west",
        "min_lat": "south",
        "max_lon": "east",
        "max_lat": "north",
    }
    timestamped = edits.withColumn("timestamp", epoch_seconds("edit_day"))
    return timestamped.select(*EDIT_PROPERTIES, *bbox_renames).withColumnsRenamed(
        bbox_renames
    )


def build_concentration_markers(edits: DataFrame) -> DataFrame:
    """Return one marker per edit, sized by log feature count to accommodate bulk imports."""
    marker_size = F.log1p("all_feats").alias("marker_size")
    return with_position(edits).select("lon", "lat", "new_features", marker_size)


def explode_to_tiles(shapes: DataFrame, zooms: range) -> DataFrame:
    """Explode each point or box to one row per intersecting tile (``z``, ``x``, ``y``) per zoom.

    The output has ``west``, ``south``, ``east`` and ``north`` in place of point coordinates.
    """
    if "lon" in shapes.columns:
        bbox_sources = {"west": "lon", "south": "lat", "east": "lon", "north": "lat"}
        shapes = shapes.withColumns(
            {side: F.col(axis) for side, axis in bbox_sources.items()}
        )
        shapes = shapes.drop("lon", "lat")
    max_zoom = zooms[-1]
    tile_ranges = shapes.withColumns(
        {
            "first_x": tiles.tile_x(F.col("west"), max_zoom),
            "last_x": tiles.tile_x(F.col("east"), max_zoom),
            "first_y": tiles.tile_y(F.col("north"), max_zoom),
            "last_y": tiles.tile_y(F.col("south"), max_zoom),
        }
    )
    exploded = tile_ranges.selectExpr(
        "*", f"explode(sequence({zooms[0]}, {max_zoom})) AS z"
    )
    for axis in "xy":
        first, last = (
            f"shiftright({end}_{axis}, {max_zoom} - z)" for end in ("first", "last")
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {axis}"
        )
    return exploded.select("z", "x", "y", *shapes.columns)
