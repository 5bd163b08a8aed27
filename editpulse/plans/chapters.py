"""Chapter datasets: latest attributes, geographic footprints, tile overlaps and mapathons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions import tiles
from editpulse.functions.numbers import sum_columns
from editpulse.operators.hull import convex_hulls, explode_hull_vertices
from editpulse.operators.overlap import count_shared_items
from editpulse.operators.windows import top_n_per_group
from editpulse.plans.mappers import get_first_edit_days

# Mapathon detection groups edits by tile at this zoom (about 40 km across).
MAPATHON_ZOOM = 10


def index(edits: DataFrame) -> DataFrame:
    """Return the attributes from the latest edit for each chapter id, including the null id."""
    attributes = ("chapter", "city", "country", "university")
    order_by = [F.desc("edit_day"), F.desc("uid"), *map(F.asc_nulls_last, attributes)]
    latest = top_n_per_group(edits, ["chapter_id"], order_by, 1)
    return latest.select(
        "chapter_id", *attributes, F.col("chapter").alias("chapter_name")
    )


def compute_footprints(points: DataFrame) -> DataFrame:
    """Return the convex hull vertices of each chapter's mapped points."""
    hulls = convex_hulls(points.dropna(subset="chapter_id"), ["chapter_id"])
    vertices = explode_hull_vertices(hulls, "chapter_id", "points")
    return vertices.select("chapter_id", "position", "lon", "lat", "points")


def compute_tile_overlaps(edits: DataFrame) -> DataFrame:
    """Return chapter pairs that share tiles, with the Jaccard similarity of their tile sets."""
    chapter_edits = edits.dropna(subset="chapter_id")
    pairs = count_shared_items(chapter_edits, "chapter_id", "quadkey")
    pairs = pairs.toDF("chapter_a", "chapter_b", "shared_tiles")
    tile_counts = chapter_edits.groupBy("chapter_id").agg(F.count_distinct("quadkey"))
    for side in "ab":
        pairs = pairs.join(
            tile_counts.toDF(f"chapter_{side}", f"tiles_{side}"), f"chapter_{side}"
        )
    return pairs.selectExpr(
        "chapter_a",
        "chapter_b",
        "shared_tiles",
        "tiles_a",
        "tiles_b",
        "shared_tiles / (tiles_a + tiles_b - shared_tiles) AS jaccard",
    )


def mapathon_days(edits: DataFrame, min_mappers: int) -> DataFrame:
    """Find days when at least ``min_mappers`` members of a chapter edited the same area.

    Each event includes its most frequent hashtag.
    """
    event_keys = ["chapter_id", "edit_day", "quadkey"]
    area_edits = edits.dropna(subset="chapter_id").withColumn(
        "quadkey", tiles.parent("quadkey", MAPATHON_ZOOM)
    )
    # Including the day in the join key reduces skew from highly active mappers.
    first_days = get_first_edit_days(edits).selectExpr(
        "uid", "first_day AS edit_day", "true AS debut"
    )
    events = (
        area_edits.groupBy(*event_keys, "uid")
        .agg(*sum_columns("all_feats"))
        .join(first_days, ["uid", "edit_day"], "left")
        .groupBy(*event_keys)
        .agg(
            F.count("*").alias("mappers"),
            F.count("debut").alias("newcomers"),
            *sum_columns("all_feats"),
        )
        .filter(F.col("mappers") >= min_mappers)
    )
    hashtag_counts = (
        area_edits.select(*event_keys, F.explode("hashtags").alias("top_hashtag"))
        .filter(F.col("top_hashtag") != "")
        .groupBy(*event_keys, "top_hashtag")
        .count()
    )
    top_hashtags = top_n_per_group(
        hashtag_counts, event_keys, [F.desc("count"), "top_hashtag"], 1
    )
    return events.join(top_hashtags.drop("count", "rank"), event_keys, "left")
