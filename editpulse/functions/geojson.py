"""Convert between flat rows and GeoJSON feature structs that Spark can write directly as JSON.

A flat row is a point if it has ``lon`` and ``lat``, and otherwise a four-column bounding box.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_POINT_COLUMNS = ("lon", "lat")
_BBOX_COLUMNS = ("west", "south", "east", "north")


def to_features(df: DataFrame, properties: Sequence[str] | None = None) -> DataFrame:
    """Convert each row to a GeoJSON feature. ``properties`` defaults to all non-geometry columns.

    A bounding box becomes a closed counter-clockwise ring of five points, even if it has zero
    width or height.
    """
    if "lon" in df.columns:
        geom_type = "Point"
        coordinates = F.array(*_POINT_COLUMNS)
    else:
        west, south, east, north = _BBOX_COLUMNS
        ring = [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]
        geom_type = "Polygon"
        coordinates = F.array(F.array(*(F.array(*corner) for corner in ring)))
    properties = properties or [
        name for name in df.columns if name not in _POINT_COLUMNS + _BBOX_COLUMNS
    ]
    return df.select(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        F.struct(
            F.lit(geom_type).alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
    )


def from_features(features: DataFrame) -> DataFrame:
    """Flatten features produced by :func:`to_features` back into rows."""
    coordinates = F.col("geometry.coordinates")
    if (
        features.schema["geometry"].dataType["coordinates"].dataType.elementType
        == DoubleType()
    ):
        names, positions = _POINT_COLUMNS, [coordinates]
    else:
        ring = coordinates[0]
        names, positions = _BBOX_COLUMNS, [ring[0], ring[2]]
    values = (position[axis] for position in positions for axis in (0, 1))
    coordinate_cols = (value.alias(name) for name, value in zip(names, values))
    return features.select("properties.*", *coordinate_cols)
