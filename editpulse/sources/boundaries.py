"""Reader that maps published country boundaries to the ``countries`` table schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each column to its source attribute in the public admin-0 country layers.
ADMIN_ATTRIBUTES = {
    "edit_country": "NAME",
    "edit_a3": "ADM0_A3",
    "edit_continent": "CONTINENT",
    "edit_subregion": "SUBREGION",
}

_RINGS_TYPE = "array<array<array<double>>>"


def read_boundaries(
    spark: SparkSession, path: str, attributes: Mapping[str, str] = ADMIN_ATTRIBUTES
) -> DataFrame:
    """Read polygons and multipolygons from a GeoJSON feature collection, one row per feature.

    Mainland, islands and holes are flattened into ``rings``; the even-odd rule distinguishes them.
    """
    properties = ", ".join(f"`{name}` string" for name in attributes.values())
    feature_ddl = f"properties struct<{properties}>, geometry struct<type string, coordinates string>"
    collection_df = spark.read.json(
        path, f"features array<struct<{feature_ddl}>>", multiLine=True, mode="FAILFAST"
    )

    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    positions = (
        F.when(geometry_type == "Polygon", F.from_json(coordinates, _RINGS_TYPE))
        .when(
            geometry_type == "MultiPolygon",
            F.flatten(F.from_json(coordinates, f"array<{_RINGS_TYPE}>")),
        )
        .otherwise(
            F.raise_error(
                F.format_string("A country has to be an area, not %s", geometry_type)
            )
        )
    )
    rings = F.transform(
        positions,
        lambda ring: F.transform(
            ring, lambda pt: F.struct(pt[0].alias("lon"), pt[1].alias("lat"))
        ),
    )
    return collection_df.select(F.inline("features")).select(
        *(
            F.col("properties")[source].alias(name)
            for name, source in attributes.items()
        ),
        rings.alias("rings"),
    )
