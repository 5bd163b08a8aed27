"""Schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


POINT = StructType(_fields(DoubleType(), "lon", "lat"))
TAGS = MapType(StringType(), StringType())

BOUNDS = ("min_lat", "min_lon", "max_lat", "max_lon")
COUNTERS = (
    "new_highways",
    "new_buildings",
    "new_amenities",
    "edited_highways",
    "edited_buildings",
    "edited_amenities",
    "new_features",
    "edited_features",
    "edited_vertices",
    "edited_elements",
    "deleted_elements",
    "deleted_nodes",
)
COUNTRY_COLUMNS = ("edit_country", "edit_a3", "edit_continent", "edit_subregion")

CHANGESETS = StructType(
    _fields(LongType(), "id", "uid")
    + _fields(TimestampNTZType(), "created_at", "closed_at")
    + _fields(LongType(), "num_changes", "comments_count")
    + _fields(DoubleType(), *BOUNDS)
    + _fields(TAGS, "tags")
)

PLANET_HISTORY = StructType(
    _fields(LongType(), "id")
    + _fields(StringType(), "element_type")
    + _fields(IntegerType(), "element_version")
    + _fields(BooleanType(), "visible")
    + _fields(LongType(), "changeset", "uid")
    + _fields(TimestampNTZType(), "edited_at")
    + _fields(DoubleType(), "lat", "lon")
    + _fields(TAGS, "tags")
)

MEMBERS = StructType(
    _fields(LongType(), "uid", "chapter_id")
    + _fields(StringType(), "chapter", "city", "country", "university")
    + _fields(DoubleType(), "chapter_lon", "chapter_lat")
    + _fields(StringType(), "gender")
)

COUNTRIES = StructType(
    _fields(StringType(), *COUNTRY_COLUMNS)
    + _fields(ArrayType(ArrayType(POINT)), "rings")
)

DAILY_STATS = StructType(
    _fields(DateType(), "edit_day")
    + _fields(StringType(), "quadkey")
    + _fields(BinaryType(), "centroid", "convex_hull")
    + _fields(LongType(), *COUNTERS, "sum_edits", "arbitrary_changeset")
    + _fields(ArrayType(LongType()), "sample_changeset_ids")
    + _fields(LongType(), "total_changesets")
    + _fields(DoubleType(), "min_lon", "max_lon", "min_lat", "max_lat", "total_area")
    + _fields(MapType(StringType(), LongType()), "tools")
    + _fields(ArrayType(StringType()), "hashtags")
    + MEMBERS.fields
    + _fields(DoubleType(), "km_to_university")
    + _fields(StringType(), "ds")
)

CHANGESET_FEED = StructType(
    _fields(LongType(), "seq")
    + _fields(TimestampNTZType(), "received_at")
    + CHANGESETS.fields
)

MEMBER_UPDATES = StructType(
    _fields(LongType(), "seq")
    + _fields(TimestampNTZType(), "pulled_at")
    + _fields(BooleanType(), "removed")
    + MEMBERS.fields
)

CHANGESET_REVIEWS = StructType(
    [
        StructField("changeset", LongType()),
        StructField("reviewed_at", TimestampNTZType()),
        StructField("verdict", StringType()),
    ]
)

# The element history, aggregated to the per-changeset counts that the rollup needs.
ELEMENT_COUNTS = StructType(_fields(LongType(), "changeset", *COUNTERS))

TABLES = {
    "changesets": CHANGESETS,
    "planet_history": PLANET_HISTORY,
    "members": MEMBERS,
    "countries": COUNTRIES,
    "daily_stats": DAILY_STATS,
    "changeset_feed": CHANGESET_FEED,
    "member_updates": MEMBER_UPDATES,
    "reviewed_changesets": CHANGESETS,
    "reviewed_history": PLANET_HISTORY,
    "changeset_reviews": CHANGESET_REVIEWS,
}
