import math
import random
import struct
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from editpulse.functions import dates, sphere, tags, tiles, wkb
from editpulse.functions.hexagons import with_h3_index
from tests.brute_force import read_wkb
from tests.compare import physical_plan
from tests.tables import create_dataframe, tile_to_quadkey, lon_lat_to_tile, wkb_point


def values(df, *columns) -> list:
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return rows if len(columns) > 1 else [row[0] for row in rows]


def lon_lat_columns() -> tuple:
    return F.col("lon"), F.col("lat")


def test_wkb_points_round_trip_exactly(spark):
    uniform = random.Random(1).uniform
    points = [(uniform(-180, 180), uniform(-90, 90)) for _ in range(500)]
    points += [
        (0.0, 5e-324),
        (-180.0, 90.0),
        (2.0**-1022, -1e-300),
        (math.nextafter(64, 0), 64.0),
    ]
    encoded = [wkb_point(*point) for point in points]
    df = wkb.with_point_coordinates(
        create_dataframe(spark, zip([*encoded, None]), "data binary"), "data"
    )

    assert values(df, "lon", "lat") == [*points, (None, None)]
    assert values(df, wkb.point_to_wkb(*lon_lat_columns())) == [*encoded, None]


@pytest.mark.parametrize(
    "data", [struct.pack(">BIdd", 0, 1, 1, 2), wkb_point(1, 2)[:-1], b""]
)
def test_rejects_big_endian_or_truncated_wkb(spark, data):
    with pytest.raises(Exception, match="Not a little-endian WKB point"):
        wkb.with_point_coordinates(
            create_dataframe(spark, [(data,)], "data binary"), "data"
        ).collect()


def test_geometry_type_depends_on_vertex_count(spark):
    vertices = [(0.5, 1.0), (2.0, -1.0), (3.0, 4.0)]
    rows = [(vertices[:1],), (None,), (vertices[:2],), ([],), (vertices,)]
    df = create_dataframe(
        spark, rows, "corners array<struct<lon double, lat double>>"
    ).coalesce(1)
    assert [
        data and read_wkb(data)
        for data in values(df, wkb.corners_to_wkb(F.col("corners")))
    ] == [
        ("Point", vertices[:1]),
        None,
        ("LineString", vertices[:2]),
        None,
        ("Polygon", [*vertices, vertices[0]]),
    ]


@pytest.mark.parametrize("zoom", [1, 8, 15, 18])
def test_quadkeys_match_reference_implementation(spark, zoom):
    uniform = random.Random(zoom).uniform
    points = [(uniform(-180, 180), uniform(-90, 90)) for _ in range(200)]
    points += [(0.0, 0.0), (180.0, 90.0), (-180.0, -90.0)]
    df = create_dataframe(spark, [*points, (None, 1.0)], "lon double, lat double")
    df = df.withColumn("key", tiles.quadkey_at(*lon_lat_columns(), zoom))

    expected = [
        (tile_to_quadkey(*lon_lat_to_tile(*p, zoom), zoom), *lon_lat_to_tile(*p, zoom))
        for p in points
    ]
    actual = values(df, "key", tiles.quadkey_x("key"), tiles.quadkey_y("key"))
    assert actual == [*expected, (None, None, None)]


def test_spherical_distances_and_areas_match_known_values(spark):
    boxes = [
        (0, 0, 90, 0),
        (0, -90, 0, 90),
        (-180, 3, 180, 3),
        (0, 0, 90, 90),
        (None, 0, 1, 1),
    ]
    df = create_dataframe(spark, boxes, "a double, b double, c double, d double")
    bounds = [F.col(name) for name in "abcd"]
    quarter_circle_km = math.pi / 2 * 6371.01
    octant_m2 = math.pi / 2 * 6371010**2

    distances = values(df, sphere.distance_km(*bounds))
    assert distances == pytest.approx(
        [quarter_circle_km, 2 * quarter_circle_km, 0, quarter_circle_km, None], abs=1e-9
    )
    assert values(df, sphere.box_area_m2(*bounds)) == pytest.approx(
        [0, 0, 0, octant_m2, None]
    )


def test_parses_hashtags_and_editor_name_verbatim(spark):
    tag_maps = [
        {},
        {"hashtags": "", "created_by": " x"},
        {"hashtags": "#A; #a ;;#b", "created_by": "E 1"},
    ]
    df = create_dataframe(spark, [(m,) for m in tag_maps], "tags map<string,string>")
    tags_col = F.col("tags")
    raw_hashtags = tags.parse_hashtags(tags_col)
    assert values(
        df,
        raw_hashtags,
        tags.normalize_hashtags(raw_hashtags),
        tags.parse_editor_name(tags_col),
    ) == [
        (None, None, None),
        ([""], [], ""),
        (["#A", " #a ", "", "#b"], ["#a", "#b"], "E"),
    ]


def test_histogram_counts_exact_entries(spark):
    arrays = [
        None,
        [],
        [""],
        ["b", "a", "B", "b", "", "b"],
        [str(n % 977) for n in range(5000)],
    ]
    df = create_dataframe(
        spark, [(entries,) for entries in arrays], "entries array<string>"
    )
    assert values(df, tags.histogram(F.col("entries"))) == [
        Counter(entries) for entries in arrays
    ]


def test_date_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    df = create_dataframe(spark, [(date(2024, 3, 31),)], "day date")
    millis = dates.epoch_millis("day")
    date_cols = (
        dates.mid_month("day"),
        dates.week_start("day"),
        dates.day_from_epoch_millis(millis),
    )

    assert values(df, *date_cols) == [
        (date(2024, 3, 15), date(2024, 3, 25), date(2024, 3, 31))
    ]
    assert values(df, dates.epoch_seconds("day"), millis) == [
        (1711843200, 1711843200000)
    ]


def test_first_month_after():
    assert dates.first_month_after(date(2024, 7, 14)) == date(2024, 7, 1)
    assert dates.first_month_after(date(2024, 7, 15)) == date(2024, 8, 1)
    assert dates.first_month_after(date(2024, 12, 31)) == date(2025, 1, 1)


@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "cell"),
    [
        (0.0, 0.0, 0, "8075fffffffffff"),
        (0.0, 0.0, 8, "88754e6499fffff"),
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (52.516262, 13.377704, 8, "881f1d4887fffff"),
        (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (55.71290588, 37.79506683, 15, "8f11aa6a38826f6"),
        (None, 1.0, 8, None),
    ],
)
def test_h3_index_matches_known_cells(spark, lat, lon, resolution, cell):
    df = create_dataframe(spark, [(lon, lat)], "lon double, lat double")
    assert values(with_h3_index(df, resolution), "h3") == [cell]


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_h3_cells_tile_the_globe(spark, resolution):
    """Check that inconsistent indexing across icosahedron faces does not duplicate or split cells."""
    points_df = spark.range(400_000).selectExpr(
        "(id * 137.50776405003785D) % 360 - 180 AS lon",
        "degrees(asin(id / 200000 - 1)) AS lat",
    )
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    width = F.greatest(*(F.max(axis) - F.min(axis) for axis in axes))
    cells_df = (
        with_h3_index(points_df, resolution).groupBy("h3").agg(width.alias("width"))
    )
    cell_count, max_width = cells_df.agg(F.count("*"), F.max("width")).first()
    assert cell_count == 2 + 120 * 7**resolution
    assert max_width < 0.45 / math.sqrt(7) ** resolution


def test_join_on_h3_does_not_recompute_index(spark):
    df = wkb.with_point_coordinates(
        create_dataframe(spark, [(wkb_point(0, 0),)], "data binary").repartition(2),
        "data",
    )
    joined_df = with_h3_index(df, 8).join(
        create_dataframe(spark, [("88754e6499fffff",)], "h3 string"), "h3"
    )
    assert joined_df.count() == 1
    assert physical_plan(joined_df).count("conv(") == 2
