"""The tile archives, decoded again by an independent reader."""

import math
import struct
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from editpulse import jobs
from editpulse.sinks import archives, tile_formats
from editpulse.sinks.tile_formats import EXTENT, tile_id
from editpulse.storage.location import Location
from tests import brute_force
from tests.compare import assert_same_rows, run_sql_definition, collect_records
from tests.tables import (
    create_dataframe,
    stat,
    tile_to_quadkey,
    lon_lat_to_tile,
    write_tables,
)
from tests.tile_reader import read_archive, read_features


def assert_bounds_match_area(listed: dict, content: bytes) -> None:
    sides = west, south, east, north = [
        listed[x] for x in ("west", "south", "east", "north")
    ]
    assert list(struct.unpack_from("<4i", content, 102)) == [
        round(side * 1e7) for side in sides
    ]
    zoom = len(listed["area"])
    for corner in ((west + 1e-6, north - 1e-6), (east - 1e-6, south + 1e-6)):
        assert tile_to_quadkey(*lon_lat_to_tile(*corner, zoom), zoom) == listed["area"]
    assert east - west == 360 / 2**zoom


def decoded(folder: Path, manifest: list[dict]) -> list[dict]:
    """The features of all archives, each of which has to be as the manifest describes it."""
    features = []
    for listed in manifest:
        content = (folder / "archives" / listed["file"]).read_bytes()
        metadata, tiles = read_archive(content)
        found = [
            {
                "layer": layer,
                "z": z,
                "x": x,
                "y": y,
                "properties": properties,
                "corners": corners,
            }
            for (z, x, y), tile in tiles.items()
            for layer, properties, corners in read_features(tile)
        ]
        assert [layer["id"] for layer in metadata["vector_layers"]] == [listed["layer"]]
        sizes = len(content), len(tiles), len(found)
        assert sizes == (listed["bytes"], listed["tiles"], listed["features"])
        for feature in found:
            moment = datetime.fromtimestamp(feature["properties"]["timestamp"], UTC)
            assert moment.isoformat().startswith(listed["period"])
            assert tile_to_quadkey(feature["x"], feature["y"], feature["z"]).startswith(
                listed["area"]
            )
        assert_bounds_match_area(listed, content)
        features += found
    return features


def test_every_feature_is_in_its_tiles(spark, data_dir, tmp_path):
    manifest = collect_records(
        jobs.vector_tile_archive(spark, data_dir, output=str(tmp_path), area_zoom=2)
    )
    tile = ("layer", "z", "x", "y")
    totals = []
    for key, features in brute_force.group_rows(
        decoded(tmp_path, manifest), *tile
    ).items():
        all_feats = sum(feature["properties"]["all_feats"] for feature in features)
        totals.append(dict(zip(tile, key), features=len(features), all_feats=all_feats))
    assert_same_rows(totals, run_sql_definition(data_dir, "map_tile_build"))


def test_parts_split_a_crowded_tile_and_a_rerun_leaves_no_stale_archive(
    spark, tmp_path
):
    rows = [stat(uid, new_features=uid) for uid in range(300)]
    data_dir = write_tables(tmp_path, daily_stats=rows)
    output = str(tmp_path)
    split = collect_records(
        jobs.vector_tile_archive(spark, data_dir, output=output, period="day", parts=3)
    )
    assert [70 < x["features"] < 130 for x in split if x["layer"] == "z15agg"] == [
        True
    ] * 3

    whole = {
        row.file
        for row in jobs.vector_tile_archive(spark, data_dir, output=output).collect()
    }
    assert len(whole) == 4 and "z15agg-1-2024-0.pmtiles" in whole
    assert {file.name for file in tmp_path.glob("archives/[!.]*")} == {
        *whole,
        "archives.json",
    }

    (tmp_path / "archives/notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        jobs.vector_tile_archive(spark, data_dir, output=output)


def test_a_crowded_tile_is_encoded_in_pieces_and_comes_back_whole(
    spark, tmp_path, monkeypatch, as_if_large
):
    drawing = tile_formats._drawing

    def bounded_drawing(boxes):
        if len(boxes) > 1500:
            raise MemoryError(f"{len(boxes)} features at once")
        return drawing(boxes)

    # Tasks cannot import the tests, so the function has to travel with them.
    bounded_drawing.__module__ = tile_formats.__name__
    monkeypatch.setattr(tile_formats, "_drawing", bounded_drawing)
    monkeypatch.setattr(archives, "PIECE_FEATURES", 500, raising=False)
    counts = [*range(-1000, 1000), None, *[7] * 3050]
    features = create_dataframe(
        spark, [(count,) for count in counts], "edits long"
    ).selectExpr(
        *("edits", "'map' layer", "1 z", "1 x", "0 y", "0L timestamp", "false is_box"),
        *(f"10D {side}" for side in ("west", "south", "east", "north")),
    )
    folder = Location(spark, tmp_path / "archives")
    layout = archives.ArchiveLayout()
    manifest = archives.write_archives(
        features, {"map": ["timestamp", "edits"]}, folder, layout
    )
    [listed] = collect_records(manifest.read())
    found = [
        feature["properties"].get("edits") for feature in decoded(tmp_path, [listed])
    ]
    assert sorted(found, key=str) == sorted(counts, key=str)

    # Browsers read only one gzip stream of a tile.
    content = (tmp_path / "archives" / listed["file"]).read_bytes()
    start, size = struct.unpack_from("<2Q", content, 56)
    stream = zlib.decompressobj(wbits=31)
    stream.decompress(content[start : start + size])
    assert stream.eof and not stream.unused_data


def test_shapes_and_properties_come_back(spark, tmp_path):
    row = stat(
        lon=36.8,
        lat=-1.3,
        reach=0.25,
        chapter_id=None,
        new_features=2**40,
        new_highways=3,
    )
    data_dir = write_tables(tmp_path, daily_stats=[row])
    manifest = collect_records(
        jobs.vector_tile_archive(spark, data_dir, output=str(tmp_path))
    )
    features = decoded(tmp_path, manifest)
    assert sorted(feature["z"] for feature in features) == [2, 3, 4, 5, 6, 6]

    monday, wednesday = 1_714_348_800, 1_714_521_600
    clockwise = [(36.55, -1.05), (37.05, -1.05), (37.05, -1.55), (36.55, -1.55)]
    for feature in features:
        z, x, y = (feature[axis] for axis in "zxy")
        classes = {"amenities": 0, "buildings": 0, "highways": 3} if z == 6 else {}
        timestamp = monday if feature["layer"] == "z8agg" else wednesday
        assert feature["properties"] == {
            "timestamp": timestamp,
            "all_feats": 2**40,
            **classes,
        }
        expected = clockwise if feature["layer"] == "z15agg_bbox" else [(36.8, -1.3)]
        for (right, down), corner in zip(feature["corners"], expected, strict=True):
            lon = (x + right) / 2**z * 360 - 180
            lat = math.degrees(
                math.atan(math.sinh(math.pi * (1 - 2 * (y + down) / 2**z)))
            )
            assert (lon, lat) == pytest.approx(corner, abs=360 / 2**z / EXTENT)


def test_tile_ids_of_the_specification():
    tiles = [
        (0, 0, 0),
        (1, 0, 0),
        (1, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (2, 0, 0),
        (12, 3423, 1763),
    ]
    assert [tile_id(*tile) for tile in tiles] == [0, 1, 2, 3, 4, 5, 19_078_479]
