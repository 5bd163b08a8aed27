"""Vector tile archives for the web map, written without dropping any features.

Each layer is partitioned into archives by area and period, with names independent of data volume.
The manifest and archive headers record coverage, so a map loads only the archives in view.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import tiles
from editpulse.functions.numbers import clamp
from editpulse.operators.joins import lookup_join
from editpulse.sinks.files import Export, write_json_array
from editpulse.sinks.tile_formats import (
    EXTENT,
    encode_piece,
    encode_archive_framing,
    tile_id,
)
from editpulse.storage.location import Location, staging_folder
from editpulse.storage.scratch import checkpoint, materialize

MANIFEST = "archives.json"
OUTPUT_FILE_SUFFIXES = (".pmtiles", MANIFEST)

PERIOD_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}

# Target number of features per piece when a large tile is split for encoding.
PIECE_FEATURES = 50_000

# Duplicate features are distributed across pieces in batches of up to this size.
_RUN = 100

# Boxes are clipped this far outside their tile so that the clipped edge is never rendered.
_BUFFER = 64

_RENAMING_THREADS = 16

_ARCHIVE_KEYS = ("layer", "area", "period", "part")
_TILE_KEYS = (*_ARCHIVE_KEYS, "z", "x", "y")
_PIECE_KEYS = (*_TILE_KEYS, "piece")
_BBOX_COLUMNS = ("west", "south", "east", "north")
_PIECE_SCHEMA = """
    file string, layer string, area string, period string, part bigint,
    z bigint, tile bigint, piece bigint,
    features bigint, plain_bytes bigint, crc bigint, shift bigint, bytes bigint, content binary
"""
_ARCHIVE_SCHEMA = """
    file string, layer string, area string, period string, part bigint,
    west double, south double, east double, north double, min_zoom bigint, max_zoom bigint,
    tiles bigint, features bigint, bytes bigint,
    around array<struct<content binary, piece bigint, tile bigint>>
"""


@dataclass(frozen=True)
class ArchiveLayout:
    """Partitioning of features into archive files. Finer layouts increase write parallelism."""

    # Each archive covers one tile at this zoom, identified by its quadkey.
    area_zoom: int = 1
    period: str = "year"
    # Number of hash partitions. Features are assigned by a hash of their content.
    parts: int = 1

    def __post_init__(self):
        if self.period not in PERIOD_FORMATS or min(self.area_zoom, self.parts) < 1:
            raise ValueError(
                f"Need a positive zoom and parts, and one of {list(PERIOD_FORMATS)}"
            )

    def assign(self, features: DataFrame) -> DataFrame:
        quadkey = F.right(tiles.quadkey(F.col("x"), F.col("y"), tiles.MAX_ZOOM), "z")
        day = F.expr("date_from_unix_date(int(floor(timestamp / 86400)))")
        key = {
            "area": tiles.parent(quadkey, self.area_zoom),
            "period": F.date_format(day, PERIOD_FORMATS[self.period]),
            "part": F.pmod(F.xxhash64(*features.columns), F.lit(self.parts)),
        }
        return features.withColumns(key)


def _format_archive_name(key: Mapping[str, object]) -> str:
    return "-".join(str(key[name]) for name in _ARCHIVE_KEYS)


def _get_tile_bounds(area: str) -> tuple[float, float, float, float]:
    """Return the (west, south, east, north) bounds of the tile with quadkey ``area``."""
    x, y = (
        int("".join(str(int(digit) >> bit & 1) for digit in area), 2) for bit in (0, 1)
    )
    west, east = ((x + offset) / 2 ** len(area) * 360 - 180 for offset in (0, 1))
    north, south = (
        math.degrees(
            math.atan(math.sinh(math.pi - math.tau * (y + offset) / 2 ** len(area)))
        )
        for offset in (0, 1)
    )
    return west, south, east, north


def write_archives(
    features: DataFrame,
    properties: Mapping[str, Sequence[str]],
    folder: Location,
    layout: ArchiveLayout,
) -> Export:
    """Write ``<layer>-<area>-<period>-<part>.pmtiles`` files to a new folder; return the manifest.

    ``features`` must have ``layer``, tile, ``timestamp``, bounding box and ``is_box`` columns.
    ``properties`` maps each layer to its integer property columns.
    """

    def build_archive_metadata(pieces: pa.Table) -> pa.Table:
        key = {name: pieces[name][0].as_py() for name in _ARCHIVE_KEYS}
        layer = key["layer"]
        title = _format_archive_name(key)
        bounds = _get_tile_bounds(key["area"])
        zooms = pieces["z"].unique().to_pylist()
        by_tile = defaultdict(list)
        for piece in pieces.sort_by(
            [("tile", "ascending"), ("piece", "ascending")]
        ).to_pylist():
            by_tile[piece["tile"]].append(piece)
        framing = encode_archive_framing(
            title, layer, properties[layer], by_tile, zooms, bounds
        )
        tile_ids = [*by_tile, max(by_tile) + 1]
        metadata = {
            "file": f"{title}.pmtiles",
            **key,
            **dict(zip(_BBOX_COLUMNS, bounds)),
            "min_zoom": min(zooms),
            "max_zoom": max(zooms),
            "tiles": len(by_tile),
            "features": sum(pieces["features"].to_pylist()),
            "bytes": sum(pieces["bytes"].to_pylist()) + sum(map(len, framing)),
            "around": [
                {"content": data, "piece": -1, "tile": tile}
                for tile, data in zip(tile_ids, framing)
            ],
        }
        return pa.Table.from_pylist([metadata])

    # A checkpoint is read row by row, whereas Parquet would buffer thousands of pieces at once.
    pieces = checkpoint(
        _encoded(
            _split_into_pieces(_to_tile_coordinates(layout.assign(features))),
            properties,
        )
    )
    grouped = pieces.drop("content").groupBy(*_ARCHIVE_KEYS)
    archives = checkpoint(grouped.applyInArrow(build_archive_metadata, _ARCHIVE_SCHEMA))
    framing = archives.select("file", F.inline("around"))
    _write_files(pieces.select(*framing.columns).union(framing), folder)
    return write_json_array(archives.drop("around").orderBy("file"), folder / MANIFEST)


def _split_into_pieces(features: DataFrame) -> DataFrame:
    """Assign each tile's features a ``piece`` by content hash; count duplicates in ``copies``."""
    counts = materialize(
        features.groupBy(*features.columns).agg(F.count("*").alias("copies"))
    )
    num_pieces = F.ceil(F.sum("copies") / PIECE_FEATURES).alias("pieces")
    large_tiles = materialize(
        counts.groupBy(*_TILE_KEYS).agg(num_pieces).filter("pieces > 1")
    )
    batches = lookup_join(
        counts, large_tiles, _TILE_KEYS, "left", spread_by=features.columns
    ).selectExpr("*", f"explode(sequence(0, copies - 1, {_RUN})) AS run")
    piece = F.pmod(F.xxhash64("run", *features.columns), F.coalesce("pieces", F.lit(1)))
    copies = F.least(F.col("copies") - F.col("run"), F.lit(_RUN))
    return batches.select(
        *features.columns, piece.alias("piece"), copies.alias("copies")
    )


def _encoded(features: DataFrame, properties: Mapping[str, Sequence[str]]) -> DataFrame:
    """Encode each piece as one row. Value indices are consecutive across a tile's pieces."""

    def encode_group(rows: pa.Table, piece_offsets: pa.Table) -> pa.Table:
        [piece] = piece_offsets.to_pylist()
        metadata = {name: piece[name] for name in (*_ARCHIVE_KEYS, "z", "piece")}
        metadata["file"] = f"{_format_archive_name(piece)}.pmtiles"
        metadata["tile"] = tile_id(piece["z"], piece["x"], piece["y"])
        encoded = encode_piece(properties[piece["layer"]], rows, piece["first_value"])
        return pa.Table.from_pylist([metadata | encoded])

    layer_values = (
        F.when(F.col("layer") == layer, F.array(*names))
        for layer, names in properties.items()
    )
    values = features.select(
        *_PIECE_KEYS, F.explode(F.coalesce(*layer_values)).alias("value")
    )
    counts = values.groupBy(*_PIECE_KEYS).agg(F.count_distinct("value").alias("listed"))
    running_count = F.sum("listed").over(
        Window.partitionBy(*_TILE_KEYS).orderBy("piece")
    )
    offsets = counts.select(*_PIECE_KEYS, running_count - F.col("listed")).toDF(
        *_PIECE_KEYS, "first_value"
    )
    grouped = features.groupBy(*_PIECE_KEYS).cogroup(offsets.groupBy(*_PIECE_KEYS))
    return grouped.applyInArrow(encode_group, _PIECE_SCHEMA)


def _to_tile_coordinates(features: DataFrame) -> DataFrame:
    """Convert shapes to tile-local coordinates. Boxes are at least 1x1 so they remain visible."""

    def to_tile_units(position: Column, axis: str) -> Column:
        offset = (position * F.pow(2.0, "z") - F.col(axis)) * EXTENT
        return F.floor(clamp(offset, -_BUFFER, EXTENT + _BUFFER))

    left, right = (
        to_tile_units(tiles.world_x(F.col(side)), "x") for side in ("west", "east")
    )
    top, bottom = (
        to_tile_units(tiles.world_y(F.col(side)), "y") for side in ("north", "south")
    )
    min_size = F.col("is_box").cast("int")
    geometry_columns = {
        "left": left,
        "top": top,
        "width": F.greatest(right - left, min_size),
        "height": F.greatest(bottom - top, min_size),
    }
    return features.withColumns(geometry_columns).drop(*_BBOX_COLUMNS, "is_box")


def _write_files(pieces: DataFrame, folder: Location) -> None:
    """Write archives with the text writer, which preserves bytes, as Spark has no binary writer.

    Tasks write in parallel, and a retried task still produces one file. The writer appends a line
    separator to each value, so each piece's trailing null byte is stripped and set as ``lineSep``.
    """

    def move_part_file(partition: Location) -> None:
        partition.children("part-")[0].move_to(
            folder / partition.name.removeprefix("file=")
        )

    with staging_folder(folder) as staging, ThreadPoolExecutor(
        _RENAMING_THREADS
    ) as pool:
        ordered = pieces.repartition("file").sortWithinPartitions(
            "file", "tile", "piece"
        )
        contents = ordered.selectExpr(
            "file", "string(substring(content, 1, length(content) - 1))"
        )
        # Override any session-level record limit, which would split an archive into several files.
        writer = contents.write.option("maxRecordsPerFile", 0).partitionBy("file")
        writer.text(str(staging), compression="none", lineSep="\0")
        list(pool.map(move_part_file, staging.children("file=")))
