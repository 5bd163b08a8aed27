"""Builders for small test input tables. All names, places and text are synthetic."""

import math
import struct
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editpulse.defaults import SNAPSHOT
from editpulse.sources.schemas import COUNTERS, TABLES


def create_dataframe(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows to a data directory and return its path. Other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        if not (data_dir / f"{name}.parquet").is_dir():
            _write(name, tables.get(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_file(data_dir: Path, table: str, rows: list[dict]) -> Path:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    _write(table, rows, file)
    return file


def _write(table: str, rows: list[dict], path: Path) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def tile_to_quadkey(x: int, y: int, zoom: int = 15) -> str:
    return "".join(
        str((x >> bit & 1) + 2 * (y >> bit & 1)) for bit in reversed(range(zoom))
    )


def lon_lat_to_tile(lon: float, lat: float, zoom: int = 15) -> tuple[int, int]:
    mercator_y = math.asinh(math.tan(math.radians(lat)))
    normalized_coords = (lon + 180) / 360, 0.5 - mercator_y / math.tau
    return tuple(
        min(max(math.floor(coord * 2**zoom), 0), 2**zoom - 1)
        for coord in normalized_coords
    )


def wkb_point(lon: float, lat: float) -> bytes:
    return struct.pack("<BIdd", 1, 1, lon, lat)


def make_member(uid: int = 1, chapter_id: int | None = 10, **overrides) -> dict:
    return {
        "uid": uid,
        "chapter_id": chapter_id,
        "chapter": f"Chapter {chapter_id}",
        "city": "Northtown",
        "country": "Westland",
        "university": "Northtown College",
        "chapter_lon": 5.0,
        "chapter_lat": 5.0,
        "gender": "Female",
    } | overrides


def _make_bbox(lon: float, lat: float, reach: float) -> dict:
    return {
        "min_lon": max(lon - reach, -180),
        "max_lon": min(lon + reach, 180),
        "min_lat": max(lat - reach, -90),
        "max_lat": min(lat + reach, 90),
    }


def make_changeset(
    id: int, uid: int | None = 1, lon=5.0, lat=5.0, reach=2**-10, **overrides
) -> dict:
    return {
        "id": id,
        "uid": uid,
        "created_at": datetime(2024, 5, 1, 10),
        "closed_at": datetime(2024, 5, 1, 11),
        "num_changes": 1,
        "comments_count": 0,
        **_make_bbox(lon, lat, reach),
        "tags": {},
    } | overrides


def version(id: int, changeset: int, number: int = 1, **overrides) -> dict:
    return {
        "id": id,
        "element_type": "way",
        "element_version": number,
        "visible": True,
        "changeset": changeset,
        "uid": 1,
        "edited_at": datetime(2024, 5, 1, 10),
        "tags": {"building": "yes"},
    } | overrides


def stat(
    uid=1, day=date(2024, 5, 1), lon=5.0, lat=5.0, reach=2**-10, **overrides
) -> dict:
    """Build a daily_stats row for a published snapshot."""
    return {
        "edit_day": day,
        "quadkey": tile_to_quadkey(*lon_lat_to_tile(lon, lat)),
        "centroid": wkb_point(lon, lat),
        "convex_hull": wkb_point(lon, lat),
        **dict.fromkeys(COUNTERS, 0),
        "new_features": 1,
        "sum_edits": 1,
        "arbitrary_changeset": 1,
        "sample_changeset_ids": [1],
        "total_changesets": 1,
        **_make_bbox(lon, lat, reach),
        "total_area": 0.0,
        "tools": {"Sketcher": 1},
        "hashtags": [],
        **make_member(uid, overrides.get("chapter_id", 10)),
        "km_to_university": 1.0,
        "ds": SNAPSHOT,
    } | overrides


def make_rectangle(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_country(name: str, continent: str, *rings: list[tuple[float, float]]) -> dict:
    return {
        "edit_country": name,
        "edit_a3": name[:3].upper(),
        "edit_continent": continent,
        "edit_subregion": f"Inner {continent}",
        "rings": [[{"lon": lon, "lat": lat} for lon, lat in ring] for ring in rings],
    }
