"""Web Mercator tiles and their quadkeys."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.functions.numbers import clamp

# Tile zoom level at which snapshots aggregate edits.
SNAPSHOT_ZOOM = 15

# Quadkeys are built as decimal numbers in a 64-bit integer, which fits 18 digits.
MAX_ZOOM = 18

# Beyond the Web Mercator limit of 85.05 degrees, but short of the poles, where it is undefined.
POLAR_LATITUDE = 89.0


def world_x(lon: Column) -> Column:
    """Return the normalized Web Mercator x coordinate, from 0 (west) to 1 (east)."""
    return (lon + 180) / 360


def world_y(lat: Column) -> Column:
    """Return the normalized Web Mercator y coordinate, from 0 (north) to 1 (south)."""
    sin_lat = F.sin(F.radians(clamp(lat, -POLAR_LATITUDE, POLAR_LATITUDE)))
    return 0.5 - F.log((1 + sin_lat) / (1 - sin_lat)) / (4 * math.pi)


def _tile_index(world_coord: Column, zoom: int) -> Column:
    return clamp(F.floor(world_coord * 2**zoom), 0, 2**zoom - 1).cast("int")


def tile_x(lon: Column, zoom: int) -> Column:
    return _tile_index(world_x(lon), zoom)


def tile_y(lat: Column, zoom: int) -> Column:
    return _tile_index(world_y(lat), zoom)


def quadkey(x: Column, y: Column, zoom: int) -> Column:
    """Encode a tile as a quadkey. Each digit is a bit of x plus twice the matching bit of y."""
    if not 1 <= zoom <= MAX_ZOOM:
        raise ValueError(f"zoom must be from 1 to {MAX_ZOOM}, not {zoom}")
    digits = F.bin(x).cast("bigint") + F.bin(y).cast("bigint") * 2
    return F.lpad(digits.cast("string"), zoom, "0")


def quadkey_at(lon: Column, lat: Column, zoom: int) -> Column:
    """Return the quadkey of the tile containing a point, clamping out-of-bounds points."""
    return quadkey(tile_x(lon, zoom), tile_y(lat, zoom), zoom)


def parent(key: Column | str, zoom: int) -> Column:
    """Return the quadkey of the ancestor tile at a lower zoom level."""
    return F.substring(key, 1, zoom)


def quadkey_x(key: Column | str) -> Column:
    return F.conv(F.translate(key, "0123", "0101"), 2, 10).cast("int")


def quadkey_y(key: Column | str) -> Column:
    return F.conv(F.translate(key, "0123", "0011"), 2, 10).cast("int")
