"""Encode and decode little-endian well-known binary (WKB), the geometry format of snapshots.

Nearly every job decodes points, so decoding runs in the JVM. Spark cannot cast binary to double,
but reconstructing the value from its IEEE 754 fields with integer arithmetic is exact.
"""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.steps import with_chained_projections

# Header layout: little-endian flag, geometry type code and, for polygons, the ring count.
_POINT_HEADER = struct.pack("<BI", 1, 1)
_LINE_HEADER = struct.pack("<BI", 1, 2)
_ONE_RING_POLYGON_HEADER = struct.pack("<BII", 1, 3, 1)

_PAIR_BYTES = 16
_COORDINATE_POSITIONS = {"lon": 6, "lat": 14}

_LOW_NIBBLE_MASK = 0x0F0F0F0F0F0F0F0F
_IMPLICIT_LEADING_BIT = 2**52


def _read_reversed_nibbles(point_col: str, start: int) -> str:
    """Build SQL that reads eight bytes of a WKB point as a bigint with the nibbles reversed."""
    return f"""
        CASE WHEN length({point_col}) != {len(_POINT_HEADER) + _PAIR_BYTES}
                OR substring({point_col}, 1, {len(_POINT_HEADER)}) != X'{_POINT_HEADER.hex()}'
            THEN raise_error('Not a little-endian WKB point: ' || hex({point_col}))
            ELSE bigint(conv(reverse(hex(substring({point_col}, {start}, 8))), 16, -10))
        END
    """


def _swap_nibbles(bits: str) -> str:
    """Restore the nibble order within each byte, which reversing the hex string also flips."""
    return f"shiftleft({bits} & {_LOW_NIBBLE_MASK}, 4) | (shiftright({bits}, 4) & {_LOW_NIBBLE_MASK})"


def _decode_double(bits: str) -> str:
    """Decode 1 sign, 11 exponent and 52 fraction bits. Subnormals have no implicit leading 1."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    significand = f"(({bits} & {_IMPLICIT_LEADING_BIT - 1}) + if({exponent} = 0, 0, {_IMPLICIT_LEADING_BIT}))"
    return f"if({bits} < 0, -1, 1) * {significand} * pow(2, greatest({exponent}, 1) - 1075)"


def with_point_coordinates(df: DataFrame, point_col: str) -> DataFrame:
    """Decode a WKB point to ``lon`` and ``lat``. Nulls propagate; other geometries fail the query."""
    return with_chained_projections(
        df,
        {
            name: _read_reversed_nibbles(point_col, start)
            for name, start in _COORDINATE_POSITIONS.items()
        },
        {name: _swap_nibbles(name) for name in _COORDINATE_POSITIONS},
        {name: _decode_double(name) for name in _COORDINATE_POSITIONS},
    )


def _encode_geometry(coords: bytes) -> bytes | None:
    num_points = len(coords) // _PAIR_BYTES
    if num_points > 2:
        return (
            _ONE_RING_POLYGON_HEADER
            + struct.pack("<I", num_points + 1)
            + coords
            + coords[:_PAIR_BYTES]
        )
    if num_points == 2:
        return _LINE_HEADER + struct.pack("<I", num_points) + coords
    return _POINT_HEADER + coords if num_points else None


def _encode_geometry_batch(outlines: pa.Array) -> pa.Array:
    vertices = outlines.flatten()
    coords = (
        np.column_stack([vertices.field("lon"), vertices.field("lat")])
        .astype("<f8")
        .tobytes()
    )
    ends = np.cumsum(
        outlines.value_lengths().fill_null(0).to_numpy() * _PAIR_BYTES
    ).tolist()
    return pa.array(
        [_encode_geometry(coords[start:end]) for start, end in zip([0, *ends], ends)],
        pa.binary(),
    )


def make_geometry_udf() -> Callable[[Column], Column]:
    return F.arrow_udf(_encode_geometry_batch, "binary")


def corners_to_wkb(vertices: Column) -> Column:
    """Encode (lon, lat) vertices as a WKB point, line or closed polygon, based on vertex count."""
    return make_geometry_udf()(vertices)


def point_to_wkb(lon: Column, lat: Column) -> Column:
    """Encode a point as WKB, returning null if either coordinate is null."""
    point = F.struct(lon.alias("lon"), lat.alias("lat"))
    return corners_to_wkb(F.when(lon.isNotNull() & lat.isNotNull(), F.array(point)))
