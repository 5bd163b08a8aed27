"""H3 indexing of points using only native column expressions.

H3 defines a hexagonal lattice on each face of an icosahedron. A point is projected onto the nearest
face and snapped to the lattice. Traversing the parent lattices, each with a seventh as many cells,
yields one digit per resolution and ends at one of 122 base cells. The digits are then rotated to
the orientation of the base cell's home face.

A lattice point (i, j) is i steps along the face's first axis and j steps at 120 degrees to it.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.icosahedron import base_cell_table, faces
from editpulse.functions.sphere import unit_vector
from editpulse.functions.steps import with_chained_projections

MAX_RESOLUTION = 15

# The parent's first axis in child lattice coordinates, for even and odd child resolutions.
_PARENT_AXIS = ((3, 1), (2, -1))

# Bit layout of an H3 index.
_CELL_MODE = 1 << 59
_RESOLUTION_SHIFT = 52
_BASE_CELL_SHIFT = 45
_DIGIT_BITS = 3


def with_h3_index(points: DataFrame, resolution: int) -> DataFrame:
    """Add the H3 index of the cell containing ``lon`` and ``lat``, or null if either is null.

    Datasets use both representations, so ``h3`` holds the hex string and ``h3_number`` the integer.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"resolution must be from 0 to {MAX_RESOLUTION}, not {resolution}"
        )
    df = _snap_to_lattice(_with_nearest_face(points), resolution)
    for level in range(resolution, 0, -1):
        df = _move_to_parent_lattice(df, level)
    return _encode_h3_index(df, resolution).select(*points.columns, "h3", "h3_number")


def _with_nearest_face(points: DataFrame) -> DataFrame:
    """Add the point's unit vector (``_x``, ``_y``, ``_z``) and its nearest face (``_face``)."""
    # Avoiding null checks keeps the generated code for 20 faces small enough for the JVM to compile.
    xyz = map(F.zeroifnull, unit_vector(F.zeroifnull("lon"), F.zeroifnull("lat")))
    dot_products = ", ".join(
        _dot_product_sql(f"{coord}D" for coord in face.centre) for face in faces()
    )
    return with_chained_projections(
        points.withColumns(dict(zip(("_x", "_y", "_z"), xyz))),
        {"_depths": f"array({dot_products})"},
        {"_face": "int(array_position(_depths, array_max(_depths))) - 1"},
    )


def _snap_to_lattice(df: DataFrame, resolution: int) -> DataFrame:
    """Add the face's nearest lattice point (``_i``, ``_j``) and initialize the digits to zero."""
    frames = [face.lattice_frame(resolution).tolist() for face in faces()]
    depth, a, b = (
        _dot_product_sql(f"_frame[{row}][{axis}]" for axis in range(3))
        for row in range(3)
    )
    return with_chained_projections(
        df,
        {
            "_frame": _array_literal_sql(frames, "array<array<array<double>>>")
            + "[_face]"
        },
        {"_a": f"{a} / {depth}", "_b": f"{b} / {depth}"},
        # Three families of parallel lines divide the plane into triangles, six per hexagon.
        {
            "_i": "floor((floor(2 * _a - _b) + floor(_a + _b) + 2) / 3)",
            "_j": "floor((floor(2 * _b - _a) + floor(_a + _b) + 2) / 3)",
            "_digits": "0L",
            "_leading": "0L",
        },
    )


def _move_to_parent_lattice(df: DataFrame, level: int) -> DataFrame:
    """Move to the parent lattice and record the offset as a digit. ``_leading`` ignores zeros."""
    p, q = _PARENT_AXIS[level % 2]
    offset_i = f"_i - _up_i * {p} + _up_j * {q}"
    offset_j = f"_j - _up_i * {q} - _up_j * {p - q}"
    return with_chained_projections(
        df,
        {
            "_up_i": f"floor((_i * {p - q} + _j * {q} + 3) / 7)",
            "_up_j": f"floor((_j * {p} - _i * {q} + 3) / 7)",
        },
        {"_digit": f"pmod(4 * ({offset_i}) + 2 * ({offset_j}), 7)"},
        {
            "_i": "_up_i",
            "_j": "_up_j",
            "_digits": f"_digits | shiftleft(_digit, {_digit_shift(level)})",
            "_leading": "if(_digit > 0, _digit, _leading)",
        },
    )


def _encode_h3_index(df: DataFrame, resolution: int) -> DataFrame:
    """Look up the base cell, rotate the digits to its orientation and pack the index bits."""
    base_cells_sql = _array_literal_sql(
        base_cell_table(), "array<array<array<array<bigint>>>>"
    )
    unused_digits_mask = (1 << _digit_shift(resolution)) - 1
    bit_fields = [
        f"{_CELL_MODE | resolution << _RESOLUTION_SHIFT | unused_digits_mask}L",
        f"shiftleft(_base[0], {_BASE_CELL_SHIFT})",
    ]
    for shift in map(_digit_shift, range(1, resolution + 1)):
        bit_fields.append(
            f"shiftleft((shiftright(_digits, {shift}) & 7) * _turn % 7, {shift})"
        )
    return with_chained_projections(
        df,
        {"_base": f"{base_cells_sql}[_face][int(_i) + 2][int(_j) + 2]"},
        {"_turn": "_base[int(_leading) + 1]"},
        {"_id": f"if(lon + lat IS NULL, NULL, {' | '.join(bit_fields)})"},
        {"h3": "lower(hex(_id))", "h3_number": "_id"},
    )


def _digit_shift(level: int) -> int:
    return _BASE_CELL_SHIFT - _DIGIT_BITS * level


def _dot_product_sql(vector: Iterable[str]) -> str:
    """Build SQL for the dot product of ``vector`` and the point's unit vector."""
    return "({} * _x + {} * _y + {} * _z)".format(*vector)


def _array_literal_sql(values: list, data_type: str) -> str:
    """Encode a nested list as one SQL literal, which plans much faster than one per element."""
    return f"from_json('{json.dumps(values)}', '{data_type}')"
