"""The 20 faces and 122 base cells of the H3 grid, derived from the grid's orientation."""

import cmath
import math
from dataclasses import dataclass
from functools import cache

import numpy as np

# The latitude and longitude of the first face's centre, and the bearing from there to the
# northernmost vertex, in radians.
_ORIENTATION = (0.803582649718989942, 1.248397419617396099, 5.619958268523939882)

# Distance between base cells in the plane tangent to the unit sphere at a face's centre.
_BASE_CELL_SPACING = (3 - math.sqrt(5)) / 2
_ROTATION_60_DEG = cmath.rect(1, math.pi / 3)

# A base cell on an edge is owned by one of the two adjacent faces, its home face. For each ring of
# five faces from north to south, these are the directions of the owned edges, in 60-degree steps.
_OWN_EDGES = ((1, 3), (5,), (1,), (3, 5))

# The faces that own the pentagon at their first vertex.
_PENTAGON_OWNERS = (0, *range(5, 15), 19)

# Each digit encodes a direction. Multiplying by 5 modulo 7 rotates it 60 degrees counter-clockwise.
_DIGITS_BY_DIRECTION = (4, 6, 2, 3, 1, 5)

# Digits of a pentagon's five children in counter-clockwise order, starting on the home face.
_PENTAGON_DIGITS = (3, 5, 4, 6, 2)


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _count_60_deg_rotations(direction: complex) -> int:
    return round(cmath.phase(direction) / (math.pi / 3))


@dataclass(frozen=True, eq=False)
class Face:
    """Tangent plane of an icosahedron face. Offsets are complex numbers in base cell units."""

    centre: np.ndarray
    axis: np.ndarray

    @property
    def across(self) -> np.ndarray:
        return np.cross(self.centre, self.axis)

    def place(self, offset: complex) -> np.ndarray:
        return _normalize(
            self.centre
            + _BASE_CELL_SPACING * (offset.real * self.axis + offset.imag * self.across)
        )

    def direction_to(self, point: np.ndarray) -> complex:
        return complex(point @ self.axis, point @ self.across)

    def lattice_frame(self, resolution: int) -> np.ndarray:
        """Return centre c and vectors u, v such that point p projects to (p.u / p.c, p.v / p.c)."""
        angle = math.asin(math.sqrt(3 / 28)) * (resolution % 2)
        i_axis = self.axis * math.cos(angle) + self.across * math.sin(angle)
        skew = np.cross(self.centre, i_axis) / math.sqrt(3)
        scale = math.sqrt(7) ** resolution / _BASE_CELL_SPACING
        return np.array([self.centre, (i_axis + skew) * scale, 2 * skew * scale])


@cache
def faces() -> list[Face]:
    """Return the faces in four rings of five, each with its axis pointing to its first vertex."""
    lat, lon, bearing = _ORIENTATION
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    first_face = Face(
        centre, np.cross(centre, east) * math.cos(bearing) + east * math.sin(bearing)
    )

    apex = first_face.place(2)
    ring_start = first_face.place(2 * _ROTATION_60_DEG**2)
    radial = ring_start - apex * (ring_start @ apex)
    upper_ring = [
        ring_start
        + radial * (math.cos(angle) - 1)
        + np.cross(apex, radial) * math.sin(angle)
        for angle in np.arange(6) * math.tau / 5
    ]
    lower_ring = [-upper_ring[(n + 3) % 5] for n in range(6)]
    triangles = [
        *((apex, upper_ring[n], upper_ring[n + 1]) for n in range(5)),
        *((lower_ring[n], upper_ring[n], upper_ring[n + 1]) for n in range(5)),
        *((upper_ring[n + 1], lower_ring[n], lower_ring[n + 1]) for n in range(5)),
        *((-apex, lower_ring[n], lower_ring[n + 1]) for n in range(5)),
    ]
    centres = [_normalize(sum(vertices)) for vertices in triangles]
    return [
        Face(c, _normalize(v[0] - c * (v[0] @ c))) for c, v in zip(centres, triangles)
    ]


def _build_base_cells() -> list[tuple[np.ndarray, Face]]:
    """Return the centre and home face of each base cell, ordered from north to south."""
    cells = []
    for face_index, face in enumerate(faces()):
        offsets = [
            0,
            *(_ROTATION_60_DEG**n for n in (0, 2, 4, *_OWN_EDGES[face_index // 5])),
        ]
        offsets += [2] * (face_index in _PENTAGON_OWNERS)
        cells += [(face.place(offset), face) for offset in offsets]
    return sorted(cells, key=lambda cell: -cell[0][2])


def _get_hexagon_rotations(face: Face, home_face: Face) -> list[int]:
    """Return rotation multipliers. Unfolded adjacent faces differ by a multiple of 60 degrees."""
    if face is home_face:
        return [1] * 7
    rotations = _count_60_deg_rotations(
        -home_face.direction_to(face.centre) / face.direction_to(home_face.centre)
    )
    return [pow(5, rotations, 7)] * 7


def _get_pentagon_rotations(
    face: Face, home_face: Face, vertex: np.ndarray
) -> list[int]:
    """Return a rotation multiplier per leading non-zero digit, as pentagons lack one direction."""
    vertex_plane = Face(
        vertex, _normalize(home_face.centre - vertex * (home_face.centre @ vertex))
    )
    sector = round(cmath.phase(vertex_plane.direction_to(face.centre)) / (math.tau / 5))
    inward_direction = _count_60_deg_rotations(-face.direction_to(vertex))
    multipliers = [1] * 7
    for direction, digit in enumerate(_DIGITS_BY_DIRECTION):
        offset = (direction - inward_direction + 3) % 6 - 3
        multipliers[digit] = (
            _PENTAGON_DIGITS[(sector + offset) % 5] * pow(digit, -1, 7) % 7
        )
    return multipliers


@cache
def base_cell_table() -> list:
    """Build the base cell lookup table, indexed by ``[face][i + 2][j + 2]``.

    Each entry holds the base cell number, then one multiplier per leading digit. The multiplier
    rotates digits from the face's orientation to that of the cell's home face. Entries for lattice
    points that are unreachable from the face are all zeros.
    """
    cells = _build_base_cells()
    centres = np.array([centre for centre, _ in cells])

    def build_entry(face: Face, offset: complex) -> list[int]:
        if abs(offset) > 2.1 or (
            abs(offset) > 1.9 and _count_60_deg_rotations(offset) % 2
        ):
            return [0] * 8
        cell_number = int(np.argmax(centres @ face.place(offset)))
        centre, home_face = cells[cell_number]
        if abs(offset) > 1.9:
            return [cell_number, *_get_pentagon_rotations(face, home_face, centre)]
        return [cell_number, *_get_hexagon_rotations(face, home_face)]

    offsets = [
        [i + j * _ROTATION_60_DEG**2 for j in range(-2, 3)] for i in range(-2, 3)
    ]
    return [
        [[build_entry(face, offset) for offset in row] for row in offsets]
        for face in faces()
    ]
