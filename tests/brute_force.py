"""Brute-force reference implementations of the geometry and graph algorithms."""

import itertools
import math
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean


def _cross_product(a, b, c) -> Fraction:
    """Return the exact cross product, which is positive if c is left of the line from a to b."""
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def convex_hull(points) -> list[tuple[float, float]]:
    """Compute the convex hull by gift wrapping, counter-clockwise from the smallest (x, y)."""
    points = sorted(set(points))
    hull = points[:1]
    while len(points) > 1:
        current = hull[-1]
        best, *candidates = (point for point in points if point != current)
        for point in candidates:
            orientation = _cross_product(current, best, point)
            if orientation < 0 or (
                orientation == 0 and min(current, point) < best < max(current, point)
            ):
                best = point
        if best == hull[0]:
            break
        hull.append(best)
    return hull


def contains(rings, point) -> bool:
    """Return whether a point is inside a polygon or on its boundary, by upward ray casting."""
    crossings = 0
    for west, east in (
        sorted(edge) for ring in rings for edge in itertools.pairwise(ring)
    ):
        if west[0] <= point[0] <= east[0]:
            orientation = _cross_product(west, east, point)
            if orientation == 0 and west <= point <= east:
                return True
            crossings += orientation < 0 and point[0] < east[0]
    return crossings % 2 == 1


def haversine_km(point_a, point_b) -> float:
    """Return the haversine distance in kilometres between two (lon, lat) points."""
    lon1, lat1, lon2, lat2 = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2 * 6371.01 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def find_components(nodes, neighbours) -> list[set]:
    """Find connected components using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        queue = [unvisited.pop()]
        for node in queue:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            queue += discovered
        components.append(set(queue))
    return components


def touching(tile) -> list[tuple[int, int]]:
    return [(tile[0] + dx, tile[1] + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def mean_point(points) -> tuple[float, ...]:
    return tuple(map(fmean, zip(*points)))


def squared_distance(point_a, point_b) -> float:
    return sum((a - b) ** 2 for a, b in zip(point_a, point_b))


def k_means(points, centres, iterations: int) -> tuple[list, list[int]]:
    """Return the final cluster centres and each point's last assigned cluster index."""
    for _ in range(iterations):
        distances = [
            [squared_distance(point, centre) for centre in centres] for point in points
        ]
        labels = [row.index(min(row)) for row in distances]
        centres = [
            mean_point(
                [point for point, label in zip(points, labels) if label == index]
            )
            or centre
            for index, centre in enumerate(centres)
        ]
    return centres, labels


def page_rank(nodes, weights: dict[tuple, int], iterations: int) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }
    return scores


def group_rows(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def read_wkb(data: bytes) -> tuple[str, list[tuple[float, float]]]:
    """Parse a WKB Point, LineString or single-ring Polygon into its type and coordinates."""
    little_endian, type_code = struct.unpack_from("<BI", data)
    geometry_type, num_count_fields = {
        1: ("Point", 0),
        2: ("LineString", 1),
        3: ("Polygon", 2),
    }[type_code]
    points = list(struct.iter_unpack("<dd", data[5 + 4 * num_count_fields :]))
    assert little_endian == 1
    assert (
        struct.unpack_from(f"<{num_count_fields}I", data, 5)
        == (1, len(points))[2 - num_count_fields :]
    )
    return geometry_type, points
