"""Point-in-polygon as an equi-join on grid cells.

Uses ray casting: a point is inside a polygon if an eastward ray crosses an odd number of edges.
Each polygon is split into the cells it covers. A cell stores only the edges that intersect it, plus
a parity bit for all the edges to its east. Interior cells therefore need no geometry, and the cost
of a boundary cell is independent of the complexity of the rest of the polygon. A cell with many
edges indexes them by horizontal band, and a point is tested only against the edges in its band.

Input coordinates are divided by the cell size, so that cell boundaries fall on integers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.joins import lookup_join, measure_bytes
from editpulse.storage.scratch import checkpoint

# Floating-point tolerance: an edge within this distance of a cell is assigned to it.
_MARGIN = 1e-9

_CELL_KEYS = ["_row", "_column"]

# About one band per eight edges, up to 64 per cell. A power of two keeps band boundaries exact.
_BAND_COUNT_SQL = "shiftleft(1, least(int(log2(greatest(size(edges) / 8, 1))), 6))"
_POINT_BAND_SQL = "_bands[int(pmod(floor(_y * size(_bands)), size(_bands)))]"

# Edges point upwards, so the cross product is positive for a point to their west. A point on an
# edge sets the accumulator to null, which propagates through later edges and counts as inside.
_CONTAINS_SQL = f"""
    _bands IS NULL OR aggregate({_POINT_BAND_SQL}, _odd, (odd, e) -> CASE
        WHEN _y < e.y1 OR _y > e.y2 THEN odd
        WHEN (e.x2 - e.x1) * (_y - e.y1) > (e.y2 - e.y1) * (_x - e.x1) THEN odd != (_y < e.y2)
        WHEN (e.x2 - e.x1) * (_y - e.y1) < (e.y2 - e.y1) * (_x - e.x1) THEN odd
        WHEN _x < least(e.x1, e.x2) OR _x > greatest(e.x1, e.x2) THEN odd
    END) IS NOT FALSE
"""


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial grid index of polygons, reusable across joins to point tables.

    A polygon contains the points on any of its rings or inside an odd number of them, with straight
    edges in the lon/lat plane. Ring order and orientation do not matter.
    """

    pieces: DataFrame
    cell_degrees: float
    size_bytes: int

    @classmethod
    def build(cls, polygons: DataFrame, cell_degrees: float = 1.0) -> PolygonIndex:
        """Index ``rings`` of (lon, lat). The other columns must uniquely identify each polygon."""
        if not math.log2(cell_degrees).is_integer():
            raise ValueError(
                "cell_degrees must be a power of two, so that dividing by it is exact"
            )
        pieces = checkpoint(_pieces(_edges_by_cell(_edges(polygons, cell_degrees))))
        return cls(pieces, cell_degrees, measure_bytes(pieces))

    def join(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to the polygons that contain its ``lon`` and ``lat``.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The points are not shuffled
        as long as the index is small enough to broadcast.
        """
        scaled_points = points.selectExpr(
            "*",
            f"lon / {self.cell_degrees}D AS _x",
            f"lat / {self.cell_degrees}D AS _y",
        )
        gridded_points = scaled_points.selectExpr(
            "*", "int(floor(_y)) AS _row", "int(floor(_x)) AS _column"
        )
        joined = lookup_join(
            gridded_points,
            self.pieces,
            _CELL_KEYS,
            how,
            spread_by=["lon", "lat"],
            lookup_bytes=self.size_bytes,
            condition=F.expr(_CONTAINS_SQL),
        )
        return joined.drop("_x", "_y", "_odd", "_bands", *_CELL_KEYS)


def _edges(polygons: DataFrame, cell_degrees: float) -> DataFrame:
    """Extract edges from lower to upper endpoint, so that ring orientation does not matter."""
    attributes = F.struct(*(name for name in polygons.columns if name != "rings"))
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    endpoints = {"x1": "low.lon", "y1": "low.lat", "x2": "high.lon", "y2": "high.lat"}
    return (
        polygons.select(attributes.alias("polygon"), F.explode("rings").alias("ring"))
        .selectExpr("polygon", f"inline(arrays_zip(ring, {next_vertices})) AS (a, b)")
        .selectExpr(
            "*", "if(a.lat <= b.lat, a, b) AS low", "if(a.lat <= b.lat, b, a) AS high"
        )
        .selectExpr(
            "polygon",
            *(
                f"{coord} / {cell_degrees}D AS {alias}"
                for alias, coord in endpoints.items()
            ),
        )
    )


def _edges_by_cell(edges: DataFrame) -> DataFrame:
    """Explode each edge into the cells it intersects; ``step`` indexes them within a grid row."""
    edges_by_row = edges.selectExpr(
        "*", "explode(sequence(int(floor(y1)), int(floor(y2)))) AS _row"
    )
    clipped = edges_by_row.selectExpr(
        "*",
        "if(y1 >= _row, x1, x1 + (x2 - x1) * (_row - y1) / (y2 - y1)) AS enters",
        "if(y2 <= _row + 1, x2, x1 + (x2 - x1) * (_row + 1 - y1) / (y2 - y1)) AS leaves",
    )
    min_column = f"int(floor(least(enters, leaves) - {_MARGIN}))"
    max_column = f"int(floor(greatest(enters, leaves) + {_MARGIN}))"
    return clipped.selectExpr(
        "*", f"posexplode(sequence({min_column}, {max_column})) AS (step, _column)"
    )


def _pieces(edges: DataFrame) -> DataFrame:
    """Return one row per polygon and intersecting cell; ``_bands`` is null for interior cells.

    ``_odd`` is the parity of the edges that cross the cell's lower boundary further east. For rays
    higher in the cell, it changes only where the ring passes from the cell's own edges to those
    further east, so a vertical stub edge runs north from each such endpoint to represent them.
    """
    edges_and_stubs = F.expr("""
        collect_list(struct(x1, y1, x2, y2))
        || collect_list(struct(x1, y1, x1 AS x2, _row + 1D AS y2))
            FILTER (WHERE x1 >= _column + 1 AND y1 >= _row)
        || collect_list(struct(x2 AS x1, y2 AS y1, x2, _row + 1D AS y2))
            FILTER (WHERE x2 >= _column + 1 AND y2 < _row + 1)
    """)
    crossings = F.expr("count_if(step = 0 AND y1 < _row)")
    # Repartition by grid row so the aggregation and the window share one shuffle.
    boundary_cells = (
        edges.repartition("_row")
        .groupBy(*_CELL_KEYS, "polygon")
        .agg(edges_and_stubs.alias("edges"), crossings.alias("crossings"))
    )
    # Closed rings cross a line an even number of times, so counting from the west is equivalent.
    scanline_window = Window.partitionBy("_row", "polygon").orderBy("_column")
    spans = boundary_cells.select(
        "*",
        (F.sum("crossings").over(scanline_window) % 2 == 1).alias("_odd"),
        (F.lead("_column").over(scanline_window) - F.col("_column") - 1).alias("gap"),
    )
    covered_cells = spans.selectExpr(
        "*", f"{_BAND_COUNT_SQL} AS n", "explode(sequence(0, if(_odd, gap, 0))) AS step"
    )
    band_edges = (
        "filter(edges, e -> e.y2 >= _row + band / n AND e.y1 < _row + (band + 1) / n)"
    )
    return covered_cells.selectExpr(
        "_row",
        "_column + step AS _column",
        "_odd",
        f"if(step = 0, transform(sequence(0, n - 1), band -> {band_edges}), NULL) AS _bands",
        "polygon.*",
    )
