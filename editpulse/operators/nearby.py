"""A spatial distance join, implemented as an equi-join on 3D grid cells.

The cell width equals the search radius. Chord distance never exceeds great-circle distance, so any
match lies in a site's own cell or in one of its 26 neighbours.
Unlike a lon/lat grid, this needs no special case at the poles or the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.sphere import EARTH_RADIUS_M, distance_km, unit_vector
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import checkpoint

_GRID_CELL_COLUMNS = ("_cube_x", "_cube_y", "_cube_z")


def _compute_grid_cell(lon: Column, lat: Column, cell_km: float) -> dict[str, Column]:
    cells_per_radius = EARTH_RADIUS_M / 1000 / cell_km
    return dict(
        zip(
            _GRID_CELL_COLUMNS,
            (F.floor(coord * cells_per_radius) for coord in unit_vector(lon, lat)),
        )
    )


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join points (``lon``, ``lat``) to sites (``site_lon``, ``site_lat``) within ``radius_km``.

    ``points`` can be arbitrarily large, and is not shuffled if the sites can be broadcast.
    """
    point_coords = (F.col("lon"), F.col("lat"))
    site_coords = (F.col("site_lon"), F.col("site_lat"))
    for axis, cell_index in _compute_grid_cell(*site_coords, radius_km).items():
        sites = sites.withColumn(
            axis, F.explode(F.sequence(cell_index - 1, cell_index + 1))
        )
    joined = lookup_join(
        points.withColumns(_compute_grid_cell(*point_coords, radius_km)),
        checkpoint(sites),
        _GRID_CELL_COLUMNS,
        spread_by=["lon", "lat"],
        condition=distance_km(*point_coords, *site_coords) <= radius_km,
    )
    return joined.drop(*_GRID_CELL_COLUMNS)
