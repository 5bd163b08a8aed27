"""Distances and areas on a spherical Earth, computed from WGS84 coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_010.0


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert a point to (x, y, z) on the unit sphere, with z pointing to the north pole."""
    lon_rad, lat_rad = F.radians(lon), F.radians(lat)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Compute great-circle distance with the atan2 formula, which is accurate at all distances."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    delta_lon = F.radians(lon2 - lon1)
    sin1 = F.sin(phi1)
    cos1 = F.cos(phi1)
    sin2 = F.sin(phi2)
    cos2 = F.cos(phi2)
    east = cos2 * F.sin(delta_lon)
    north = cos1 * sin2 - sin1 * cos2 * F.cos(delta_lon)
    up = sin1 * sin2 + cos1 * cos2 * F.cos(delta_lon)
    return F.atan2(F.sqrt(east * east + north * north), up) * (EARTH_RADIUS_M / 1000)


def box_area_m2(
    min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column
) -> Column:
    """Compute the area of a bounding box, treating its edges as great-circle arcs."""
    tan_half_width = F.tan(F.radians(max_lon - min_lon) / 2)

    def excess_from_equator(lat: Column) -> Column:
        return F.atan(tan_half_width * F.sin(F.radians(lat)))

    excess = excess_from_equator(max_lat) - excess_from_equator(min_lat)
    return F.abs(excess) * (2 * EARTH_RADIUS_M**2)
