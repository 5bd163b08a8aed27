"""Lloyd's k-means in the lon/lat plane, from given initial centres."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.steps import with_chained_projections

Centre = tuple[float, float]


def _compute_cluster_means(
    points: DataFrame, centres: Sequence[Centre], *measures: Column
) -> DataFrame:
    """Compute the mean of the points nearest to each ``centre``. Ties go to the lower index."""
    squared_distances = ", ".join(
        f"pow(lon - {lon!r}D, 2) + pow(lat - {lat!r}D, 2)" for lon, lat in centres
    )
    # Eliminating null checks keeps the generated code small enough for the JVM to compile.
    assigned = with_chained_projections(
        points.withColumns({axis: F.zeroifnull(axis) for axis in ("lon", "lat")}),
        {"_squares": f"array({squared_distances})"},
        {"centre": "int(array_position(_squares, array_min(_squares)))"},
    )
    mean_exprs = (F.avg(axis).alias(axis) for axis in ("lon", "lat"))
    return assigned.groupBy("centre").agg(*mean_exprs, *measures)


def k_means(
    points: DataFrame, centres: Sequence[Centre], iterations: int, *measures: Column
) -> DataFrame:
    """Return the final position of each 1-indexed ``centre`` and its final cluster's measures.

    Points must be non-null. An empty cluster keeps its position and has null measures. Each
    iteration is one scan in which a task emits one row per centre; only the centres are collected.
    """
    if not centres:
        return _compute_cluster_means(points, [(0.0, 0.0)], *measures).limit(0)
    for _ in range(iterations - 1):
        cluster_means = {
            row.centre: (row.lon, row.lat)
            for row in _compute_cluster_means(points, centres).collect()
        }
        new_centres = [
            cluster_means.get(i, centre) for i, centre in enumerate(centres, start=1)
        ]
        if new_centres == centres:
            break
        centres = new_centres

    values_sql = ", ".join(
        f"({i}, {lon!r}D, {lat!r}D)" for i, (lon, lat) in enumerate(centres, 1)
    )
    previous_df = points.sparkSession.sql(
        f"VALUES {values_sql} AS before(centre, old_lon, old_lat)"
    )
    updated_df = previous_df.join(
        _compute_cluster_means(points, centres, *measures), "centre", "left"
    )
    final_coords = {name: F.coalesce(name, f"old_{name}") for name in ("lon", "lat")}
    return updated_df.withColumns(final_coords).drop("old_lon", "old_lat")
