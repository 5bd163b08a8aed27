"""Planar convex hulls of groups of points."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from editpulse.sources.schemas import POINT

# Groups with at most this many points in a batch are not worth pruning before the shuffle.
_PRUNING_THRESHOLD = 8

Point = tuple[float, float]


def _turns_left(a: Point, b: Point, c: Point) -> bool:
    """Test orientation in floating point, falling back to exact fractions when nearly collinear."""
    left = (b[0] - a[0]) * (c[1] - a[1])
    right = (b[1] - a[1]) * (c[0] - a[0])
    if abs(left - right) > 1e-15 * (abs(left) + abs(right)) + 1e-300:
        return left > right
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def _build_half_hull(points: Sequence[Point]) -> list[Point]:
    chain = []
    for point in points:
        while len(chain) > 1 and not _turns_left(chain[-2], chain[-1], point):
            chain.pop()
        chain.append(point)
    return chain


def _compute_hull_vertices(points: Sequence[Point]) -> list[Point]:
    """Run Andrew's monotone chain algorithm on sorted, distinct points."""
    if len(points) < 3:
        return list(points)
    return _build_half_hull(points)[:-1] + _build_half_hull(points[::-1])[:-1]


def _find_hull_indices(points: np.ndarray) -> list[int]:
    """Return the row indices of the hull vertices in an n x 2 array."""
    order = np.lexsort((points[:, 1], points[:, 0]))
    lat = points[order, 1]
    # A hull vertex has the running maximum or minimum latitude, scanning from the west or the east.
    is_extreme = np.zeros(len(lat), dtype=bool)
    for ufunc in (np.maximum, np.minimum):
        is_extreme |= (lat == ufunc.accumulate(lat)) | (
            lat == ufunc.accumulate(lat[::-1])[::-1]
        )
    index_by_point = {tuple(points[i].tolist()): i for i in order[is_extreme].tolist()}
    return [
        index_by_point[vertex]
        for vertex in _compute_hull_vertices(list(index_by_point))
    ]


def _find_group_boundaries(keys: pa.RecordBatch) -> np.ndarray:
    """Return the offsets where the keys of a sorted batch change, plus its start and end."""
    changed = np.zeros(keys.num_rows - 1, dtype=bool)
    for column in keys.columns:
        previous, current = column[:-1], column[1:]
        one_is_null = pc.xor(previous.is_null(), current.is_null())
        differs = pc.coalesce(pc.not_equal(previous, current), one_is_null)
        changed |= differs.to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [keys.num_rows]])


def _mark_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag each group's candidate hull vertices, given a partition sorted by group."""
    previous_key = None
    previous_hull = np.empty((0, 2))
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.drop_columns(["lon", "lat"])
        points = np.column_stack([batch["lon"].to_numpy(), batch["lat"].to_numpy()])
        is_candidate = np.ones(batch.num_rows, dtype=bool)
        offsets = _find_group_boundaries(keys)
        for group in np.flatnonzero(np.diff(offsets) > _PRUNING_THRESHOLD):
            start, end = offsets[group], offsets[group + 1]
            key = keys.slice(start, 1).to_pylist()
            group_points = np.vstack(
                [
                    points[start:end],
                    previous_hull if key == previous_key else previous_hull[:0],
                ]
            )
            hull_indices = _find_hull_indices(group_points)
            is_candidate[start:end] = np.isin(np.arange(end - start), hull_indices)
            previous_key = key
            previous_hull = group_points[hull_indices]
        yield batch.append_column("_candidate", pa.array(is_candidate))


def _compute_group_hulls(groups: pa.Array) -> pa.Array:
    flat = groups.flatten()
    points = list(
        zip(
            flat.field("lon").to_numpy().tolist(), flat.field("lat").to_numpy().tolist()
        )
    )
    offsets = accumulate(groups.value_lengths().to_numpy().tolist(), initial=0)
    hulls = [
        _compute_hull_vertices(sorted(set(points[start:end])))
        for start, end in pairwise(offsets)
    ]
    return pa.array(
        hulls, pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))
    )


def make_hull_udf() -> Callable[[Column], Column]:
    return F.arrow_udf(_compute_group_hulls, ArrayType(POINT))


def convex_hull_expr(points: Column) -> Column:
    """Return the hull vertices of a (lon, lat) array, which must be non-null and not very large."""
    return make_hull_udf()(points)


def convex_hulls(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the convex hull of each group's distinct, non-null ``lon`` and ``lat``.

    Returns the keys, ``points`` (the point count), the centroid as ``lon`` and ``lat``, and
    ``corners``: vertices counter-clockwise from the smallest point, excluding collinear points.

    Deduplication shuffles every group across all partitions. Each partition then flags the few
    candidate vertices of its local hull, and only those are collected per group.
    """
    distinct_points = (
        points.select(*keys, "lon", "lat").distinct().sortWithinPartitions(*keys)
    )
    flagged_schema = StructType(
        [*distinct_points.schema, StructField("_candidate", BooleanType())]
    )
    candidate = F.when(F.col("_candidate"), F.struct("lon", "lat"))
    return (
        distinct_points.mapInArrow(_mark_candidates, flagged_schema)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("points"),
            F.avg("lon").alias("lon"),
            F.avg("lat").alias("lat"),
            F.collect_list(candidate).alias("corners"),
        )
        .withColumn("corners", convex_hull_expr(F.col("corners")))
    )


def explode_hull_vertices(hulls: DataFrame, *columns: str) -> DataFrame:
    """Return one row per vertex: the given columns, 1-based ``position``, ``lon`` and ``lat``."""
    vertices = hulls.select(
        *columns, F.posexplode("corners").alias("position", "corner")
    )
    return vertices.select(
        *columns, (F.col("position") + 1).alias("position"), "corner.*"
    )
