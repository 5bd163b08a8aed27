"""The rollup by mapper, tile and day stored in every snapshot.

Most groups have only a few changesets and are collected in one shuffle. The data can be skewed,
though: one mapper, tile and day can account for a large share of all changesets. Such groups are
never collected. Their sums, sample ids and hulls are each partially aggregated before merging.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions import sphere, tags, wkb
from editpulse.operators import joins
from editpulse.operators.centroids import (
    MergeableAggregate,
    group_with_centroid,
    build_agg_exprs,
)
from editpulse.operators.hull import (
    convex_hulls,
    explode_hull_vertices,
    convex_hull_expr,
)
from editpulse.operators.joins import SkewJoiner, measure_bytes
from editpulse.operators.windows import top_n_per_group
from editpulse.plans.changesets import CENTRE_COLUMN_RENAMES
from editpulse.sources.schemas import COUNTERS, MEMBERS
from editpulse.storage.scratch import checkpoint, materialize
from editpulse.storage.snapshots import snapshot_sort_order

GROUP = ["uid", "quadkey", "edit_day"]
SAMPLE_SIZE = 5

# Groups with more changesets than this are treated as hot keys.
GATHER_LIMIT = 50_000

VOLUME_MEASURES = {"total_changesets": F.sum, "sum_edits": F.sum}
EXTENT_MEASURES = {
    "min_lon": F.min,
    "max_lon": F.max,
    "min_lat": F.min,
    "max_lat": F.max,
}
_MEASURES = {
    **dict.fromkeys(COUNTERS, F.sum),
    **VOLUME_MEASURES,
    **EXTENT_MEASURES,
    "total_area": F.sum,
}

# Expands the map of hashtag counts to an array with one element per occurrence.
EXPAND_HASHTAGS_SQL = "flatten(transform(map_entries(hashtags), tag -> array_repeat(tag.key, int(tag.value))))"

_CENTROID_RENAMES = {"lon": "centroid_lon", "lat": "centroid_lat"}


def to_rollup_rows(changesets: DataFrame) -> DataFrame:
    """Convert each changeset to a single-changeset row with the rollup's column names."""
    renames = CENTRE_COLUMN_RENAMES | {"num_changes": "sum_edits", "area": "total_area"}
    return changesets.withColumnsRenamed(renames).withColumn(
        "total_changesets", F.expr("1L")
    )


def rollup_with_centroid(
    parts: DataFrame, measures: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Aggregate :func:`to_rollup_rows` output to ``measures`` and the mean of distinct centres."""
    return group_with_centroid(parts, GROUP, measures).withColumnsRenamed(
        _CENTROID_RENAMES
    )


def mapper_tile_days(enriched: DataFrame) -> DataFrame:
    """Compute the roster-independent rollup columns for each mapper, tile and day.

    The sample takes the group's lowest ids, so it is deterministic. ``hashtags`` maps each hashtag
    to its count. The centroid is returned both as WKB and as longitude and latitude columns.
    """
    required_columns = [
        *GROUP,
        "id",
        "lon",
        "lat",
        "created_by",
        "hashtags",
        *_MEASURES,
    ]
    parts = materialize(to_rollup_rows(enriched).select(*required_columns))
    return _summarise(parts).select(
        "edit_day",
        "quadkey",
        "uid",
        wkb.point_to_wkb(F.col("lon"), F.col("lat")).alias("centroid"),
        *(F.col(axis).alias(name) for axis, name in _CENTROID_RENAMES.items()),
        wkb.corners_to_wkb(F.col("corners")).alias("convex_hull"),
        *COUNTERS,
        "sum_edits",
        F.get("sample_changeset_ids", 0).alias("arbitrary_changeset"),
        "sample_changeset_ids",
        "total_changesets",
        *EXTENT_MEASURES,
        "total_area",
        F.when(F.size("tools") > 0, F.col("tools")).alias("tools"),
        "hashtags",
    )


def _summarise(parts: DataFrame) -> DataFrame:
    group_sizes = parts.groupBy(*GROUP).count()
    hot_keys = checkpoint(
        group_sizes.filter(F.col("count") > GATHER_LIMIT).drop("count")
    )
    if hot_keys.isEmpty():
        return _aggregate_small_groups(parts)
    joiner = SkewJoiner(parts, GROUP, spread_by=["id"])
    hot_keys_bytes = measure_bytes(hot_keys)
    small_group_rows = joiner.join(hot_keys, "left_anti", hot_keys_bytes)
    large_group_rows = joiner.join(hot_keys, "left_semi", hot_keys_bytes)
    return _aggregate_small_groups(small_group_rows).unionByName(
        _aggregate_large_groups(large_group_rows)
    )


def _aggregate_small_groups(parts: DataFrame) -> DataFrame:
    """Aggregate groups that are known to be small by collecting their changesets.

    A small group's rows rarely share a partition, so they are shuffled without a map-side combine.
    """
    aggregated = (
        parts.repartition(*GROUP)
        .groupBy(*GROUP)
        .agg(
            *build_agg_exprs(_MEASURES),
            F.slice(_sorted_ids(), 1, SAMPLE_SIZE).alias("sample_changeset_ids"),
            _histogram_expr(F.collect_list("created_by")).alias("tools"),
            _histogram_expr(F.flatten(F.collect_list("hashtags"))).alias("hashtags"),
            # Adding zero normalises -0.0 to 0.0; collect_set would treat them as distinct.
            F.expr("collect_set(struct(lon + 0 AS lon, lat + 0 AS lat)) AS centres"),
        )
    )
    centroid = {
        axis: F.expr(
            f"aggregate(centres, 0D, (total, at) -> total + at.{axis}) / size(centres)"
        )
        for axis in _CENTROID_RENAMES
    }
    return aggregated.withColumns(
        {**centroid, "corners": convex_hull_expr(F.col("centres"))}
    ).drop("centres")


def _aggregate_large_groups(parts: DataFrame) -> DataFrame:
    """Aggregate groups of any size without collecting their changesets."""
    lowest_ids = top_n_per_group(parts.select(*GROUP, "id"), GROUP, ["id"], SAMPLE_SIZE)
    samples = lowest_ids.groupBy(*GROUP).agg(
        _sorted_ids().alias("sample_changeset_ids")
    )
    hulls = convex_hulls(parts, GROUP).drop("points")
    totals = parts.groupBy(*GROUP).agg(*build_agg_exprs(_MEASURES))
    tools = _count_values_by_group(parts, F.col("created_by"), "tools")
    hashtags = _count_values_by_group(parts, F.explode_outer("hashtags"), "hashtags")
    return (
        totals.join(samples, GROUP)
        .join(hulls, GROUP)
        .join(tools, GROUP)
        .join(hashtags, GROUP)
    )


def _count_values_by_group(parts: DataFrame, value: Column, name: str) -> DataFrame:
    """Build a map of value counts per group, with partial aggregation before the shuffle."""
    counts = parts.select(*GROUP, value.alias("value")).groupBy(*GROUP, "value").count()
    entries = F.collect_list(
        F.when(F.col("value").isNotNull(), F.struct("value", "count"))
    )
    return counts.groupBy(*GROUP).agg(
        F.map_from_entries(F.sort_array(entries)).alias(name)
    )


def _histogram_expr(values: Column) -> Column:
    return tags.histogram(values).cast("map<string,bigint>")


def _sorted_ids() -> Column:
    return F.sort_array(F.collect_list("id"))


def daily_rollup(enriched: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per mapper, tile, day and chapter membership, with the distance from campus.

    Partitions are sorted by day descending to match the snapshot files. Hashtag counts are
    expanded to one element per occurrence only after the final shuffle and sort.
    """
    rollup = mapper_tile_days(enriched)
    roster_bytes = measure_bytes(members)
    if roster_bytes > joins.BROADCAST_BYTES:
        # Hot key detection would otherwise recompute the whole aggregation.
        rollup = materialize(rollup)
    joiner = SkewJoiner(rollup, ["uid"], spread_by=["quadkey", "edit_day"])
    joined = joiner.join(members.distinct(), "inner", roster_bytes)
    expanded = joined.sortWithinPartitions(*snapshot_sort_order()).withColumn(
        "hashtags", F.expr(EXPAND_HASHTAGS_SQL)
    )
    coordinate_columns = ("chapter_lon", "chapter_lat", *_CENTROID_RENAMES.values())
    keys = ["edit_day", "quadkey", "uid", "chapter_id"]
    return expanded.select(
        *dict.fromkeys([*keys, *rollup.columns, *MEMBERS.names]),
        sphere.distance_km(*map(F.col, coordinate_columns)).alias("km_to_university"),
    )


def hull_corners(enriched: DataFrame) -> DataFrame:
    """Return the convex hull of each mapper-tile-day's changeset centres, one row per vertex."""
    size = F.size("corners")
    geometry_type = (
        F.when(size == 1, "Point").when(size == 2, "LineString").otherwise("Polygon")
    )
    hulls = convex_hulls(to_rollup_rows(enriched), GROUP).withColumn(
        "kind", geometry_type
    )
    return explode_hull_vertices(hulls, *GROUP, "kind", "points").select(
        *GROUP, "position", "lon", "lat", "kind", F.col("points").alias("centres")
    )
