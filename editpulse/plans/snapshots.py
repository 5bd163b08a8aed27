"""Profiling, quality checks and diffs for full snapshots, including rows with a null centroid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions import sphere, tiles
from editpulse.functions.hexagons import with_h3_index
from editpulse.functions.numbers import row_count, sum_columns
from editpulse.plans.edits import (
    first_and_last_day,
    distinct_mapper_count,
    with_position,
)
from editpulse.plans.rollup import SAMPLE_SIZE

# Tiles at this zoom cover 0.37 square km at the equator.
CELL_ZOOM = 16

# H3 cells at this resolution cover 0.74 square km on average.
HEXAGON_RESOLUTION = 8

# Columns that identify a snapshot row in listings.
ROW_LABELS = (
    "ds",
    "edit_day",
    "uid",
    "chapter_id",
    "quadkey",
    "new_features",
    "edited_features",
)

# SQL predicates that match invalid rows. The centroid check allows for floating-point error, and
# the distance check has a tolerance of one metre.
QUALITY_CHECKS = {
    "no_centroid": "centroid IS NULL",
    "centroid_outside_box": (
        "greatest(min_lon - lon, lon - max_lon, min_lat - lat, lat - max_lat) > 1e-9"
    ),
    "day_after_snapshot": "edit_day > try_cast(ds AS date)",
    "no_chapter": "chapter_id IS NULL",
    "wrong_sample_size": (
        f"size(array_distinct(sample_changeset_ids)) != least(total_changesets, {SAMPLE_SIZE})"
    ),
    "more_tools_than_changesets": (
        "aggregate(map_values(tools), 0L, (total, uses) -> total + uses) > total_changesets"
    ),
    "part_exceeds_whole": (
        "edited_features + edited_vertices > edited_elements OR deleted_nodes > deleted_elements"
    ),
    "wrong_distance": "km IS NOT NULL AND (abs(km - km_to_university) <= 0.001) IS NOT TRUE",
}


def build_extract(snapshot: DataFrame) -> DataFrame:
    """Return the full snapshot with the decoded centroid, its grid ``cell`` and ``h3`` index."""
    cell = tiles.quadkey_at(F.col("lon"), F.col("lat"), CELL_ZOOM)
    with_cells = with_position(snapshot).withColumn("cell", cell)
    return with_h3_index(with_cells, HEXAGON_RESOLUTION).drop("h3_number")


def overall_counts(snapshot: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Mapper and chapter counts exclude null centroids."""
    has_centroid = F.col("centroid").isNotNull()
    return snapshot.agg(
        F.count("*").alias("rows_read"),
        F.count_if(~has_centroid).alias("null_geometries"),
        F.max("edit_day").alias("latest_day"),
        F.count_distinct(F.when(has_centroid, F.col("uid"))).alias("mappers"),
        F.count_distinct(F.when(has_centroid, F.col("chapter"))).alias("chapters"),
    )


def build_file_inventory(snapshots: DataFrame) -> DataFrame:
    """Return the row count and date range per snapshot and file. Requires a direct file scan."""
    file_metadata = [
        F.col(f"_metadata.{name}").alias(name) for name in ("file_name", "file_size")
    ]
    return snapshots.groupBy("ds", *file_metadata).agg(
        row_count(), *first_and_last_day()
    )


def count_quality_violations(snapshots: DataFrame) -> DataFrame:
    """Return the violation count and latest failing day per snapshot and check, in one scan."""
    distance_km = sphere.distance_km(
        *map(F.col, ("lon", "lat", "chapter_lon", "chapter_lat"))
    )
    failing_days = (
        f"if({sql}, edit_day, NULL) AS {name}" for name, sql in QUALITY_CHECKS.items()
    )
    violation_stats = (
        F.expr(
            f"struct(count({name}) AS faulty_rows, max({name}) AS latest_day) AS {name}"
        )
        for name in QUALITY_CHECKS
    )
    return (
        with_position(snapshots)
        .withColumn("km", distance_km)
        .selectExpr("ds", *failing_days)
        .groupBy("ds")
        .agg(row_count(), *violation_stats)
        .unpivot(["ds", "row_count"], list(QUALITY_CHECKS), "fault", "found")
        .select("ds", "fault", "row_count", "found.*")
    )


def totals_by_year(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("ds", F.year("edit_day").alias("year")).agg(
        row_count(),
        distinct_mapper_count(),
        *sum_columns(
            "total_changesets", "sum_edits", "new_features", "edited_features"
        ),
    )


def totals_by_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("ds").agg(
        row_count(),
        distinct_mapper_count(),
        F.max("edit_day").alias("latest_day"),
        *sum_columns("new_features", "edited_features"),
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return groups whose row, feature or edit counts differ. Grouping a union avoids a join."""
    metrics = {
        "rows": "1",
        "feats": "new_features + edited_features",
        "edits": "sum_edits",
    }
    unioned = old.withColumn("side", F.lit("old")).unionByName(
        new.withColumn("side", F.lit("new"))
    )
    keys = ["edit_day", "uid", "quadkey", "chapter_id"]
    compared = unioned.groupBy(*keys).agg(
        *(
            F.expr(f"sum({expression}) FILTER (WHERE side = '{side}') AS {side}_{name}")
            for name, expression in metrics.items()
            for side in ("old", "new")
        )
    )
    status = (
        F.when(F.col("old_rows").isNull(), "added")
        .when(F.col("new_rows").isNull(), "removed")
        .when(
            F.expr(" OR ".join(f"old_{name} != new_{name}" for name in metrics)),
            "changed",
        )
    )
    with_status = compared.select(
        *keys, status.alias("status"), *compared.columns[len(keys) :]
    )
    return with_status.dropna(subset="status")
