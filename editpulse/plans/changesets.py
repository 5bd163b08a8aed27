"""Transform raw changesets and element history into one fact row per member changeset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions import sphere, tags, tiles
from editpulse.functions.numbers import sum_columns
from editpulse.operators.joins import lookup_join, measure_bytes, prefilter
from editpulse.sources.schemas import BOUNDS, COUNTERS

# Exclusive lower bound on the creation time of the programme's changesets.
PROGRAMME_START = "2015-01-01 00:00:00"

# A bounding box this large is too imprecise to locate the edits.
MAX_DIAMETER_KM = 1000

CENTRE_COLUMN_RENAMES = {"center_lon": "lon", "center_lat": "lat"}

# The tag key that identifies each feature class.
CLASS_KEYS = {"highways": "highway", "buildings": "building", "amenities": "amenity"}

# Exclude new untagged nodes, which are way vertices rather than standalone features.
IS_COUNTED = (
    "size(tags) > 0 OR element_type IN ('way', 'relation') OR element_version > 1"
)

# The SQL predicate for each counter, applied to element versions that match IS_COUNTED.
COUNTER_RULES = {
    **{
        f"{action}_{name}": f"element_version {comparison} AND map_contains_key(tags, '{key}')"
        for action, comparison in (("new", "= 1"), ("edited", "> 1"))
        for name, key in CLASS_KEYS.items()
    },
    "new_features": "element_version = 1",
    "edited_features": "element_version > 1 AND size(tags) > 0",
    "edited_vertices": (
        "element_version > 1 AND size(tags) = 0 AND element_type = 'node' AND visible"
    ),
    "edited_elements": "element_version > 1",
    "deleted_elements": "NOT visible",
    "deleted_nodes": "NOT visible AND element_type = 'node'",
}


def in_programme() -> Column:
    return F.expr(f"created_at > TIMESTAMP_NTZ '{PROGRAMME_START}'")


def diameter_km() -> Column:
    """Return the diagonal length of a changeset's bounding box."""
    return sphere.distance_km(*_bbox_columns())


def _bbox_columns() -> list[Column]:
    return [F.col(name) for name in ("min_lon", "min_lat", "max_lon", "max_lat")]


def filter_by_members(
    df: DataFrame, members: DataFrame, spread_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Keep rows whose ``uid`` is in ``members``. Duplicate members do not duplicate rows."""
    return lookup_join(
        df, members.select("uid"), ["uid"], "left_semi", spread_by=spread_by
    )


def with_membership(
    df: DataFrame, members: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add an ``is_member`` flag indicating whether the row's ``uid`` is in ``members``."""
    member_flags = members.select("uid", F.lit(True).alias("is_member"))
    size_bytes = measure_bytes(member_flags)
    flagged = lookup_join(
        df,
        member_flags.distinct(),
        ["uid"],
        "left",
        spread_by=spread_by,
        lookup_bytes=size_bytes,
    )
    return flagged.fillna({"is_member": False})


def described(changesets: DataFrame) -> DataFrame:
    """Derive day, hashtags, editor, tile and extent for all changesets after programme start."""
    with_centre = changesets.filter(in_programme()).withColumns(
        {
            f"center_{axis}": F.expr(f"(min_{axis} + max_{axis}) / 2")
            for axis in ("lon", "lat")
        }
    )
    centre = F.col("center_lon"), F.col("center_lat")
    return with_centre.select(
        "id",
        "uid",
        F.to_date("created_at").alias("edit_day"),
        "num_changes",
        tags.parse_hashtags(F.col("tags")).alias("hashtags"),
        tags.parse_editor_name(F.col("tags")).alias("created_by"),
        tiles.quadkey_at(*centre, tiles.SNAPSHOT_ZOOM).alias("quadkey"),
        *centre,
        *BOUNDS,
        diameter_km().alias("diameter"),
        F.coalesce(sphere.box_area_m2(*_bbox_columns()), F.lit(0.0)).alias("area"),
    )


def member_changesets(changesets: DataFrame, members: DataFrame) -> DataFrame:
    """Return member changesets with the derived columns from :func:`described`."""
    return filter_by_members(described(changesets), members)


def filter_local_changesets(changesets: DataFrame) -> DataFrame:
    """Apply :func:`described` and drop changesets with a missing or oversized bounding box."""
    return described(changesets).filter(F.col("diameter") < MAX_DIAMETER_KM)


def get_changeset_centres(changesets: DataFrame) -> DataFrame:
    """Return local changesets with their bounding box centre as ``lon`` and ``lat``."""
    return filter_local_changesets(changesets).withColumnsRenamed(CENTRE_COLUMN_RENAMES)


def element_counts(history: DataFrame) -> DataFrame:
    """Compute the twelve counters for each changeset with a version matching ``IS_COUNTED``.

    The history is aggregated before any join, so each task emits only one row for a bulk import.
    """
    counters = (
        F.expr(f"count_if({COUNTER_RULES[name]}) AS {name}") for name in COUNTERS
    )
    return history.filter(IS_COUNTED).groupBy("changeset").agg(*counters)


def changeset_totals(
    changesets: DataFrame, history: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute element counts for member changesets."""
    ids = filter_by_members(changesets.filter(in_programme()), members).selectExpr(
        "id AS changeset"
    )
    return element_counts(prefilter(history, ids)).join(ids, "changeset")


def enriched_changesets(
    changesets: DataFrame, history: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the changesets eligible for a snapshot, with their geometry and element counts."""
    local = get_local_member_changesets(changesets, members)
    return join_element_counts(
        local, element_counts(prefilter(history, local.selectExpr("id AS changeset")))
    )


def get_local_member_changesets(changesets: DataFrame, members: DataFrame) -> DataFrame:
    """Return local member changesets, projecting first to keep unused tags out of the join."""
    return filter_by_members(filter_local_changesets(changesets), members)


def join_element_counts(changesets: DataFrame, counts: DataFrame) -> DataFrame:
    """Join changesets to their :func:`element_counts`, dropping unmatched changesets."""
    return changesets.join(counts.withColumnRenamed("changeset", "id"), "id")


def audit_filters(
    changesets: DataFrame, history: DataFrame, members: DataFrame
) -> DataFrame:
    """Count changesets by year and first failed filter; reconcile ``num_changes`` with history."""
    history_stats = history.groupBy(F.col("changeset").alias("id")).agg(
        F.count("*").alias("history_rows"), F.expr(f"bool_or({IS_COUNTED}) AS counted")
    )
    failed_rule = (
        F.when(~F.col("is_member"), "not_member")
        .when(~in_programme(), "too_early")
        .when(F.col("diameter").isNull(), "no_bounds")
        .when(F.col("diameter") >= MAX_DIAMETER_KM, "too_wide")
    )
    history_outcome = (
        F.when(F.col("history_rows") == 0, "no_history")
        .when(F.col("counted"), "kept")
        .otherwise("nothing_counted")
    )
    flagged = (
        with_membership(changesets, members, spread_by=["id"])
        .withColumn("diameter", diameter_km())
        .select(
            "id",
            F.year("created_at").alias("year"),
            "num_changes",
            failed_rule.alias("failed"),
        )
    )
    return (
        flagged.join(history_stats, "id", "left")
        .fillna({"history_rows": 0})
        .groupBy("year", F.coalesce("failed", history_outcome).alias("outcome"))
        .agg(
            F.count("*").alias("changesets"),
            *sum_columns("num_changes", "history_rows"),
            F.expr("count_if(history_rows != num_changes) AS mismatched"),
        )
    )
