"""Datasets derived from the full element history, the largest table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.operators.graphs import page_rank
from editpulse.operators.joins import prefilter
from editpulse.plans.changesets import CLASS_KEYS, filter_by_members, with_membership
from editpulse.plans.edits import build_country_index, distinct_mapper_count
from editpulse.storage.scratch import materialize

ELEMENT_KEYS = ["element_type", "id"]

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_SKETCH_GROUPS = 64


def nodes_per_country(history: DataFrame, countries: DataFrame) -> DataFrame:
    """Count node versions by country and year. Unmatched nodes get a null country code."""
    nodes = history.filter("element_type = 'node' AND visible").dropna(
        subset=["lon", "lat"]
    )
    projected = nodes.selectExpr(
        "lon",
        "lat",
        "uid",
        "year(edited_at) AS year",
        "element_version = 1 AS is_new",
        "map_contains_key(tags, 'amenity') AS is_amenity",
    )
    return (
        build_country_index(countries)
        .join(projected, "left")
        .groupBy("edit_a3", "year")
        .agg(
            F.count("*").alias("node_versions"),
            F.count_if("is_new").alias("new_nodes"),
            F.count_if("is_amenity").alias("amenities"),
            F.count_distinct("uid").alias("accounts"),
        )
    )


def feature_survival(history: DataFrame, members: DataFrame) -> DataFrame:
    """Count member-created features and those deleted or edited by others, by class and year.

    The year is the creation year. Outcomes come from min/max aggregates to avoid sorting versions.
    """
    keys = list(CLASS_KEYS.values())
    has_class_tag = " OR ".join(f"map_contains_key(tags, '{key}')" for key in keys)
    create_filter = "FILTER (WHERE element_version = 1)"
    update_filter = "FILTER (WHERE element_version > 1)"
    agg_exprs = [
        *(
            f"bool_or(map_contains_key(tags, '{key}')) {create_filter} AS {key}"
            for key in keys
        ),
        f"max(uid) {create_filter} AS creator",
        f"max(year(edited_at)) {create_filter} AS year",
        f"min(uid) {update_filter} AS least_editor",
        f"max(uid) {update_filter} AS greatest_editor",
        "max_by(NOT visible, element_version) AS is_deleted",
    ]
    elements = (
        history.filter(f"element_version > 1 OR {has_class_tag}")
        .groupBy(*ELEMENT_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )
    classes = F.array_compact(F.array(*(F.when(F.col(key), key) for key in keys)))
    per_creator = (
        elements.withColumn("feature_class", F.explode(classes))
        .groupBy(F.col("creator").alias("uid"), "feature_class", "year")
        .agg(
            F.count("*").alias("created"),
            F.expr(
                "count_if(least_editor != creator OR greatest_editor != creator)"
            ).alias("touched_by_others"),
            F.count_if("is_deleted").alias("deleted"),
        )
    )
    return (
        filter_by_members(per_creator, members, spread_by=["year"])
        .groupBy("feature_class", "year")
        .agg(*sum_columns("created", "touched_by_others", "deleted"))
    )


def build_successor_links(history: DataFrame) -> DataFrame:
    """Count how often a version by ``source`` directly follows one by another account, ``target``.

    Each version is emitted twice, keyed by its incoming and outgoing transition (``step``). One
    aggregation then pairs the authors and deduplicates, however many versions an element has.
    """
    stack_expr = "stack(2, element_version - 1, uid, NULL, element_version, NULL, uid)"
    return (
        history.dropna(subset="uid")
        .selectExpr(*ELEMENT_KEYS, f"{stack_expr} AS (step, later, earlier)")
        .filter("step > 0")
        .groupBy(*ELEMENT_KEYS, "step")
        .agg(F.max("later").alias("source"), F.max("earlier").alias("target"))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_influence_scores(
    history: DataFrame, members: DataFrame, iterations: int
) -> DataFrame:
    """Compute each account's PageRank over the graph from :func:`build_successor_links`."""
    accounts = materialize(history.selectExpr("uid AS node").dropna().distinct())
    edges = materialize(build_successor_links(history))
    in_weights = edges.groupBy(F.col("target").alias("uid")).agg(
        F.sum("weight").alias("built_on")
    )
    member_flags = members.select("uid", F.lit(True).alias("is_member")).distinct()
    return (
        page_rank(accounts, edges, iterations)
        .withColumnRenamed("node", "uid")
        .join(in_weights, "uid", "left")
        .join(member_flags, "uid", "left")
        .fillna({"built_on": 0, "is_member": False})
    )


def frequent_tags(history: DataFrame, min_share: float) -> DataFrame:
    """Return all tags with at least ``min_share`` of total uses, and none below half that share.

    Most tags are names that occur once, so exact counting would shuffle them all. A frequent-items
    sketch retains only a few thousand per task. Its error is below 3.5 / size of total uses, here a
    quarter of ``min_share``, so a threshold of 0.75 * ``min_share`` satisfies both guarantees.
    """
    size = max(round(14 / min_share), 100)
    # The sketch counts strings. Prefix the key length so key and value can be split unambiguously.
    tags = history.select(F.explode("tags")).selectExpr(
        "length(key) || ':' || key || value AS tag"
    )
    partial_sketches = tags.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(tag, {size}) AS sketch"),
        F.count("*").alias("total_uses"),
    )
    # Group by a constant so that empty input yields no rows instead of a null sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {size}) AS sketch"),
        *sum_columns("total_uses"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {size}))", "total_uses"
    )
    key_length = F.substring_index("item", ":", 1).cast("int")
    key_value = F.substr("item", F.instr("item", ":") + 1)
    return estimates.filter(
        F.col("count") >= F.col("total_uses") * min_share * 0.75
    ).select(
        F.left(key_value, key_length).alias("tag_key"),
        F.substr(key_value, key_length + 1).alias("tag_value"),
        F.col("count").alias("uses_estimate"),
        "total_uses",
    )


def get_map_state_as_of(
    history: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each element's latest version before ``as_of``, excluding deleted elements.

    ``created_by_member`` is null if the first version is missing. Partial aggregation emits one row
    per element per task, so the history is shuffled once and never sorted by version.
    """
    fields = ["element_version", "changeset", "edited_at", "lon", "lat", "tags"]
    versions = history.filter(
        F.col("edited_at") < F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    elements = (
        with_membership(versions, members, spread_by=["id"])
        .groupBy(*ELEMENT_KEYS)
        .agg(
            F.max_by(
                F.struct(*fields, "visible", "is_member"), "element_version"
            ).alias("state"),
            F.size(F.collect_set("element_version")).cast("bigint").alias("versions"),
            F.expr(
                "bool_or(is_member) FILTER (WHERE element_version = 1) AS created_by_member"
            ),
        )
    )
    return elements.filter("state.visible").selectExpr(
        *ELEMENT_KEYS,
        *(f"state.{name}" for name in fields),
        "versions",
        "state.is_member AS last_by_member",
        "created_by_member",
    )


def tag_changes(history: DataFrame, members: DataFrame) -> DataFrame:
    """Count tags that members added, removed or altered, by year and tag key.

    Each version is joined to its predecessor on element and version number, which together
    uniquely identify a distinct row.
    """
    version_keys = [*ELEMENT_KEYS, "element_version"]
    visible = history.filter("visible")
    updates = visible.filter("element_version > 1")
    projected = updates.select(
        *version_keys, "uid", F.year("edited_at").alias("year"), "tags"
    )
    member_updates = materialize(
        filter_by_members(projected, members).dropDuplicates(version_keys)
    )
    previous_versions = (
        prefilter(visible, member_updates.select("id"))
        .selectExpr(
            *ELEMENT_KEYS, "element_version + 1 AS element_version", "tags AS old"
        )
        .dropDuplicates(version_keys)
    )
    change_type = """CASE
        WHEN old[tag_key] IS NULL THEN 'added'
        WHEN tags[tag_key] IS NULL THEN 'removed'
        WHEN old[tag_key] != tags[tag_key] THEN 'altered'
    END"""
    return (
        member_updates.join(previous_versions, version_keys)
        .withColumn(
            "tag_key", F.explode(F.array_union(F.map_keys("tags"), F.map_keys("old")))
        )
        .withColumn("change", F.expr(change_type))
        .dropna(subset="change")
        .groupBy("year", "tag_key", "change")
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct(*ELEMENT_KEYS).alias("elements"),
            distinct_mapper_count(),
        )
    )
