"""Spark SQL for the enriched changesets and the rollup, for views that reflect table updates.

A DataFrame view pins its tables' file listings at creation, and the batch plans also eagerly
measure and materialize intermediate results. A view defined in SQL is replanned on every read.
"""

from pyspark.sql import SparkSession

from editpulse.functions import wkb
from editpulse.functions.sphere import EARTH_RADIUS_M
from editpulse.functions.tiles import POLAR_LATITUDE, SNAPSHOT_ZOOM
from editpulse.operators.hull import make_hull_udf
from editpulse.plans.changesets import (
    COUNTER_RULES,
    IS_COUNTED,
    MAX_DIAMETER_KM,
    PROGRAMME_START,
)
from editpulse.plans.rollup import EXTENT_MEASURES, EXPAND_HASHTAGS_SQL, SAMPLE_SIZE
from editpulse.sources.schemas import BOUNDS, COUNTERS, MEMBERS

# Salt buckets per group for two-stage aggregation, so a hot key is never collected in full.
_PARTS = 16_384

_SUM_COLUMNS = (*COUNTERS, "sum_edits", "total_changesets", "total_area")
_MEASURES = {
    **dict.fromkeys(_SUM_COLUMNS, "sum"),
    **{name: name[:3] for name in EXTENT_MEASURES},
}


def _format_sql_list(template: str, names) -> str:
    return ", ".join(template.format(name) for name in names)


def _distance_km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    phi1 = f"radians({lat1})"
    phi2 = f"radians({lat2})"
    delta_lon = f"radians({lon2} - {lon1})"
    east = f"cos({phi2}) * sin({delta_lon})"
    north = f"cos({phi1}) * sin({phi2}) - sin({phi1}) * cos({phi2}) * cos({delta_lon})"
    up = f"sin({phi1}) * sin({phi2}) + cos({phi1}) * cos({phi2}) * cos({delta_lon})"
    return f"atan2(hypot({east}, {north}), {up}) * {EARTH_RADIUS_M / 1000}D"


def _quadkey_sql(lon: str, lat: str) -> str:
    sin_lat = (
        f"sin(radians(least(greatest({lat}, -{POLAR_LATITUDE}D), {POLAR_LATITUDE}D)))"
    )
    coords = (
        f"({lon} + 180) / 360",
        f"0.5D - ln((1 + {sin_lat}) / (1 - {sin_lat})) / (4 * pi())",
    )
    grid_size = 2**SNAPSHOT_ZOOM
    x, y = (
        f"least(greatest(floor(({c}) * {grid_size}), 0), {grid_size - 1})"
        for c in coords
    )
    return (
        f"lpad(string(bigint(bin({x})) + 2 * bigint(bin({y}))), {SNAPSHOT_ZOOM}, '0')"
    )


def enriched_changesets(changesets: str, history: str, members: str) -> str:
    """Return SQL for :func:`editpulse.plans.changesets.enriched_changesets` over named tables."""
    counters = ", ".join(
        f"count_if({COUNTER_RULES[name]}) AS {name}" for name in COUNTERS
    )
    excess = "atan(tan(radians(max_lon - min_lon) / 2) * sin(radians({})))".format
    return f"""
        WITH described AS (
            SELECT id, uid, date(created_at) AS edit_day, num_changes,
                split(tags['hashtags'], ';') AS hashtags,
                substring_index(tags['created_by'], ' ', 1) AS created_by,
                {_quadkey_sql("(min_lon + max_lon) / 2", "(min_lat + max_lat) / 2")} AS quadkey,
                {_format_sql_list("(min_{0} + max_{0}) / 2 AS center_{0}", ("lon", "lat"))},
                {_format_sql_list("{}", BOUNDS)},
                {_distance_km_sql("min_lon", "min_lat", "max_lon", "max_lat")} AS diameter,
                abs({excess("max_lat")} - {excess("min_lat")}) * {2 * EARTH_RADIUS_M**2}D AS area
            FROM {changesets}
            WHERE created_at > TIMESTAMP_NTZ '{PROGRAMME_START}'
        ), counts AS (
            SELECT changeset AS id, {counters} FROM {history} WHERE {IS_COUNTED} GROUP BY changeset
        )
        SELECT described.*, {_format_sql_list("{}", COUNTERS)}
        FROM described JOIN counts ON described.id = counts.id
        WHERE diameter < {MAX_DIAMETER_KM} AND uid IN (SELECT uid FROM {members})
    """


def register_functions(spark: SparkSession) -> None:
    """Register the geometry UDFs required by :func:`daily_rollup`."""
    spark.udf.register("hull_corners", make_hull_udf())
    spark.udf.register("wkb_outline", wkb.make_geometry_udf())


def daily_rollup(enriched: str, members: str) -> str:
    """Return SQL for :func:`editpulse.plans.rollup.daily_rollup` over named tables.

    Each changeset is exploded into rows for its id, centre, editor and hashtags. These are counted,
    partially aggregated by salt bucket and then merged, all in one pass over the history.
    """
    agg_sql = ", ".join(
        f"{agg_func}({name}) AS {name}" for name, agg_func in _MEASURES.items()
    )
    filtered_agg_sql = agg_sql.replace(" AS ", " FILTER (WHERE fact = 1) AS ")
    label_counts = "collect_list(struct(label, uses)) FILTER (WHERE label IS NOT NULL AND {})".format
    map_template = "map_from_entries(sort_array(flatten(collect_list({0})))) AS {0}"
    campus_distance = _distance_km_sql(
        "chapter_lon", "chapter_lat", "mean.lon", "mean.lat"
    )
    return f"""
        WITH facts AS (
            SELECT uid, quadkey, edit_day, least(fact, 3) AS kind, label,
                if(fact = 0, id, NULL) AS sample,
                if(fact = 1, struct(center_lon + 0 AS lon, center_lat + 0 AS lat), NULL) AS centre,
                count(*) AS uses, {filtered_agg_sql}
            FROM (
                SELECT *, num_changes AS sum_edits, 1L AS total_changesets, area AS total_area,
                    posexplode(array(NULL, NULL, created_by) || nvl(hashtags, array()))
                    AS (fact, label)
                FROM {enriched}
            )
            GROUP BY ALL
        ), parts AS (
            SELECT uid, quadkey, edit_day, {agg_sql},
                slice(sort_array(collect_list(sample)), 1, {SAMPLE_SIZE}) AS ids,
                sum(centre.lon) AS lon, sum(centre.lat) AS lat, count(centre) AS centres,
                hull_corners(collect_list(centre)) AS corners,
                {label_counts("kind = 2")} AS tools, {label_counts("kind = 3")} AS hashtags
            FROM facts
            GROUP BY uid, quadkey, edit_day, pmod(hash(label, sample, centre), {_PARTS})
        ), days AS (
            SELECT uid, quadkey, edit_day, {agg_sql},
                slice(sort_array(flatten(collect_list(ids))), 1, {SAMPLE_SIZE}) AS ids,
                struct({_format_sql_list("sum({0}) / sum(centres) AS {0}", ("lon", "lat"))}) AS mean,
                wkb_outline(hull_corners(flatten(collect_list(corners)))) AS convex_hull,
                {_format_sql_list(map_template, ("tools", "hashtags"))}
            FROM parts
            GROUP BY uid, quadkey, edit_day
        ), roster AS (
            SELECT DISTINCT {_format_sql_list("{}", MEMBERS.names)} FROM {members}
        )
        SELECT edit_day, quadkey, uid, chapter_id,
            centroid, mean.lon AS centroid_lon, mean.lat AS centroid_lat, convex_hull,
            {_format_sql_list("{}", COUNTERS)}, sum_edits, ids[0] AS arbitrary_changeset,
            ids AS sample_changeset_ids, total_changesets, {_format_sql_list("{}", EXTENT_MEASURES)}, total_area,
            if(size(tools) > 0, tools, NULL) AS tools, {EXPAND_HASHTAGS_SQL} AS hashtags,
            {_format_sql_list("{}", MEMBERS.names[2:])}, {campus_distance} AS km_to_university
        FROM (
            SELECT *, wkb_outline(array(mean)) AS centroid FROM days JOIN roster USING (uid)
            SORT BY edit_day DESC, uid DESC
        )
    """
