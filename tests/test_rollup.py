"""Check rollup metrics against reference SQL and convex hulls against a gift-wrapping algorithm."""

import random
from collections import Counter

import pytest

from editpulse import jobs
from editpulse.sources.schemas import MEMBERS
from tests import brute_force
from tests.compare import assert_same_rows, run_sql_definition, collect_records
from tests.tables import make_changeset, make_member, version, write_tables

GROUP_KEYS = ("uid", "quadkey", "edit_day")


def centres_by_group(data_dir) -> dict[tuple, set]:
    groups = brute_force.group_rows(
        run_sql_definition(data_dir, "enriched_changesets"), *GROUP_KEYS
    )
    return {
        key: {(r["center_lon"], r["center_lat"]) for r in rows}
        for key, rows in groups.items()
    }


def get_geometry_type(vertices: list) -> str:
    return {1: "Point", 2: "LineString"}.get(len(vertices), "Polygon")


def assert_rollup_matches_expected(rollup: list[dict], data_dir) -> None:
    centres = centres_by_group(data_dir)
    for row in rollup:
        vertices = brute_force.convex_hull(
            centres[tuple(row[key] for key in GROUP_KEYS)]
        )
        coords = vertices + vertices[:1] if len(vertices) > 2 else vertices
        assert brute_force.read_wkb(row.pop("convex_hull")) == (
            get_geometry_type(vertices),
            coords,
        )
    assert_same_rows(rollup, run_sql_definition(data_dir, "rollup_figures"))


def test_metrics_and_convex_hulls_match_reference(spark, data_dir):
    assert_rollup_matches_expected(
        collect_records(jobs.daily_rollup(spark, data_dir)), data_dir
    )


def test_rollup_handles_skewed_group(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    tags = [
        {},
        {"hashtags": "#a;#b;#a", "created_by": "Sketcher 1"},
        {"created_by": "Plotter"},
    ]
    points = [
        (5 + rng.randrange(9) / 2**13, 5 + rng.randrange(9) / 2**13) for _ in range(600)
    ]
    changesets = [
        make_changeset(id, 1, *point, tags=rng.choice(tags))
        for id, point in enumerate(points)
    ]
    data_dir = write_tables(
        tmp_path,
        changesets=[*changesets, make_changeset(600, uid=2)],
        planet_history=[version(id, changeset=id) for id in range(601)],
        members=[
            make_member(1, 10),
            make_member(1, 10),
            make_member(1, 11),
            make_member(2, None),
        ],
    )
    rollup = collect_records(jobs.daily_rollup(spark, data_dir))
    assert sorted(row["total_changesets"] for row in rollup) == [1, 600, 600]
    assert_rollup_matches_expected(rollup, data_dir)


def test_signed_zero_centres_are_deduplicated(spark, tmp_path):
    changesets = [
        make_changeset(id, min_lon=lon, max_lon=lon)
        for id, lon in enumerate([0.0, -0.0, 2**-8])
    ]
    history = [version(id, changeset=id) for id in range(3)]
    tables = {
        "changesets": changesets,
        "planet_history": history,
        "members": [make_member()],
    }
    assert (
        jobs.daily_rollup(spark, write_tables(tmp_path, **tables)).first().centroid_lon
        == 2**-9
    )


def test_rollup_without_roster_has_one_row_per_group(spark, data_dir):
    roster_columns = {*MEMBERS.names, "km_to_university"} - {"uid"}
    groups = brute_force.group_rows(
        run_sql_definition(data_dir, "rollup_figures"), *GROUP_KEYS
    ).values()
    expected = [
        {name: rows[0][name] for name in rows[0].keys() - roster_columns}
        for rows in groups
    ]
    for row in expected:
        row["hashtags"] = dict(Counter(row["hashtags"]))
    assert_same_rows(
        jobs.mapper_tile_days(spark, data_dir).drop("convex_hull"), expected
    )


def test_hull_vertices_match_reference(spark, data_dir):
    expected = []
    for key, centres in centres_by_group(data_dir).items():
        vertices = brute_force.convex_hull(centres)
        group_fields = dict(
            zip(GROUP_KEYS, key), kind=get_geometry_type(vertices), centres=len(centres)
        )
        for position, (lon, lat) in enumerate(vertices, start=1):
            expected.append(dict(group_fields, position=position, lon=lon, lat=lat))
    assert_same_rows(jobs.tile_day_hulls(spark, data_dir), expected)


@pytest.mark.parametrize("job", [jobs.enriched_changesets, jobs.daily_rollup])
def test_results_are_registered_as_views(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    assert_same_rows(
        spark.sql(f"SELECT * FROM {job.__name__}"), collect_records(result_df)
    )
