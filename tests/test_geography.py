"""Compare geospatial jobs that cannot be expressed in SQL with brute-force implementations."""

import math
import random
from datetime import date

import pytest

from editpulse import jobs
from tests import brute_force
from tests.compare import assert_same_rows, run_sql_definition, collect_records
from tests.tables import make_country, make_rectangle, stat, write_tables


def place(row: dict) -> tuple[float, float]:
    return row["lon"], row["lat"]


def test_chapter_footprints_match_brute_force(spark, data_dir):
    expected = []
    for (chapter_id,), rows in brute_force.group_rows(
        run_sql_definition(data_dir, "edits"), "chapter_id"
    ).items():
        points = set(map(place, rows))
        expected += [
            {
                "chapter_id": chapter_id,
                "position": n,
                "lon": lon,
                "lat": lat,
                "points": len(points),
            }
            for n, (lon, lat) in enumerate(brute_force.convex_hull(points), start=1)
            if chapter_id is not None
        ]
    assert_same_rows(jobs.chapter_footprints(spark, data_dir), expected)


def test_mapped_areas_match_brute_force(spark, data_dir):
    edits_by_quadkey = brute_force.group_rows(
        run_sql_definition(data_dir, "edits"), "quadkey"
    )
    z15_tiles = [
        tile
        for tile in run_sql_definition(data_dir, "tile_pyramid")
        if tile["zoom"] == 15
    ]
    edits_by_tile = {
        (tile["x"], tile["y"]): edits_by_quadkey[(tile["quadkey"],)]
        for tile in z15_tiles
    }

    def summarize_area(tiles: set) -> dict:
        rows = [row for tile in tiles for row in edits_by_tile[tile]]
        return {
            "area_id": min(row["quadkey"] for row in rows),
            "tiles": len(tiles),
            "mappers": len({row["uid"] for row in rows}),
            "all_feats": sum(row["all_feats"] for row in rows),
            "first_day": min(row["edit_day"] for row in rows),
            "last_day": max(row["edit_day"] for row in rows),
        }

    areas = brute_force.find_components(edits_by_tile, brute_force.touching)
    assert_same_rows(
        jobs.mapped_area_components(spark, data_dir), list(map(summarize_area, areas))
    )


def test_hotspot_centres_match_brute_force(spark, data_dir):
    rows = [
        row | {"tile": row["quadkey"][:6]}
        for row in run_sql_definition(data_dir, "edits")
    ]
    edits_by_tile = brute_force.group_rows(rows, "tile")
    top_tiles = sorted(
        edits_by_tile, key=lambda tile: (-len(edits_by_tile[tile]), tile)
    )[:20]
    initial_centres = [
        brute_force.mean_point(map(place, edits_by_tile[tile])) for tile in top_tiles
    ]
    centres, assignments = brute_force.k_means(
        list(map(place, rows)), initial_centres, iterations=10
    )

    expected = [
        {
            "centre": index + 1,
            "lon": lon,
            "lat": lat,
            "row_count": assignments.count(index),
            "all_feats": sum(
                row["all_feats"]
                for row, cluster in zip(rows, assignments)
                if cluster == index
            ),
        }
        for index, (lon, lat) in enumerate(centres)
    ]
    assert_same_rows(jobs.edit_hotspot_centres(spark, data_dir), expected)


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory) -> str:
    """Write a dataset whose mappers per tile and distances per month exceed sketch capacity."""
    rng = random.Random(1)
    rows = [
        stat(uid, date(year, 5, 1), km_to_university=rng.lognormvariate(3, 2))
        for year, uids in ((2023, range(60_000)), (2024, range(50_000, 70_000)))
        for uid in uids
    ]
    country = make_country("Westland", "Africa", make_rectangle(0, 0, 10, 10))
    return write_tables(
        tmp_path_factory.mktemp("crowd"), daily_stats=rows, countries=[country]
    )


def assert_mapper_estimates_are_close(spark, data_dir) -> None:
    rows = [
        {"tile": row["quadkey"][:8], "year": year, "uid": row["uid"]}
        for row in run_sql_definition(data_dir, "edits")
        for year in (row["edit_day"].year, None)
    ]
    groups = brute_force.group_rows(rows, "tile", "year")
    estimates = collect_records(jobs.approx_mappers_by_tile(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        uids = [row["uid"] for row in groups[estimate["quadkey"], estimate["year"]]]
        assert estimate["row_count"] == len(uids)
        assert estimate["mappers_estimate"] == pytest.approx(len(set(uids)), rel=0.05)


def assert_quantiles_are_close(spark, data_dir) -> None:
    rows = [
        row
        for row in run_sql_definition(data_dir, "placed_edits")
        if row["km_to_university"] is not None
    ]
    groups = brute_force.group_rows(rows, "month", "edit_continent")
    estimates = collect_records(jobs.approx_distance_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate["month"], estimate["edit_continent"]]
        distances = sorted(row["km_to_university"] for row in group)
        assert estimate["n"] == len(distances)
        for column, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = max(math.floor((quantile - 0.01) * len(distances)), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * len(distances)) + 1, len(distances)
            )
            assert (
                distances[min_rank - 1] <= estimate[column] <= distances[max_rank - 1]
            )


def test_estimates_within_tolerance_for_small_groups(spark, data_dir):
    assert_mapper_estimates_are_close(spark, data_dir)
    assert_quantiles_are_close(spark, data_dir)


def test_estimates_within_tolerance_above_sketch_capacity(spark, crowd_dir):
    assert_mapper_estimates_are_close(spark, crowd_dir)
    assert_quantiles_are_close(spark, crowd_dir)


def test_hexagon_activity_matches_rows_aggregated_by_h3_cell(spark, data_dir):
    indexed_rows = collect_records(
        jobs.hex_cell_index(spark, data_dir, resolution=3).dropna(subset="h3")
    )
    expected = [
        {
            "h3": cell,
            "row_count": len(rows),
            "mappers": len({row["uid"] for row in rows}),
            "all_feats": sum(
                row["new_features"] + row["edited_features"] for row in rows
            ),
            "first_day": min(row["edit_day"] for row in rows),
            "last_day": max(row["edit_day"] for row in rows),
        }
        for (cell,), rows in brute_force.group_rows(indexed_rows, "h3").items()
    ]
    assert len(indexed_rows) == len(run_sql_definition(data_dir, "edits"))
    assert_same_rows(jobs.hexagon_activity(spark, data_dir, resolution=3), expected)
