import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editpulse.operators import joins, medians, overlap, regions, windows
from editpulse.operators.centroids import group_with_centroid
from editpulse.operators.clusters import k_means
from editpulse.operators.graphs import connected_components
from editpulse.operators.hull import convex_hulls
from editpulse.operators.nearby import join_within_distance
from editpulse.operators.polygons import PolygonIndex
from tests import brute_force
from tests.compare import physical_plan
from tests.tables import create_dataframe, make_rectangle

POLYGON_SCHEMA = "name string, rings array<array<struct<lon double, lat double>>>"


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("cell_degrees", [0.25, 1.0, 8.0])
def test_polygon_index_matches_brute_force(spark, cell_degrees):
    """Vertices and points share a coarse grid, so many lie on polygon edges and cell boundaries."""
    rng = random.Random(3)

    def make_random_ring(num_vertices: int) -> list:
        ring = [
            (rng.randint(-12, 12) / 2, rng.randint(-12, 12) / 2)
            for _ in range(num_vertices)
        ]
        return [*ring, ring[0]]

    polar_coords = [(angle / 50, 4 + math.sin(angle / 3)) for angle in range(314)]
    coastline = [
        (radius * math.cos(angle), radius * math.sin(angle))
        for angle, radius in polar_coords
    ]
    polygons = {
        f"tangle {n}": [make_random_ring(rng.randint(3, 9)) for _ in range(n % 3 + 1)]
        for n in range(9)
    }
    polygons |= {
        "nested": [make_rectangle(-n, -n, n, n) for n in (6.0, 4.0, 1.5)],
        "coast": [[*coastline, coastline[0]]],
        "sliver": [[(0.0, 0.0), (3.0, 3.0), (0.0, 0.0)]],
        "speck": [[(1.0, 1.0)] * 4, []],
        "nothing": [],
    }
    points = [(x / 2, y / 4) for x in range(-14, 15) for y in range(-26, 27)]
    points += [(x + 0.123, -1e-300) for x in range(-7, 7)]
    points += coastline[::9] + [
        (rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(500)
    ]

    index = PolygonIndex.build(
        create_dataframe(spark, polygons.items(), POLYGON_SCHEMA), cell_degrees
    )
    assert collect_multiset(
        index.join(create_dataframe(spark, points, "lon double, lat double"))
    ) == Counter(
        (*point, name)
        for point in points
        for name, rings in polygons.items()
        if brute_force.contains(rings, point)
    )


def test_polygon_index_supports_left_outer_semi_and_anti_joins(spark):
    index = PolygonIndex.build(
        create_dataframe(
            spark, [("a", [make_rectangle(0, 0, 0.5, 0.5)])], POLYGON_SCHEMA
        )
    )
    points = [(0.25, 0.25), (0.75, 0.75), (50.0, 50.0), (None, 0.25)]
    points_df = create_dataframe(spark, points, "lon double, lat double")

    expected = [(*point, name) for point, name in zip(points, ["a", None, None, None])]
    assert collect_multiset(index.join(points_df, "left")) == Counter(expected)
    assert collect_multiset(index.join(points_df, "left_semi")) == Counter(points[:1])
    assert collect_multiset(index.join(points_df, "left_anti")) == Counter(points[1:])


def test_cell_size_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        PolygonIndex.build(create_dataframe(spark, [], POLYGON_SCHEMA), 0.1)


@pytest.mark.parametrize("km", [40.0, 5000.0])
def test_distance_join_matches_brute_force(spark, km):
    uniform = random.Random(9).uniform
    centres = [(0, 0), (180, 20), (30, 89.5), (-150, 89.5), (77, -45)]

    def sample_points(per_centre: int) -> list[tuple[float, float]]:
        jittered = [
            (lon + uniform(-1, 1), lat + uniform(-0.5, 0.5))
            for lon, lat in centres * per_centre
        ]
        return [((lon + 180) % 360 - 180, lat) for lon, lat in jittered]

    points = sample_points(60)
    sites = sample_points(4)
    joined_df = join_within_distance(
        create_dataframe(spark, [*points, (None, 0.0)], "lon double, lat double"),
        create_dataframe(
            spark, [*sites, (0.0, None)], "site_lon double, site_lat double"
        ),
        km,
    )
    pairs = itertools.product(points, sites)
    assert collect_multiset(joined_df) == Counter(
        (*a, *b) for a, b in pairs if brute_force.haversine_km(a, b) <= km
    )


def test_convex_hulls_match_brute_force(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        "one": [(1.0, 1.0)] * 3,
        "two": [(2.0, 1.0), (1.0, 1.0)],
        "upright": [(1.0, float(n)) for n in range(200)],
        "nearly straight": [(n * 0.1, n * 0.3) for n in range(150)],
        "grid": [(float(x), float(y)) for x in range(25) for y in range(25)],
        "circle": [(math.cos(n / 7), math.sin(n / 7)) for n in range(44)],
        None: [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(1500)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points * 2]
    hulls_df = convex_hulls(
        create_dataframe(spark, rows, "name string, lon double, lat double"), ["name"]
    )

    actual = {
        row.name: (row.points, list(map(tuple, row.corners)))
        for row in hulls_df.collect()
    }
    assert actual == {
        name: (len(set(p)), brute_force.convex_hull(p)) for name, p in groups.items()
    }


def test_centroid_deduplicates_points_but_sums_all_rows(spark):
    rows = [(None, 1, 0.0, 0.0, 5), (None, 2, -0.0, 0.0, 5), (None, 2, 3.0, 1.0, 1)]
    points_df = create_dataframe(
        spark, rows, "key string, uid int, lon double, lat double, amount int"
    )
    grouped_df = group_with_centroid(
        points_df, ["key"], {"amount": F.sum}, {"people": "uid"}
    )
    assert collect_multiset(grouped_df) == {(None, 2, 11, 1.5, 0.5): 1}


def test_medians_are_exact_for_large_groups(spark, monkeypatch):
    monkeypatch.setattr(medians, "GATHER_LIMIT", 10)
    rand = random.Random(2).random
    groups = {
        "even": [rand() for _ in range(1000)],
        "odd": [rand() - 0.5 for _ in range(999)] + [None] * 50,
        "constant": [7.0] * 500,
        "two camps": [rand() for _ in range(300)] + [1e6 + rand() for _ in range(300)],
        "needle": [33 + rand() * 1e-9 for _ in range(800)] + [0.0, 20_000.0, 34.0],
        "ties": [1.0] * 200 + [2.0] * 200,
        "neighbours": [1.0] * 30 + [math.nextafter(1, 2)] * 31,
        "small": [1.0, 2.0, 4.0, 8.0],
        None: [rand() for _ in range(100)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_dataframe(spark, [*rows, ("blank", None)], "name string, value double")
    actual = dict(medians.exact_medians(df, ["name"], "value").collect())

    non_null_values = {
        name: [v for v in values if v is not None] for name, values in groups.items()
    }
    assert actual == {"blank": None} | {
        name: statistics.median(v) for name, v in non_null_values.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1] * 200 + [2, 3, 3, 9] + [None] * 20
    facts_df = create_dataframe(
        spark, [(key, n // 2) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = create_dataframe(
        spark, zip([1, 1, 3, 4, None], "aabcd"), "key int, letter string"
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["n"])
    assert collect_multiset(joined_df) == collect_multiset(
        facts_df.join(lookup_df, "key", how)
    )


def test_hot_keys_are_salted_when_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_BYTES", -1)
    facts_df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key", "id")
    lookup_df = spark.range(-1, 40).toDF("key")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    assert "Broadcast" not in physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        facts_df.join(lookup_df, "key")
    )
    partitions_per_key = Counter(
        key
        for key, _ in collect_multiset(joined_df.select("key", F.spark_partition_id()))
    )
    assert min(partitions_per_key.values()) > 3


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    facts_df = spark.range(4000).selectExpr("if(id < 3600, 0, id) AS key", "id")
    joined_df = joins.lookup_join(
        facts_df, spark.range(4000).toDF("key"), ["key"], spread_by=["id"]
    )
    assert (
        max(collect_multiset(joined_df.select(F.spark_partition_id())).values()) < 800
    )


def test_measure_bytes_includes_nested_fields(spark):
    schema = "id int, entries array<struct<text string, numbers array<double>>>"
    df = create_dataframe(spark, [(1, [("x" * 1000, [1.0] * 100)]), (2, None)], schema)
    assert 1800 < joins.measure_bytes(df) < 4000


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    rng = random.Random(4)
    path_nodes = rng.sample(range(1000), 400)
    edges = [
        *itertools.pairwise(path_nodes),
        *((5000, 2000 + n) for n in range(300)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]

    def get_neighbours(node: int) -> set[int]:
        return {endpoint for edge in edges if node in edge for endpoint in edge}

    components = brute_force.find_components(itertools.chain(*edges), get_neighbours)
    expected = Counter(
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    )
    assert (
        collect_multiset(
            connected_components(create_dataframe(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_regions_match_flood_fill_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(regions, "BLOCK_TILES", 8)
    rand = random.Random(6).random
    tiles = {(x, y) for x in range(48) for y in range(48) if rand() < 0.38}
    tiles |= {(103, 104), (104, 103), (111, 111), (112, 112)}
    tiles |= {(0, 32767), (32767, 0), (32767, 32767)}

    labelled_tiles = regions.label_regions(
        create_dataframe(spark, tiles, "x int, y int")
    ).collect()
    groups = brute_force.group_rows(labelled_tiles, "region").values()
    actual = [{(tile.x, tile.y) for tile in group} for group in groups]
    expected = brute_force.find_components(tiles, brute_force.touching)
    assert len(labelled_tiles) == len(tiles)
    assert sorted(actual, key=min) == sorted(expected, key=min)


@pytest.mark.parametrize("block_owners", [4, 512])
def test_shared_item_counts_match_brute_force(spark, monkeypatch, block_owners):
    monkeypatch.setattr(overlap, "_BLOCK_OWNERS", block_owners)
    rng = random.Random(8)
    owners_by_item = [
        rng.sample(range(-3, 12), rng.choice([1, 2, 2, 3])) for _ in range(300)
    ]
    owners_by_item.append(list(range(30)))
    rows = [
        (owner, item)
        for item, owners in enumerate(owners_by_item)
        for owner in owners * 2
    ]

    pair_counts = Counter(
        pair
        for owners in owners_by_item
        for pair in itertools.combinations(sorted(owners), 2)
    )
    actual_df = overlap.count_shared_items(
        create_dataframe(spark, rows, "owner int, item int"), "owner", "item"
    )
    assert collect_multiset(actual_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_k_means_breaks_ties_by_lowest_id_and_keeps_empty_clusters(spark):
    points_df = create_dataframe(
        spark, [(1.0, 0.0), (1.0, 2.0)], "lon double, lat double"
    )
    centres_df = k_means(
        points_df, [(0.0, 0.0), (2.0, 0.0), (-1e-7, 50.0)], 3, F.count("*")
    )
    assert collect_multiset(centres_df) == Counter(
        [(1, 1.0, 1.0, 2), (2, 2.0, 0.0, None), (3, -1e-7, 50.0, None)]
    )


def test_moving_averages_differ_on_partial_windows(spark):
    series_df = create_dataframe(
        spark, [(1, 2), (5, 4), (6, 9), (20, 2)], "day int, n int"
    )
    actual_df = series_df.select(
        "day",
        windows.trailing_mean("n", "day", 3),
        windows.full_window_mean("n", "day", 3),
        windows.running_total("n", "day"),
    )
    expected = [(1, 2, None, 2), (5, 3, None, 6), (6, 5, 5, 15), (20, 5, 5, 17)]
    assert sorted(collect_multiset(actual_df)) == expected
