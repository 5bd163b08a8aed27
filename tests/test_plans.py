"""Performance regression tests that check physical plans and data distribution."""

import re

import pytest
from pyspark.sql import functions as F

from editpulse import jobs
from editpulse.operators.joins import SkewJoiner
from tests.compare import physical_plan


@pytest.fixture
def plan_of(spark, samples, configure):
    """Return a function that gets a job's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda job: physical_plan(job(spark, str(samples / "sf0.001")))


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle, last shuffle first."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def test_date_filters_are_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of(jobs.edit_concentration)
    assert "EqualTo(ds,2024-10-20)" in plan
    assert (
        "GreaterThanOrEqual(edit_day,2024-01-01), LessThan(edit_day,2024-08-18)" in plan
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "edit_day",
        "centroid",
        "new_features",
        "edited_features",
        "ds",
    ]


def test_country_join_avoids_shuffle_and_decodes_points_once(plan_of):
    plan = plan_of(jobs.edits_with_country)
    assert shuffle_keys(plan) == []
    assert plan.count("BroadcastHashJoin") == 1
    assert plan.count("conv(") == 2


def test_history_is_partially_aggregated_before_its_only_shuffle(plan_of):
    plan = plan_of(jobs.enriched_changesets)
    assert shuffle_keys(plan) == [["id"], ["changeset"]]
    assert re.search(r"hashpartitioning\(changeset.*\n.*partial_count", plan)


def test_non_member_history_is_filtered_before_aggregation(plan_of):
    aggregate_subplan = plan_of(jobs.enriched_changesets).split("partial_count", 1)[1]
    assert re.search(r"BroadcastHashJoin \[changeset.*LeftSemi", aggregate_subplan)


def test_unused_tags_are_pruned_before_roster_join(plan_of, as_if_large):
    shuffle_inputs = re.findall(
        r"hashpartitioning\(uid.*\n(.*)", plan_of(jobs.member_changesets)
    )
    assert shuffle_inputs and not any(
        re.search(r"\btags#", columns) for columns in shuffle_inputs
    )


def test_hashtags_are_expanded_after_last_shuffle_and_sort(
    plan_of, as_if_large, configure
):
    configure("spark.sql.debug.maxToStringFields", "100")
    downstream, upstream = plan_of(jobs.daily_rollup).split("array_repeat")
    assert not re.search("Exchange|Sort|sort_array|Python", downstream)
    assert "Sort [edit_day" in upstream


def test_unskewed_rollup_uses_one_shuffle(plan_of):
    assert shuffle_keys(plan_of(jobs.mapper_tile_days)) == [
        ["uid", "quadkey", "edit_day"]
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.active_contributors,
        jobs.campus_surroundings,
        jobs.chapters_in_top_country,
        jobs.hex_cell_index,
        jobs.member_changesets,
        jobs.nodes_per_country,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(plan_of, job):
    assert not re.search("NestedLoop|Cartesian|Python|InArrow", plan_of(job))


def test_cached_facts_are_not_reshuffled(spark, as_if_large):
    facts_df = spark.range(1000).selectExpr("id % 7 AS key", "id")
    joiner = SkewJoiner(facts_df, ["key"], spread_by=["id"], reused=True)
    assert joiner.join(spark.range(7).toDF("key"), "left").count() == 1000

    plan = physical_plan(joiner.join(spark.range(3).toDF("key"), "left"))
    joiner.release()
    assert "InMemoryTableScan" in plan
    assert shuffle_keys(plan.split("InMemoryTableScan")[0]) == []


def test_skewed_tile_is_split_across_tasks(spark, tmp_path, samples, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    snapshots_df = spark.read.parquet(str(samples / "sf0.01/daily_stats.parquet"))
    hot_centroid = F.lit(snapshots_df.dropna(subset="centroid").first().centroid)
    skewed_df = snapshots_df.withColumn("centroid", hot_centroid).repartition(8)
    skewed_df.write.parquet(str(tmp_path / "daily_stats.parquet"))

    jobs.map_tile_build(spark, str(tmp_path), output=str(tmp_path))
    points_df = spark.read.parquet(str(tmp_path / "tiles/layer=z15agg"))
    rows_per_file = [
        count for _, count in points_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 3
